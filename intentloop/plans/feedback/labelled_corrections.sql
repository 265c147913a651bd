-- The corrections that have a label, which is named truth.
SELECT *, coalesce(corrected_category, category) AS truth
FROM corrections
WHERE coalesce(corrected_category, category) IS NOT NULL
