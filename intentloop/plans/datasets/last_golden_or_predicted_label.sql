-- The rows of update_training_set before they are assigned to a split.
WITH candidates AS (
    SELECT text, category, 'golden' AS source, CASE WHEN split = 'train' THEN 1 ELSE 2 END AS part,
           row_id, NULL AS logged_at
    FROM golden_texts
    UNION ALL
    SELECT input_text, predicted_category, 'log', 3, NULL, logged_at
    FROM inference_log
    WHERE logged_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00'
)
SELECT text, category, source
FROM candidates
WHERE text <> '' AND category <> ''
QUALIFY row_number() OVER (
    PARTITION BY text ORDER BY part DESC, row_id DESC, logged_at DESC, category DESC) = 1
