WITH merged AS (
    SELECT predicted_category, coalesce(corrected_category, category) AS truth,
           CASE WHEN input_text IS NULL OR truth IS NULL THEN 'null'
                WHEN regexp_matches(input_text, '[^\t-\r\x{85}\p{Z}]') THEN 'kept'
                ELSE 'blank' END AS fate
    FROM inference_log JOIN corrections USING (request_id)
)
SELECT (SELECT count(*) FROM inference_log) AS log_rows,
       (SELECT count(*) FROM corrections) AS correction_rows,
       (SELECT count(*) FROM inference_log ANTI JOIN corrections USING (request_id))
           AS unmatched_log_rows,
       (SELECT count(*) FROM corrections ANTI JOIN inference_log USING (request_id))
           AS unmatched_corrections,
       count(*) AS merged_rows,
       count(*) FILTER (fate = 'null') AS dropped_null,
       count(*) FILTER (fate = 'blank') AS dropped_blank,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'kept' AND predicted_category IS DISTINCT FROM truth)
           AS misclassified_rows,
       count(DISTINCT truth) FILTER (fate = 'kept') AS n_classes,
       kept_rows > 0 AND kept_rows // 5 >= n_classes AS can_stratify
FROM merged
