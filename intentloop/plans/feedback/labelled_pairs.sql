-- Each log row with each labelled correction of its request id.
SELECT l.request_id, l.logged_at, l.model_name, l.input_text, l.predicted_category,
       coalesce(l.model_version, 'unknown') AS model_version,
       coalesce(l.predicted_category, 'unknown') AS prediction,
       c.truth, c.ingested_at,
       l.predicted_category IS DISTINCT FROM c.truth AS is_misclassified,
       CASE WHEN l.predicted_category = c.truth THEN 1 ELSE 2 END::DOUBLE AS sample_weight,
       regexp_matches(l.input_text, '[^\t-\r\x{85}\p{Z}]') AS has_content
FROM inference_log l
JOIN {{labelled_corrections}} c ON c.request_id = l.request_id
