-- The pool that sample_requests_to_label draws from.
SELECT *, count(*) OVER (PARTITION BY model_name) AS pool_size
FROM (
    SELECT DISTINCT model_name, request_id, logged_at, input_text
    FROM inference_log ANTI JOIN corrections USING (request_id)
    WHERE request_id IS NOT NULL AND regexp_matches(input_text, '[^\t-\r\x{85}\p{Z}]')
)
