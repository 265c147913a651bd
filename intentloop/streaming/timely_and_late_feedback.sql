WITH judged AS (
    SELECT *, abs(epoch_us(flushed_at) - epoch_us(logged_at)) <= 24 * 3600e6 AS is_timely
    FROM inference_log
)
SELECT 'matched' AS status, *
FROM (WITH inference_log AS (FROM judged WHERE is_timely) FROM {{stream_feedback_join}})
UNION ALL BY NAME
SELECT 'late' AS status, request_id, logged_at, input_text AS text FROM judged WHERE NOT is_timely
