WITH inserted AS (
    SELECT * FROM {{load_inference_logs}} WHERE logged_at IS NOT NULL AND model_name IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (flushed_at) FROM inference_log
), merged AS (
    SELECT logged_at, model_name, false AS is_new FROM inference_log
    UNION ALL
    SELECT logged_at, model_name, true FROM inserted
)
SELECT timezone('UTC', logged_at)::DATE AS dt, model_name,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
       count(*) AS rows_after
FROM merged
GROUP BY 1, 2
