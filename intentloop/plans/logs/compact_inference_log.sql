SELECT timezone('UTC', logged_at)::DATE AS dt, count(*) AS n_rows,
       count(DISTINCT flushed_at) AS source_batches,
       count(*) FILTER (timezone('UTC', flushed_at)::DATE <> timezone('UTC', logged_at)::DATE)
           AS moved_rows,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       sum(coalesce(length(input_text), 0))::BIGINT AS text_chars
FROM inference_log
GROUP BY 1
