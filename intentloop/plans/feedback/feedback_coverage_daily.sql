WITH delays AS (
    SELECT model_name, timezone('UTC', logged_at)::DATE AS dt,
           (SELECT min(epoch_us(ingested_at)) FROM {{labelled_corrections}} c
            WHERE c.request_id = l.request_id) - epoch_us(logged_at) AS micros
    FROM inference_log l
)
SELECT model_name, dt, count(*) AS n_requests, count(micros) AS n_labelled,
       count(micros) / count(*) AS coverage,
       avg(micros / 3600e6) AS mean_delay_hours, max(micros / 3600e6) AS max_delay_hours
FROM delays
GROUP BY model_name, dt
