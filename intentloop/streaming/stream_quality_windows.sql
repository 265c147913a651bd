WITH windowed AS (
    SELECT model_name, date_trunc('hour', timezone('UTC', logged_at)) AS logged_hour,
           unnest(range(24)) AS age, coalesce(length(input_text), 0) AS text_len,
           coalesce(predicted_category, 'unknown') AS label
    FROM inference_log
)
SELECT model_name, timezone('UTC', logged_hour - to_hours(age)) AS window_start, count(*) AS n,
       avg((text_len = 0)::INTEGER) AS empty_text_ratio,
       avg((text_len < 5)::INTEGER) AS short_text_ratio, avg(text_len) AS text_length_mean,
       avg((label = 'unknown')::INTEGER) AS unknown_ratio
FROM windowed
GROUP BY 1, 2
