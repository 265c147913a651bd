SELECT model_name, timezone('UTC', logged_at)::DATE AS dt, count(*) AS n,
       avg((coalesce(length(input_text), 0) = 0)::INT) AS empty_text_ratio,
       avg((coalesce(length(input_text), 0) < 5)::INT) AS short_text_ratio,
       avg(coalesce(length(input_text), 0)) AS text_length_mean,
       avg((coalesce(predicted_category, 'unknown') = 'unknown')::INT) AS unknown_ratio
FROM inference_log
GROUP BY ALL
