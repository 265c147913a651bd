-- The log with the Monday of each request's UTC week and the length of its text.
SELECT *, date_trunc('week', timezone('UTC', logged_at))::DATE AS week_start,
       coalesce(length(input_text), 0)::INTEGER AS text_len
FROM inference_log
