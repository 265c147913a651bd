-- The logged lengths, with one sample per model and day.
SELECT struct_pack(model_name, dt := timezone('UTC', logged_at)::DATE) AS sample,
       coalesce(length(input_text), 0) AS text_len
FROM inference_log
