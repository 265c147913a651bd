SELECT DISTINCT request_id, logged_at, model_name, model_version, input_text, predicted_category
FROM inference_log
