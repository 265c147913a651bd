SELECT call_id, model_name,
       CASE WHEN input_text IS NULL THEN 'bad_request'
            WHEN reply IS NULL THEN 'non_json_response'
            ELSE 'unexpected_response' END AS reason,
       left(CASE WHEN input_text IS NULL THEN body ELSE response END, 300) AS detail
FROM {{parsed_calls}}
WHERE input_text IS NULL OR predicted_category IS NULL
