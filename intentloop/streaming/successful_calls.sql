-- The rows of stream_prediction_log without the request id, which may be newly made.
SELECT call_id, coalesce(header_id, '') = '' AS id_generated, received_at AS logged_at,
       timezone('UTC', received_at)::DATE AS dt, model_name, 'endpoint' AS model_version,
       input_text, predicted_category
FROM {{parsed_calls}}
WHERE input_text IS NOT NULL AND predicted_category IS NOT NULL
