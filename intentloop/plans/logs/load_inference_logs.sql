SELECT doc ->> 'request_id' AS request_id,
       timezone('UTC', TRY_CAST(doc ->> 'timestamp' AS TIMESTAMP)) AS logged_at,
       doc ->> 'model_name' AS model_name, doc ->> 'model_version' AS model_version,
       doc ->> 'input_text' AS input_text, doc ->> 'predicted_category' AS predicted_category
FROM {{landed_objects}}
WHERE doc IS NOT NULL AND file_path LIKE 'data/raw/logs/inference/%.jsonl'
