SELECT doc ->> 'request_id' AS request_id, doc ->> 'text' AS text,
       coalesce(doc ->> 'corrected_category', doc ->> 'category') AS true_category,
       coalesce(doc ->> 'model_version', 'unknown') AS model_version,
       timezone('UTC', TRY_CAST(doc ->> 'ingested_at' AS TIMESTAMP)) AS ingested_at
FROM {{landed_objects}}
WHERE true_category IS NOT NULL AND file_path LIKE 'data/raw/logs/corrections/%.jsonl'
