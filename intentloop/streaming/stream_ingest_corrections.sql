SELECT post_id, item_no::INTEGER AS item_no, item ->> 'request_id' AS request_id,
       item ->> 'text' AS text, item ->> 'category' AS category,
       coalesce(item ->> 'model_version', 'unknown') AS model_version,
       received_at AS ingested_at, timezone('UTC', received_at)::DATE AS dt
FROM {{posted_items}}
QUALIFY bool_and(is_valid) OVER (PARTITION BY post_id)
