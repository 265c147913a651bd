WITH old AS (
    SELECT request_id, truth, ingested_at FROM {{labelled_corrections}}
    WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC, truth DESC) = 1
), posted AS (
    SELECT request_id, category, ingested_at FROM {{stream_ingest_corrections}}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC, category DESC) = 1
), merged AS (
    SELECT request_id, truth, category, old.ingested_at AS old_at, posted.ingested_at AS new_at,
           CASE WHEN old_at IS NULL THEN 'inserted' WHEN new_at > old_at THEN 'updated'
                ELSE 'kept' END AS action
    FROM old FULL JOIN posted USING (request_id)
)
SELECT request_id, CASE WHEN action = 'kept' THEN truth ELSE category END AS true_category,
       CASE WHEN action = 'kept' THEN old_at ELSE new_at END AS labelled_at, action
FROM merged
