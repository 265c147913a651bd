WITH objects AS (
    SELECT modified_at, regexp_extract(object_uri, '(?s)^s3://([^/]+)/(.*)', 1) AS bucket,
           regexp_extract(object_uri, '(?s)^s3://([^/]+)/(.*)', 2) AS object_key,
           regexp_replace(string_split(object_uri, '/')[-1],
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS file_name
    FROM store_objects
)
SELECT bucket, object_key, modified_at,
       row_number() OVER (PARTITION BY bucket ORDER BY modified_at, object_key) AS file_no,
       coalesce(nullif(left(regexp_replace(file_name, '[^A-Za-z0-9_.-]+', '_', 'g'), 200), ''),
                'file') AS safe_name
FROM objects
WHERE object_key LIKE 'data/captured/%' AND modified_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
