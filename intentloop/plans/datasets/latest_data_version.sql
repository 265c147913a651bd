WITH folders AS (
    SELECT split_part(object_uri, '/', 3) AS bucket, split_part(object_uri, '/', 7) AS folder
    FROM store_objects
    WHERE regexp_matches(object_uri, '^s3://[^/]+/data/processed/runs/intent-prep-[^/]*/')
), newest AS (
    SELECT bucket, count(DISTINCT folder) AS n_versions, max(folder) AS data_version,
           concat('s3://', bucket, '/data/processed/runs/', max(folder), '/train.parquet')
               AS train_uri,
           concat('s3://', bucket, '/data/processed/runs/', max(folder), '/test.parquet')
               AS test_uri
    FROM folders
    GROUP BY bucket
)
SELECT *, train_uri IN (SELECT object_uri FROM store_objects)
          AND test_uri IN (SELECT object_uri FROM store_objects) AS is_complete
FROM newest
