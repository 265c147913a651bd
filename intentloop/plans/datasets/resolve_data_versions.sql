WITH asked AS (
    SELECT experiment,
           coalesce(nullif(coalesce(params['data_version'], tags['data_version']), ''), 'latest')
               AS data_version,
           count(*) AS n_runs
    FROM tracking_runs
    GROUP BY 1, 2
), located AS (
    SELECT *, 's3://' || experiment || '.example/data/processed/' AS root,
           root || CASE data_version WHEN 'latest' THEN 'latest/train_latest.parquet'
                        ELSE 'runs/' || data_version || '/train.parquet' END AS train_uri,
           root || CASE data_version WHEN 'latest' THEN 'latest/test_latest.parquet'
                        ELSE 'runs/' || data_version || '/test.parquet' END AS test_uri
    FROM asked
)
SELECT experiment, data_version, n_runs, train_uri, test_uri,
       train.size_bytes AS train_bytes, test.size_bytes AS test_bytes,
       train.object_uri IS NOT NULL AND test.object_uri IS NOT NULL AS is_available
FROM located
LEFT JOIN store_objects train ON train.object_uri = train_uri
LEFT JOIN store_objects test ON test.object_uri = test_uri
