WITH evaluations AS (
    SELECT tags['parent_train_run_id'] AS parent, run_id, metrics,
           count(*) OVER (PARTITION BY tags['parent_train_run_id']) AS n
    FROM tracking_runs
    QUALIFY row_number() OVER (
        PARTITION BY tags['parent_train_run_id'] ORDER BY start_time DESC, run_id) = 1
)
SELECT model_name, version, r.run_id IS NOT NULL AS run_found,
       coalesce(r.params['data_version'], r.tags['data_version']) AS data_version,
       CASE WHEN regexp_full_match(r.params['train_rows'], '\d{1,18}')
            THEN r.params['train_rows']::BIGINT END AS train_rows,
       coalesce(e.n, 0) AS n_evaluations, e.run_id AS eval_run_id,
       nullif(e.metrics['overall_f1_weighted'], 'NaN'::DOUBLE) AS overall_f1_weighted,
       nullif(e.metrics['golden_f1_weighted'], 'NaN'::DOUBLE) AS golden_f1_weighted,
       nullif(e.metrics['feedback_f1_weighted'], 'NaN'::DOUBLE) AS feedback_f1_weighted
FROM model_versions v
LEFT JOIN tracking_runs r ON r.run_id = v.run_id
LEFT JOIN evaluations e ON e.parent = v.run_id
