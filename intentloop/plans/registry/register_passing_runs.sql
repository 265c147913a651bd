WITH waiting AS (
    SELECT run_id, experiment AS model_name, start_time, metrics['f1_weighted'] AS f1_weighted,
           f1_weighted >= 0.8 AS registered,
           (SELECT coalesce(max(version), 0) FROM model_versions v WHERE v.model_name = experiment)
               AS highest
    FROM tracking_runs r
    WHERE NOT isnan(metrics['f1_weighted'])
      AND NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.run_id = r.run_id)
)
SELECT run_id, model_name, f1_weighted, registered,
       CASE WHEN registered THEN highest + row_number() OVER (
           PARTITION BY model_name, registered ORDER BY start_time, run_id) END AS version,
       CASE WHEN registered THEN 'Staging' END AS stage
FROM waiting
