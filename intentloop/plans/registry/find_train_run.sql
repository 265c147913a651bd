WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS age
    FROM tracking_runs
), wanted AS (
    SELECT *, nullif(regexp_extract(data_version, '\d{4}(-\d\d){5}-[0-9a-f]+$'), '') AS data_key
    FROM (SELECT experiment, params['data_version'] AS data_version FROM runs
          UNION SELECT experiment, tags['data_version'] FROM runs)
    WHERE data_version IS NOT NULL
), searched AS (
    SELECT *,
           (SELECT min(age) FROM runs r
            WHERE r.experiment = w.experiment AND r.params['data_version'] = w.data_version)
               AS by_param,
           (SELECT min(age) FROM runs r
            WHERE r.experiment = w.experiment AND age <= 200 AND contains(r.run_name, w.data_key))
               AS by_name
    FROM wanted w
)
SELECT s.experiment, data_version, data_key,
       CASE WHEN data_key IS NULL THEN 'bad_version' WHEN by_param IS NOT NULL THEN 'param'
            WHEN by_name IS NOT NULL THEN 'name' ELSE 'not_found' END AS matched_by,
       run_id, run_name
FROM searched s
LEFT JOIN runs r
  ON r.experiment = s.experiment AND r.age = coalesce(by_param, by_name) AND data_key IS NOT NULL
