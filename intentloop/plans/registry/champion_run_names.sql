-- The rows of deployment_plan without the resource name, whose suffix is arbitrary.
SELECT model_name, version, model_uri, coalesce(nullif(r.run_name, ''), v.run_id) AS run_name,
       left(coalesce(nullif(trim(regexp_replace(
           coalesce(nullif(r.run_name, ''), v.run_id), '[^A-Za-z0-9]+', '-', 'g'), '-'), ''),
           'mlflow-run'), 48) AS safe_run
FROM {{resolve_champion}}
JOIN model_versions v USING (model_name, version)
LEFT JOIN tracking_runs r ON r.run_id = v.run_id
