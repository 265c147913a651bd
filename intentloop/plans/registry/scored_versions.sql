-- The registry with the scores of each version's run; NaN counts as missing.
SELECT v.*, nullif(r.metrics['f1_macro'], 'NaN'::DOUBLE) AS f1_macro,
       nullif(r.metrics['f1_weighted'], 'NaN'::DOUBLE) AS f1_weighted
FROM model_versions v LEFT JOIN tracking_runs r ON r.run_id = v.run_id
