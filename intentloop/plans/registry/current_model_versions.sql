WITH models AS (
    SELECT model_name, count(*) AS n_versions, max(version) AS latest_version,
           arg_max(stage, version) AS latest_stage,
           max(version) FILTER (stage = 'None') AS unstaged_version,
           max(version) FILTER (stage = 'Production') AS production_version
    FROM model_versions
    GROUP BY model_name
)
SELECT m.*, v.f1_macro AS production_f1
FROM models m
LEFT JOIN {{scored_versions}} v ON v.model_name = m.model_name AND v.version = m.production_version
