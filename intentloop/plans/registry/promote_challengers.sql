WITH versions AS {{scored_versions}},
challengers AS (
    SELECT * FROM versions
    QUALIFY version = max(version) OVER (PARTITION BY model_name)
            AND stage IN ('None', 'Staging') AND f1_macro IS NOT NULL
), champions AS (
    SELECT * FROM versions WHERE stage = 'Production'
    QUALIFY version = max(version) OVER (PARTITION BY model_name)
), contests AS (
    SELECT model_name, c.version AS challenger, coalesce(c.f1_macro >= p.f1_macro, true) AS won
    FROM challengers c LEFT JOIN champions p USING (model_name)
)
SELECT model_name, version, stage AS old_stage,
       CASE WHEN version = challenger AND won THEN 'Production'
            WHEN version = challenger THEN 'Staging'
            WHEN won AND stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage,
       CASE WHEN version = challenger AND won THEN 'champion' ELSE tags['role'] END AS role
FROM model_versions LEFT JOIN contests USING (model_name)
