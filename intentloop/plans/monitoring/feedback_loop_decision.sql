WITH samples AS (
    SELECT struct_pack(model_name, week_start) AS sample, text_len FROM {{weekly_requests}}
), live AS (
    SELECT struct_pack(
               model_name, week_start := date_trunc('week', timezone('UTC', logged_at))::DATE
           ) AS sample,
           count(*) AS n, avg((NOT is_misclassified)::INTEGER) AS accuracy
    FROM {{labelled_pairs}}
    GROUP BY 1
), weeks AS (
    SELECT sample, normed_distance, coalesce(normed_distance >= 0.1, false) AS drifted,
           coalesce(n, 0) AS n_pairs, accuracy, coalesce(accuracy < 0.8, false) AS quality_drop
    FROM (SELECT DISTINCT sample FROM samples)
    LEFT JOIN {{drift_statistics}} USING (sample)
    LEFT JOIN live USING (sample)
)
SELECT sample.*, normed_distance, drifted, n_pairs, accuracy, quality_drop,
       CASE WHEN drifted AND quality_drop THEN 'retrain' WHEN drifted THEN 'collect_labels'
            WHEN quality_drop THEN 'revise_classes' ELSE 'none' END AS action
FROM weeks
