WITH predicted AS (
    SELECT model_name, week_start, coalesce(predicted_category, 'unknown') AS label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY model_name, week_start) AS share
    FROM {{weekly_requests}}
    GROUP BY 1, 2, 3
), trained AS (
    SELECT category AS label, count(*) / sum(count(*)) OVER () AS share
    FROM golden_texts
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY category
), listed AS (
    SELECT model_name, week_start, label FROM predicted
    UNION
    SELECT model_name, week_start, unnest((SELECT list(label) FROM trained)) FROM predicted
)
SELECT model_name, week_start, label, coalesce(n, 0) AS n_predicted,
       coalesce(predicted.share, 0) AS predicted_share, coalesce(trained.share, 0) AS training_share
FROM listed
LEFT JOIN predicted USING (model_name, week_start, label)
LEFT JOIN trained USING (label)
