WITH classes AS (
    SELECT scope,
           CASE WHEN scope = 'overall' THEN '*' ELSE model_name END AS model_name,
           CASE WHEN scope = 'version' THEN model_version ELSE '*' END AS model_version,
           label, sum(is_true) AS support, sum(is_correct) AS correct,
           2 * sum(is_correct) / count(*) AS f1
    FROM (SELECT *, unnest(['overall', 'model', 'version']) AS scope FROM {{label_mentions}})
    GROUP BY 1, 2, 3, 4
)
SELECT scope, model_name, model_version, sum(support)::BIGINT AS n_pairs, count(*) AS n_labels,
       sum(correct) / sum(support) AS accuracy, avg(f1) AS f1_macro,
       sum(f1 * support) / sum(support) AS f1_weighted
FROM classes
GROUP BY scope, model_name, model_version
