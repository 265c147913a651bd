WITH classes AS (
    SELECT model_name, 'class' AS row_type, label,
           sum(is_true)::BIGINT AS support, sum(is_predicted)::BIGINT AS n_predicted,
           sum(is_correct)::BIGINT AS n_correct,
           CASE WHEN n_predicted = 0 THEN 0 ELSE n_correct / n_predicted END AS "precision",
           CASE WHEN support = 0 THEN 0 ELSE n_correct / support END AS recall,
           2 * n_correct / (support + n_predicted) AS f1
    FROM {{label_mentions}}
    GROUP BY model_name, label
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', '', sum(support)::BIGINT, sum(n_predicted)::BIGINT,
       sum(n_correct)::BIGINT, avg("precision"), avg(recall), avg(f1)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', '', sum(support)::BIGINT, sum(n_predicted)::BIGINT,
       sum(n_correct)::BIGINT, sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support)
FROM classes GROUP BY model_name
