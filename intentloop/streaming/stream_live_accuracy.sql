WITH days AS (
    SELECT model_name, model_version, timezone('UTC', ingested_at)::DATE AS dt,
           count(*) AS n_pairs, count(*) FILTER (NOT is_misclassified) AS n_correct
    FROM {{labelled_pairs}}
    GROUP BY 1, 2, 3
)
SELECT *, n_correct / n_pairs AS accuracy,
       sum(n_correct) OVER so_far / sum(n_pairs) OVER so_far AS running_accuracy
FROM days
WINDOW so_far AS (PARTITION BY model_name, model_version ORDER BY dt)
