WITH classes AS (
    SELECT model_name, timezone('UTC', logged_at)::DATE AS dt, label, sum(is_true) AS support,
           sum(is_correct) AS correct, 2 * sum(is_correct) / count(*) AS f1
    FROM {{label_mentions}}
    GROUP BY 1, 2, 3
)
SELECT model_name, dt, sum(support)::BIGINT AS n_pairs, sum(correct) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS f1_weighted, round(f1_weighted, 9) < 0.8 AS below_gate
FROM classes
GROUP BY model_name, dt
