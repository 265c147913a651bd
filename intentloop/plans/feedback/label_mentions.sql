-- Each pair twice: under its true label and under its predicted one.
SELECT model_name, model_version, logged_at, truth AS label,
       1 AS is_true, 0 AS is_predicted, (truth = prediction)::INTEGER AS is_correct
FROM {{labelled_pairs}}
UNION ALL
SELECT model_name, model_version, logged_at, prediction, 0, 1, 0 FROM {{labelled_pairs}}
