SELECT model_name, truth AS true_category, prediction AS predicted_category, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, truth) AS share_of_true
FROM {{labelled_pairs}}
GROUP BY model_name, truth, prediction
