SELECT source, is_misclassified, sample_weight, count(*) AS n_rows,
       count(DISTINCT category) AS n_classes, count(DISTINCT text) AS n_texts,
       count(*) - count(text) AS null_text_rows, count(*) - count(category) AS null_category_rows,
       sum(sample_weight) / sum(sum(sample_weight)) OVER () AS weight_share
FROM {{golden_and_feedback_examples}}
GROUP BY source, is_misclassified, sample_weight
