-- The rows of build_training_set before they are assigned to a split.
SELECT 'golden' AS source, row_id, NULL::VARCHAR AS request_id, text, category,
       1::DOUBLE AS sample_weight, false AS is_misclassified
FROM golden_texts
WHERE split IN ('train', 'test')
UNION ALL
SELECT 'feedback', NULL, request_id, input_text, truth, sample_weight, is_misclassified
FROM {{labelled_pairs}}
WHERE has_content
