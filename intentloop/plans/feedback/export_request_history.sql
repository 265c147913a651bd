SELECT nullif(request_id, '') AS request_id, logged_at, nullif(input_text, '') AS text,
       nullif(predicted_category, '') AS predicted_category, nullif(truth, '') AS true_category,
       NOT is_misclassified AS is_correct
FROM {{labelled_pairs}}
