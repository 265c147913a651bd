SELECT model_name, model_version,
       row_number() OVER (
           PARTITION BY model_name, model_version
           ORDER BY logged_at, request_id, truth, prediction, text_start)::INTEGER AS mistake_no,
       request_id, logged_at, text_start, truth AS true_category, prediction AS predicted_category
FROM (SELECT *, coalesce(left(input_text, 50), '') AS text_start FROM {{labelled_pairs}})
WHERE truth <> prediction
QUALIFY mistake_no <= 5
