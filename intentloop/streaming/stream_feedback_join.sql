SELECT request_id, logged_at, ingested_at, input_text AS text, truth AS category,
       is_misclassified, sample_weight
FROM {{labelled_pairs}}
WHERE has_content
  AND ingested_at BETWEEN logged_at - INTERVAL 1 HOUR AND logged_at + INTERVAL 168 HOUR
