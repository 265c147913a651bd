-- The rows of split_feedback_per_model before they are assigned to a split.
SELECT model_name, request_id, input_text AS text, truth AS category,
       CASE WHEN count(*) OVER model // 5 >= count(DISTINCT truth) OVER model
            THEN 'stratified' ELSE 'random' END AS method
FROM {{labelled_pairs}}
WHERE has_content
WINDOW model AS (PARTITION BY model_name)
