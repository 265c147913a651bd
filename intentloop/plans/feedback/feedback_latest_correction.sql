WITH verdicts AS (
    SELECT request_id, truth,
           count(*) OVER (PARTITION BY request_id) AS n_corrections,
           count(DISTINCT truth) OVER (PARTITION BY request_id) AS n_labels
    FROM {{labelled_corrections}}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC, truth DESC) = 1
), requests AS (
    SELECT * FROM inference_log
    WHERE regexp_matches(input_text, '[^\t-\r\x{85}\p{Z}]')
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY logged_at DESC, input_text DESC, predicted_category DESC NULLS LAST) = 1
)
SELECT request_id, input_text AS text, truth AS category,
       predicted_category IS DISTINCT FROM truth AS is_misclassified,
       CASE WHEN predicted_category = truth THEN 1 ELSE 2 END::DOUBLE AS sample_weight,
       n_corrections, n_labels
FROM requests JOIN verdicts USING (request_id)
