WITH labels AS (
    SELECT category AS label FROM intent_labels
    UNION SELECT category FROM golden_texts
    UNION SELECT truth FROM {{labelled_corrections}}
    UNION SELECT predicted_category FROM inference_log
), counted AS (
    SELECT label,
           label IN (SELECT category FROM intent_labels) AS is_listed,
           (SELECT count(*) FROM golden_texts WHERE category = label AND split = 'train')
               AS golden_train_rows,
           (SELECT count(*) FROM golden_texts WHERE category = label AND split = 'test')
               AS golden_test_rows,
           (SELECT count(*) FROM {{labelled_corrections}} WHERE truth = label) AS correction_rows,
           (SELECT count(*) FROM inference_log WHERE predicted_category = label) AS predicted_rows
    FROM labels
    WHERE label IS NOT NULL
)
SELECT *, golden_train_rows = 0 AND (golden_test_rows > 0 OR correction_rows > 0) AS unlearnable
FROM counted
