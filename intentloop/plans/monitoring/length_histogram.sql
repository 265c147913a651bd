WITH samples AS (SELECT endpoint_name AS sample, text_len FROM {{current_records}})
SELECT sample AS endpoint_name, text_len, reference_rows, current_rows, reference_cdf, current_cdf
FROM {{length_distributions}}
