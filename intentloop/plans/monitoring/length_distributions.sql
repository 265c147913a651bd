-- Counts and cumulative shares of the training lengths and of each sample.
-- The including query defines samples(sample, text_len).
WITH lengths AS (
    SELECT sample, text_len, 0 AS expected, 1 AS observed FROM samples
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT sample) FROM samples)), text_len, n, 0
    FROM (SELECT text_len, count(*) AS n FROM {{training_lengths}} GROUP BY text_len)
), counts AS (
    SELECT sample, text_len::INTEGER AS text_len,
           sum(expected)::BIGINT AS reference_rows, sum(observed)::BIGINT AS current_rows
    FROM lengths
    GROUP BY 1, 2
)
SELECT *, sum(reference_rows) OVER so_far / nullif(sum(reference_rows) OVER whole, 0)
              AS reference_cdf,
       sum(current_rows) OVER so_far / sum(current_rows) OVER whole AS current_cdf,
       coalesce(lead(text_len) OVER so_far - text_len, 0) AS width
FROM counts
WINDOW whole AS (PARTITION BY sample), so_far AS (PARTITION BY sample ORDER BY text_len)
