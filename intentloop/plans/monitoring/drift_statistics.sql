-- Each sample's drift from the training lengths.
-- The including query defines samples(sample, text_len).
WITH measured AS (
    SELECT sample, sum(reference_rows)::BIGINT AS n_reference,
           sum(current_rows)::BIGINT AS n_current,
           max(abs(reference_cdf - current_cdf)) AS ks_statistic,
           sum(abs(reference_cdf - current_cdf) * width) AS distance,
           ks_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) AS x
    FROM {{length_distributions}}
    GROUP BY sample
    HAVING n_reference > 0
), summed AS (
    SELECT *, (SELECT 2 * sum(pow(-1, k - 1) * exp(-2 * k * k * x * x)) FROM range(1, 101) terms(k))
                  AS series
    FROM measured
)
SELECT *, CASE WHEN x < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value,
       distance / (SELECT greatest(0.001, stddev_pop(text_len)) FROM {{training_lengths}})
           AS normed_distance
FROM summed
