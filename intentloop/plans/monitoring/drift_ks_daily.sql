WITH samples AS {{daily_lengths}}
SELECT sample.*, n_reference, n_current, ks_statistic, p_value, p_value <= 0.05 AS drifted
FROM {{drift_statistics}}
