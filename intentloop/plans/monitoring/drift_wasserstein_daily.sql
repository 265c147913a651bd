WITH samples AS {{daily_lengths}}
SELECT sample.*, n_current, distance, normed_distance, normed_distance >= 0.1 AS drifted
FROM {{drift_statistics}}
