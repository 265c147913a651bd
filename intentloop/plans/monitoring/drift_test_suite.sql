WITH samples AS (SELECT endpoint_name AS sample, text_len FROM {{current_records}}),
length_tests AS (
    SELECT sample AS endpoint_name, 'text_len' AS test_name,
           if(n_reference > 1000, 'wasserstein', 'ks') AS method,
           if(n_reference > 1000, normed_distance, p_value) AS score,
           if(n_reference > 1000, 0.1, 0.05)::DOUBLE AS threshold,
           if(n_reference > 1000, normed_distance < 0.1, p_value > 0.05) AS passed
    FROM {{drift_statistics}}
)
SELECT * FROM length_tests
UNION ALL
SELECT endpoint_name, 'drifted_columns', 'share', if(passed, 0, 1), 0.3, passed FROM length_tests
