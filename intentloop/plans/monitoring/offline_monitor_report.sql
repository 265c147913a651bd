WITH quality AS (
    SELECT endpoint_name, count(*) AS n, avg((text_len = 0)::INTEGER) AS empty_text_ratio,
           avg((text_len < 5)::INTEGER) AS short_text_ratio, avg(text_len) AS text_length_mean,
           avg((pred_label = 'unknown')::INTEGER) AS unknown_ratio
    FROM {{current_records}}
    GROUP BY endpoint_name
), tests AS (
    SELECT endpoint_name, count(*) FILTER (NOT passed) AS failed, count(*) AS total
    FROM {{drift_test_suite}}
    GROUP BY endpoint_name
)
SELECT endpoint_name, coalesce(n, 0) AS n, empty_text_ratio, short_text_ratio, text_length_mean,
       unknown_ratio, coalesce(failed, 0) AS failed_tests_count,
       coalesce(total, 0) AS total_tests_count, coalesce(failed / total, 0) AS drift_share,
       24 AS lookback_hours, TIMESTAMPTZ '2025-06-30 00:00:00+00' AS cutoff_utc
FROM (SELECT DISTINCT endpoint_name FROM capture_lines)
LEFT JOIN quality USING (endpoint_name)
LEFT JOIN tests USING (endpoint_name)
