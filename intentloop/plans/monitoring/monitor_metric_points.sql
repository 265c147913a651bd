WITH points AS (
    SELECT endpoint_name,
           unnest(['empty_text_ratio', 'short_text_ratio', 'text_length_mean', 'unknown_ratio',
                   'failed_tests_count', 'drift_share']) AS metric_name,
           '' AS class_label,
           unnest([empty_text_ratio, short_text_ratio, text_length_mean, unknown_ratio,
                   failed_tests_count, drift_share]) AS metric_value
    FROM {{offline_monitor_report}}
    WHERE n > 0
    UNION ALL
    SELECT endpoint_name, 'pred_class_share', pred_label,
           count(*) / sum(count(*)) OVER (PARTITION BY endpoint_name)
    FROM {{current_records}}
    GROUP BY endpoint_name, pred_label
)
SELECT *, if(metric_name = 'failed_tests_count', 'Count', 'None') AS unit,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS measured_at
FROM points
