WITH sessions AS (
    SELECT job_name, count(*) FILTER (succeeded) AS n, count(*) FILTER (NOT succeeded) AS n_failed,
           count(DISTINCT predicted_category) AS n_labels, avg(latency_s) AS mean_s,
           list(latency_s ORDER BY latency_s) FILTER (succeeded) AS latencies
    FROM {{parse_request_log}}
    GROUP BY job_name
)
SELECT job_name, n AS n_succeeded, n_failed, n_labels, mean_s, latencies[1] AS min_s,
       latencies[(50 * n + 99) // 100] AS p50_s, latencies[(95 * n + 99) // 100] AS p95_s,
       latencies[n] AS max_s
FROM sessions
