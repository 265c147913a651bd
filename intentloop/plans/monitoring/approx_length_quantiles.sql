WITH weeks AS (
    SELECT model_name, week_start, count(*) AS n, list(text_len ORDER BY text_len) AS lengths
    FROM {{weekly_requests}}
    GROUP BY model_name, week_start
)
SELECT model_name, week_start, n, lengths[n] AS max_len, lengths[(50 * n + 99) // 100] AS p50_len,
       lengths[(95 * n + 99) // 100] AS p95_len, lengths[(99 * n + 99) // 100] AS p99_len
FROM weeks
