WITH reports AS (
    SELECT job_name, line_id,
           regexp_extract(raw_line, '\[METRIC\][\s\v]+(\w+)(?:=|: )(\d+(?:\.\d+)?|\.\d+)',
                          ['name', 'number']) AS metric
    FROM console_lines
)
SELECT job_name, metric.name AS metric_name, count(*) AS n_reports, max(line_id) AS line_id,
       arg_max(metric.number, line_id)::DOUBLE AS final_value
FROM reports
WHERE metric.name <> ''
GROUP BY 1, 2
