WITH counts AS (
    SELECT r.endpoint_name,
           coalesce(TRY_CAST(event_time AS TIMESTAMP), timezone('UTC', modified_at))::DATE AS dt,
           pred_label, count(*) AS n
    FROM {{capture_flatten}} r JOIN capture_lines USING (line_id)
    GROUP BY 1, 2, 3
)
SELECT *, n / sum(n) OVER (PARTITION BY endpoint_name, dt) AS share FROM counts
