WITH lines AS (
    SELECT l.endpoint_name, timezone('UTC', modified_at)::DATE AS dt, text_len, pred_label,
           count(pred_label) OVER (PARTITION BY l.endpoint_name, dt, pred_label) AS label_rows
    FROM capture_lines l LEFT JOIN {{capture_flatten}} r USING (line_id)
)
SELECT endpoint_name, dt, count(text_len) AS n, count(*) - count(text_len) AS skipped_lines,
       avg((text_len = 0)::INTEGER) AS empty_text_ratio,
       avg((text_len < 5)::INTEGER) AS short_text_ratio, avg(text_len) AS text_length_mean,
       avg((pred_label = 'unknown')::INTEGER) AS unknown_ratio,
       first(pred_label ORDER BY label_rows DESC, pred_label) AS top_label,
       max(label_rows) / nullif(count(text_len), 0) AS top_share
FROM lines
GROUP BY endpoint_name, dt
