WITH samples AS (
    SELECT struct_pack(
               endpoint_name := r.endpoint_name,
               window_start := timezone(
                   'UTC', time_bucket(INTERVAL 6 HOUR, timezone('UTC', modified_at)))) AS sample,
           text_len
    FROM {{capture_flatten}} r JOIN capture_lines USING (line_id)
)
SELECT sample.*, n_current, normed_distance, normed_distance >= 0.1 AS drifted
FROM {{drift_statistics}}
