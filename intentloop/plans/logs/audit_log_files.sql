SELECT file_path,
       nullif(regexp_extract(file_path, '^data/raw/logs/([^/]+)/', 1), '') AS log_kind,
       TRY_CAST(regexp_extract(file_path, '^data/raw/logs/[^/]+/(\d{4}-\d\d-\d\d)/', 1) AS DATE)
           AS folder_date,
       file_path LIKE 'data/raw/logs/inference/%.jsonl'
           OR file_path LIKE 'data/raw/logs/corrections/%.jsonl' AS is_read,
       count(*) AS n_lines, count(doc) AS record_lines,
       count(*) FILTER (regexp_full_match(raw_line, '[\t-\r\x{85}\p{Z}]*')) AS blank_lines,
       n_lines - record_lines - blank_lines AS bad_lines
FROM {{landed_objects}}
GROUP BY file_path
