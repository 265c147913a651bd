WITH lines AS (
    SELECT line_id, job_name,
           regexp_extract(raw_line, '(?s)^\[(\d{1,9})/(\d{1,9})\] (.*)', ['i', 'n', 'rest']) AS line
    FROM console_lines
    WHERE regexp_matches(raw_line, '^\[\d{1,9}/\d{1,9}\] ')
), forms AS (
    SELECT *,
           regexp_extract(
               line.rest, '^[^\s\v]+ OK \((\d+\.\d+)s\) \| ID: ([^\s\v]+) \| Pred: ([^\s\v]+)$',
               ['seconds', 'id', 'label']) AS long_form,
           regexp_extract(
               line.rest, '^[^\s\v]+ \((\d+\.\d+)s\) ID: ([^\s\v]+) \| Pred: ([^\s\v]+)$',
               ['seconds', 'id', 'label']) AS short_form
    FROM lines
), requests AS (
    SELECT *, CASE WHEN long_form.id <> '' THEN long_form
                   WHEN short_form.id <> '' THEN short_form END AS answer
    FROM forms
)
SELECT line_id, job_name, line.i::INTEGER AS request_no, line.n::INTEGER AS planned_requests,
       answer IS NOT NULL AS succeeded, answer.seconds::DOUBLE AS latency_s,
       answer.id AS request_id, answer.label AS predicted_category
FROM requests
