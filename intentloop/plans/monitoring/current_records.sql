-- The decoded records of the capture files written in the last 24 hours.
SELECT records.*
FROM {{capture_flatten}} records JOIN capture_lines USING (line_id)
WHERE modified_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
