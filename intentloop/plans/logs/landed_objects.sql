-- The landed lines, with `doc` set where the line is a JSON object.
SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
FROM landing_lines
