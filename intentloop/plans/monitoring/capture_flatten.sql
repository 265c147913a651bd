WITH records AS MATERIALIZED (
    SELECT line_id, endpoint_name, TRY_CAST(raw_line AS JSON) AS doc
    FROM capture_lines
    WHERE json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT'
), sides AS (
    SELECT line_id, doc, unnest(['endpointInput', 'endpointOutput']) AS side,
           unnest(['$.inputs[0]', '$.predictions[0]']) AS element,
           unnest(['', 'unknown']) AS fallback
    FROM records
), nodes AS (
    SELECT *, json_extract(doc, '$.captureData.' || side) AS nested,
           if(coalesce(nested::VARCHAR, 'null') IN ('null', '{}'),
              json_extract(doc, '$.' || side), nested) AS node
    FROM sides
), encoded AS (
    SELECT *, if(json_type(node, '$.data') = 'VARCHAR', node ->> '$.data', '') AS data,
           regexp_replace(data, '[^A-Za-z0-9+/=]', '', 'g') AS symbols
    FROM nodes
), payloads AS (
    SELECT *, CASE WHEN upper(node ->> '$.encoding') IS DISTINCT FROM 'BASE64' THEN data
                   WHEN length(symbols) % 4 = 0 AND regexp_full_match(symbols, '[^=]*={0,2}')
                   -- Decoded a UTF-8 sequence at a time, so that a broken one becomes U+FFFD.
                   THEN array_to_string(list_transform(
                       regexp_extract_all(hex(from_base64(symbols)),
                           '[CD].([89AB].)?|E.([89AB].){0,2}|F[0-4]([89AB].){0,3}|..'),
                       lambda bytes: coalesce(TRY(decode(unhex(bytes))), chr(65533))), '')
                   ELSE '' END AS payload
    FROM encoded
), contents AS (
    SELECT line_id, side, coalesce(
               CASE WHEN json_exists(TRY_CAST(payload AS JSON), element)
                    THEN json_extract_string(TRY_CAST(payload AS JSON), element)
                    ELSE nullif(regexp_replace(
                        payload, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') END,
               fallback) AS content
    FROM payloads
)
SELECT line_id, endpoint_name,
       coalesce(nullif(doc ->> '$.eventMetadata.inferenceTime', ''),
                nullif(doc ->> '$.eventMetadata.eventTime', ''), doc ->> '$.eventTime', '')
           AS event_time,
       request.content AS text, length(request.content)::INTEGER AS text_len,
       response.content AS pred_label
FROM records
JOIN (SELECT * FROM contents WHERE side = 'endpointInput') request USING (line_id)
JOIN (SELECT * FROM contents WHERE side = 'endpointOutput') response USING (line_id)
