WITH candidates AS (
    SELECT text, truth AS category, 'feedback' AS source, ingested_at AS updated_at, NULL AS row_id
    FROM {{labelled_corrections}}
    UNION ALL
    SELECT text, category, 'golden', NULL, row_id FROM golden_texts WHERE category IS NOT NULL
)
SELECT text, category, source, updated_at
FROM candidates
WHERE regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
QUALIFY row_number() OVER (
    PARTITION BY text ORDER BY updated_at DESC NULLS LAST, row_id DESC, category DESC) = 1
