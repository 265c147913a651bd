-- The rows of build_deduped_training_set before they are assigned to a split.
WITH candidates AS (
    SELECT text, category, 'golden' AS source, 1::DOUBLE AS sample_weight, row_id,
           NULL AS ingested_at, NULL AS logged_at
    FROM golden_texts
    UNION ALL
    SELECT input_text, truth, 'feedback', sample_weight, NULL, ingested_at, logged_at
    FROM {{labelled_pairs}}
    WHERE logged_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00'
)
SELECT text, category, source, sample_weight
FROM candidates
WHERE category IS NOT NULL AND regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
QUALIFY row_number() OVER (
    PARTITION BY text
    ORDER BY source = 'feedback' DESC, row_id DESC, ingested_at DESC, logged_at DESC,
             category DESC, sample_weight DESC) = 1
