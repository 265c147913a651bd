SELECT row_id, split, nullif(text, '') AS text, nullif(category, '') AS category
FROM golden_texts
WHERE split IN ('train', 'test')
