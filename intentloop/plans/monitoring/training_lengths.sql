-- The lengths that drift is measured against.
SELECT coalesce(length(text), 0)::INTEGER AS text_len FROM golden_texts WHERE split = 'train'
