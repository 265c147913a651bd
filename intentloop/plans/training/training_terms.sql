-- How often each term occurs in each labelled golden training text.
SELECT row_id, term, count(*) AS term_count
FROM (SELECT row_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
      FROM golden_texts
      WHERE split = 'train' AND category IS NOT NULL)
GROUP BY row_id, term
