SELECT row_id, category, count(*) OVER (PARTITION BY category) AS class_rows,
       count(*) OVER () / (count(DISTINCT category) OVER () * class_rows) AS class_weight
FROM golden_texts
WHERE split = 'train' AND category IS NOT NULL
