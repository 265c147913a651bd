-- All training terms by falling frequency, with their inverse document frequency.
SELECT term, row_number() OVER (ORDER BY sum(term_count) DESC, term)::INTEGER AS term_rank,
       sum(term_count)::BIGINT AS term_count, count(*) AS doc_count,
       ln((SELECT 1 + count(category) FROM golden_texts WHERE split = 'train') / (1 + count(*))) + 1
           AS idf
FROM {{training_terms}}
GROUP BY term
