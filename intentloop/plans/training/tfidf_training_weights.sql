SELECT row_id, term, t.term_count,
       t.term_count * idf / sqrt(sum((t.term_count * idf) ** 2) OVER (PARTITION BY row_id))
           AS weight
FROM {{training_terms}} t JOIN {{ranked_terms}} v USING (term)
WHERE term_rank <= 50000
