SELECT * FROM {{ranked_terms}} WHERE term_rank <= 1000
