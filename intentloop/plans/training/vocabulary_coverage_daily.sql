WITH requests AS MATERIALIZED (
    SELECT row_number() OVER () AS request, model_name, timezone('UTC', logged_at)::DATE AS dt,
           regexp_extract_all(lower(coalesce(input_text, '')), '[\p{L}\p{N}_]{2,}') AS terms
    FROM inference_log
), known AS (
    SELECT request, count(*) AS n
    FROM (SELECT request, unnest(terms) AS term FROM requests)
    JOIN {{vocabulary_with_idf}} USING (term)
    GROUP BY request
)
SELECT model_name, dt, count(*) AS n_requests, sum(len(terms))::BIGINT AS n_terms,
       sum(len(terms) - coalesce(n, 0))::BIGINT AS unknown_terms,
       unknown_terms / nullif(n_terms, 0) AS unknown_share,
       count(*) - count(n) AS featureless_requests
FROM requests LEFT JOIN known USING (request)
GROUP BY model_name, dt
