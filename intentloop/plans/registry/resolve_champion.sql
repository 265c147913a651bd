WITH marked AS (
    SELECT *, CASE WHEN list_contains(aliases, 'champion') THEN 1
                   WHEN list_contains(aliases, 'chempion') THEN 2
                   WHEN stage = 'Production' THEN 3
                   WHEN stage = 'Prod' THEN 4
                   WHEN regexp_full_match(lower(tags['champion']),
                       '[\t-\r\x{85}\p{Z}]*(1|true|yes|y|t)[\t-\r\x{85}\p{Z}]*') THEN 5 END AS mark
    FROM model_versions
)
SELECT model_name, CASE WHEN mark IS NOT NULL THEN marked.version END AS version,
       'models:/' || model_name
           || ['@champion', '@chempion', '/Production', '/Prod', '/' || marked.version][mark]
           AS model_uri,
       coalesce(['alias:champion', 'alias:chempion', 'stage:Production', 'stage:Prod',
                 'tag:champion=true'][mark] || ' -> v' || marked.version, 'not_found') AS reason
FROM marked
QUALIFY row_number() OVER (
    PARTITION BY model_name
    ORDER BY mark NULLS LAST, CASE WHEN mark = 5 THEN created_at END DESC NULLS LAST,
             marked.version DESC) = 1
