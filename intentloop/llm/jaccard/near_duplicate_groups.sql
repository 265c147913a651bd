WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 75 * (one.n + other.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, len(shingles) AS n_shingles, min(target) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
