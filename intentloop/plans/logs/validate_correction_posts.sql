WITH counted AS (
    SELECT post_id, json_type(TRY_CAST(body AS JSON), '$.items') = 'ARRAY' AS has_list,
           count(item_no)::INTEGER AS n, (count(*) FILTER (NOT is_valid))::INTEGER AS bad
    FROM correction_posts LEFT JOIN {{posted_items}} USING (post_id)
    GROUP BY 1, 2
)
SELECT post_id,
       CASE WHEN has_list IS NOT TRUE THEN 'malformed' WHEN n = 0 THEN 'empty'
            WHEN bad > 0 THEN 'invalid_item' ELSE 'accepted' END AS status,
       CASE WHEN has_list THEN n END AS item_count, CASE WHEN has_list THEN bad END AS bad_items,
       CASE WHEN status = 'accepted' THEN n ELSE 0 END AS ingested_count
FROM counted
