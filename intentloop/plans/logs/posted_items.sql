-- Every item of every post that has a list of items, and whether it is valid.
WITH listed AS (
    SELECT post_id, received_at, json_extract(TRY_CAST(body AS JSON), '$.items[*]') AS items
    FROM correction_posts
), items AS (
    SELECT post_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM listed
)
SELECT *, coalesce(
           json_type(item, '$.request_id') = 'VARCHAR'
           AND json_type(item, '$.text') = 'VARCHAR'
           AND json_type(item, '$.category') = 'VARCHAR'
           AND coalesce(json_type(item, '$.model_version'), 'VARCHAR') = 'VARCHAR',
           false) AS is_valid
FROM items
