WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT message_id, id, parent, key, type, if(type = 'VARCHAR', length(atom ->> '$'), 0) AS characters
    FROM logged_messages, json_tree(doc)
), walked AS (
    SELECT message_id, id, type, characters, 0 AS depth, 0::BIGINT AS name FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.message_id, n.id, n.type, n.characters, w.depth + 1, if(w.type = 'OBJECT', length(n.key), 0)
    FROM walked w JOIN nodes n ON n.message_id = w.message_id AND n.parent = w.id
)
SELECT message_id, count(*) AS value_count, max(depth) AS depth, max(name) AS longest_name,
    max(characters) AS longest_string
FROM walked GROUP BY message_id
