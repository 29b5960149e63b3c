WITH RECURSIVE links AS (
    SELECT DISTINCT h.object_id AS holder_id, h.object_type AS holder_type, resource_id, h.tenant_id,
        r.object_type AS resource_type
    FROM (SELECT *, unnest(assigned) AS resource_id FROM directory_objects) h
    JOIN directory_objects r ON r.object_id = h.resource_id AND r.tenant_id = h.tenant_id
    WHERE h.object_type IN ('user', 'group') AND r.object_type IN ('group', 'license', 'role')
), rings AS (
    -- A breadth-first walk: each user's objects at every distance, and all that were seen so far.
    SELECT DISTINCT holder_id AS user_id, 0 AS hops, [holder_id] AS ring, [holder_id] AS seen
    FROM links WHERE holder_type = 'user'
    UNION ALL
    SELECT user_id, hops + 1, list(DISTINCT resource_id), seen || list(DISTINCT resource_id)
    FROM (SELECT *, unnest(ring) AS holder_id FROM rings) JOIN links USING (holder_id)
    WHERE NOT list_contains(seen, resource_id) GROUP BY user_id, hops, seen
)
SELECT user_id, resource_id, tenant_id, resource_type,
    min(hops) + 1 AS hops, bool_or(holder_type = 'group') AS inherited
FROM (SELECT user_id, hops, unnest(ring) AS holder_id FROM rings) JOIN links USING (holder_id)
GROUP BY ALL
