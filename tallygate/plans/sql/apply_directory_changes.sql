WITH applied AS (
    SELECT t.ticket_id, object_id, operation, resource_id, min(place) AS place
    FROM authorize_changes a JOIN ticket_journal USING (event_id) JOIN resolved_tickets t ON t.ticket_id = a.ticket_id
    WHERE authorized GROUP BY ALL
), assignments AS (
    SELECT object_id, unnest(assigned) AS resource_id, true AS held, 0 AS place FROM directory_objects
    UNION ALL
    SELECT object_id, resource_id, operation <> 'remove_license', place FROM applied
    WHERE operation IN ('assign_group', 'assign_license', 'grant_admin_role', 'remove_license')
), kept AS (
    SELECT object_id, resource_id FROM assignments WHERE resource_id IS NOT NULL
    GROUP BY ALL HAVING arg_max(held, place)
), merged AS (
    SELECT d.*,
        coalesce((SELECT arg_max(operation = 'enable_user', place) FROM applied a WHERE a.object_id = d.object_id
                  AND operation IN ('enable_user', 'disable_user')), account_enabled) AS now_enabled,
        coalesce((SELECT list_sort(list(resource_id)) FROM kept k WHERE k.object_id = d.object_id), []) AS now_assigned,
        (SELECT count(*) FROM applied a WHERE a.object_id = d.object_id) AS tickets_applied
    FROM (SELECT DISTINCT * FROM directory_objects) d
)
SELECT object_id, tenant_id, now_enabled AS account_enabled, now_assigned AS assigned, tickets_applied,
    now_enabled IS DISTINCT FROM merged.account_enabled
        OR now_assigned <> list_sort(list_distinct(coalesce(merged.assigned, []))) AS changed
FROM merged
