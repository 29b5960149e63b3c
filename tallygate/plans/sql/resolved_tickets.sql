-- Tickets with a resolved target, with the facts of their user and of their resource.
SELECT DISTINCT t.ticket_id, operation, t.resource_id, r.tenant_id, g.object_id,
    u.account_enabled, u.privileged, u.assigned, x.role_assignable, x.has_mailbox
FROM tickets t JOIN triage_tickets USING (ticket_id)
JOIN resolve_tenants r USING (ticket_id) JOIN resolve_targets g USING (ticket_id)
LEFT JOIN directory_objects u ON u.object_id = g.object_id
LEFT JOIN directory_objects x ON x.object_id = t.resource_id AND lower(x.tenant_id) = r.tenant_id
WHERE g.reason_code IS NULL
