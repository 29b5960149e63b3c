WITH coded AS (
    SELECT ticket_id, n.tenant_id, g.object_id, k.operation, k.risk, coalesce(t.reason_code,
        if(ticket_table = 'sc_req_item' AND formal_approval IS DISTINCT FROM 'approved', 'RITM_NOT_APPROVED', NULL),
        n.reason_code, g.reason_code, k.reason_code) AS reason_code
    FROM tickets JOIN triage_tickets t USING (ticket_id) LEFT JOIN resolve_tenants n USING (ticket_id)
    LEFT JOIN resolve_targets g USING (ticket_id) LEFT JOIN classify_risk k USING (ticket_id)
    WHERE status IN ('new', 'in_progress') AND assigned_to = 'automation'
)
SELECT ticket_id, 'awaiting_action_approval' AS state, reason_code, tenant_id, object_id, operation, risk
FROM coded WHERE reason_code IS NULL
UNION ALL
SELECT ticket_id, if(reason_code = 'RITM_NOT_APPROVED', 'awaiting_ritm_approval', 'failed'), reason_code,
    NULL, NULL, NULL, NULL
FROM coded WHERE reason_code IS NOT NULL
