WITH plans AS (SELECT * FROM ticket_journal WHERE kind = 'plan'),
approvals AS (
    SELECT *, (SELECT arg_max(p.event_id, p.place) FROM plans p
               WHERE p.ticket_id = a.ticket_id AND p.ts < a.ts) AS plan_event_id
    FROM ticket_journal a WHERE kind = 'approval'
)
SELECT a.event_id, a.ticket_id, plan_event_id,
    CASE WHEN a.channel IS DISTINCT FROM 'servicenow' THEN 'wrong_channel'
         WHEN NOT EXISTS (SELECT 1 FROM tenant_map m WHERE m.active AND a.actor IS NOT NULL
                          AND list_contains(m.approvers, a.actor) AND list_contains(t.customer_ids, m.customer_id))
             THEN 'not_designated'
         WHEN plan_event_id IS NULL THEN 'no_plan'
         WHEN (a.fingerprint = p.fingerprint
               OR a.planned.target = p.planned.target AND a.planned.operation = p.planned.operation
                  AND a.planned.intended_state = p.planned.intended_state) IS NOT TRUE THEN 'not_specific'
         WHEN ticket_table = 'sc_req_item' AND formal_approval IS DISTINCT FROM 'approved' THEN 'formal_missing'
         WHEN EXISTS (SELECT 1 FROM plans later WHERE later.ticket_id = a.ticket_id AND later.place > p.place
                      AND (later.fingerprint = p.fingerprint) IS NOT TRUE) THEN 'superseded'
         ELSE 'bound' END AS verdict
FROM approvals a LEFT JOIN plans p ON p.event_id = plan_event_id LEFT JOIN tickets t ON t.ticket_id = a.ticket_id
