WITH seen AS (
    SELECT *,
        arg_max(state, if(kind = 'state' AND state IN ('discovered', 'awaiting_ritm_approval',
            'awaiting_action_approval', 'ready_to_claim', 'claimed', 'execution_bound', 'write_started',
            'verification_pending', 'verified_success', 'closed'), place, NULL)) OVER earlier AS stage,
        max(if(kind = 'dispatch', place, NULL)) OVER earlier AS dispatched,
        max(if(kind = 'response', place, NULL)) OVER earlier AS answered,
        bool_or(kind IN ('consume', 'dispatch')) OVER earlier AS begun,
        if(kind = 'plan', event_id, arg_max(event_id, if(kind = 'plan', place, NULL)) OVER earlier) AS plan_id
    FROM ticket_journal
    WINDOW earlier AS (PARTITION BY ticket_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), correlations AS (
    SELECT ticket_id, first(doc ->> 'correlation_id' ORDER BY logged_at, message_id) AS correlation_id
    FROM envelope_log JOIN readable_texts ON text = payload
    WHERE direction = 'request' AND json_type(doc, '$.correlation_id') = 'VARCHAR'
      AND regexp_full_match(doc ->> 'correlation_id', '[A-Za-z0-9][A-Za-z0-9._:-]{0,127}')
    GROUP BY ticket_id
)
SELECT e.event_id, e.ticket_id, ticket_number,
    CASE WHEN e.kind = 'plan' THEN 'planned'
         WHEN v.confirmed_by IS NOT NULL THEN 'success'
         WHEN e.kind = 'state' AND e.state IN ('failed', 'inconclusive') AND e.reason_code IS DISTINCT FROM 'NOT_M365'
             THEN if(begun, 'failure', 'blocked') END AS note_kind,
    e.reason_code, stage,
    CASE WHEN dispatched IS NULL THEN 'no' WHEN answered > dispatched THEN 'yes' ELSE 'unknown' END AS write_attempted,
    p.planned.target, p.planned.operation, p.planned.intended_state,
    t.customer_id, n.tenant_id, k.risk, alert_status, correlation_id
FROM seen e JOIN tickets USING (ticket_id) JOIN triage_tickets t USING (ticket_id)
LEFT JOIN resolve_tenants n USING (ticket_id) LEFT JOIN classify_risk k USING (ticket_id)
LEFT JOIN correlations USING (ticket_id)
LEFT JOIN ticket_journal p ON p.event_id = plan_id
LEFT JOIN verify_end_state v ON v.confirmed_by = e.event_id
LEFT JOIN failure_alerts_stream a ON a.event_id = e.event_id
WHERE note_kind IS NOT NULL
