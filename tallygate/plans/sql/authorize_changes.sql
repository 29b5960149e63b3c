WITH approvals AS (
    SELECT b.*, place FROM bind_approvals b JOIN ticket_journal USING (event_id)
    WHERE verdict IN ('bound', 'superseded')
), coded AS (
    SELECT u.event_id, u.ticket_id, u.attempt_id,
        CASE WHEN p.ticket_id IS NULL THEN 'TICKET_NOT_ELIGIBLE'
             WHEN p.reason_code IS NOT NULL THEN p.reason_code
             WHEN a.event_id IS NULL THEN 'ACTION_NOT_APPROVED'
             WHEN a.verdict = 'superseded' THEN 'PLAN_CHANGED'
             WHEN r.approval_use > 1 THEN 'APPROVAL_ALREADY_CONSUMED'
             WHEN NOT e.enabled THEN 'UNSUPPORTED_OPERATION'
             WHEN NOT c.ok OR r.claim_use > 1 THEN 'CONCURRENCY_CONFLICT' END AS reason_code
    FROM ticket_journal u
    JOIN check_claims c ON c.event_id = u.event_id
    JOIN detect_replays r ON r.event_id = u.event_id
    LEFT JOIN plan_changes p ON p.ticket_id = u.ticket_id
    LEFT JOIN check_enablement e ON e.ticket_id = u.ticket_id
    LEFT JOIN approvals a ON a.event_id = u.ref_id AND a.ticket_id = u.ticket_id AND a.place < u.place
)
SELECT event_id, ticket_id, attempt_id, reason_code IS NULL AS authorized, reason_code FROM coded
