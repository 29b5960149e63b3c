SELECT event_id, ticket_id, ts, reason_code,
    CASE WHEN reason_code = lag(reason_code) OVER (PARTITION BY ticket_id ORDER BY place) THEN 'suppressed'
         WHEN EXISTS (SELECT 1 FROM ticket_journal n WHERE n.kind = 'notify' AND n.delivered
                      AND n.ticket_id = f.ticket_id AND n.ref_id = f.event_id) THEN 'delivered'
         ELSE 'fallback' END AS alert_status
FROM ticket_journal f
WHERE kind = 'state' AND reason_code IN ('EXECUTION_FAILED', 'EXECUTION_OUTCOME_UNKNOWN', 'VERIFICATION_FAILED',
    'VERIFICATION_INCONCLUSIVE', 'DEPENDENCY_UNAVAILABLE', 'AUTHENTICATION_CLEANUP_FAILED')
