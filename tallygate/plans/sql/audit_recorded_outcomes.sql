WITH states AS (
    SELECT ticket_id, current_state AS recorded_state FROM audit_ticket_history
), attempts AS (
    SELECT ticket_id, arg_max(attempt_id, place) AS attempt_id FROM ticket_journal WHERE kind = 'consume' GROUP BY ALL
)
SELECT ticket_id, attempt_id, recorded_state, outcome AS observed_outcome,
    CASE outcome WHEN 'verified_success' THEN 'success_unrecorded' WHEN 'failed' THEN 'success_disproved'
         ELSE 'success_unproven' END AS finding
FROM states LEFT JOIN attempts USING (ticket_id) LEFT JOIN verify_end_state USING (ticket_id, attempt_id)
WHERE if(outcome = 'verified_success',
         recorded_state IN ('failed', 'inconclusive'), recorded_state IN ('verified_success', 'closed'))
