WITH deciding AS (
    SELECT a.* FROM authorize_changes a JOIN ticket_journal USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY a.ticket_id ORDER BY authorized DESC, place) = 1
), judged AS (
    SELECT ticket_id, ticket_number,
        CASE WHEN p.reason_code IS NOT NULL THEN [p.state, p.reason_code]
             WHEN authorized IS NULL AND ticket_id IN (SELECT ticket_id FROM bind_approvals WHERE verdict = 'bound')
                 THEN ['ready_to_claim']
             WHEN authorized IS NULL THEN ['awaiting_action_approval']
             WHEN NOT authorized THEN ['failed', d.reason_code]
             WHEN outcome = 'failed' THEN ['failed', 'VERIFICATION_FAILED']
             WHEN outcome = 'inconclusive' THEN ['inconclusive',
                 if(q.write_attempted = 'unknown', 'EXECUTION_OUTCOME_UNKNOWN', 'VERIFICATION_INCONCLUSIVE')]
             WHEN disposition = 'close' THEN ['closed']
             WHEN disposition = 'mismatch' THEN ['failed', 'RESULT_BINDING_MISMATCH']
             ELSE ['verified_success'] END AS result
    FROM plan_changes p JOIN tickets USING (ticket_id) JOIN close_out_tickets USING (ticket_id)
    LEFT JOIN deciding d USING (ticket_id)
    LEFT JOIN verify_end_state USING (ticket_id, attempt_id)
    LEFT JOIN recovery_queue q USING (ticket_id, attempt_id)
)
SELECT ticket_id, ticket_number, result[1] AS result_state, result[2] AS reason_code FROM judged
