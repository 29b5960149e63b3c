WITH outcomes AS (
    SELECT *, state IN ('verified_success', 'closed') AS succeeded,
        state IN ('awaiting_ritm_approval', 'awaiting_action_approval') AS waits,
        (state = 'inconclusive' OR state = 'failed' AND reason_code IN ('EXECUTION_FAILED', 'VERIFICATION_FAILED'))
            IS TRUE AS went_wrong
    FROM ticket_journal WHERE kind = 'state' AND state IS NOT NULL AND poll_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY poll_id, ticket_id)
)
SELECT poll_id, count(*) AS candidates_seen,
    count(*) FILTER (NOT (succeeded OR waits OR went_wrong OR state = 'failed')) AS tickets_advanced,
    count(*) FILTER (waits) AS tickets_waiting,
    count(*) FILTER (succeeded) AS verified_successes,
    count(*) FILTER (state = 'failed' AND NOT went_wrong) AS safe_stops,
    count(*) FILTER (went_wrong) AS failures,
    list({'ticket_id': ticket_id, 'state': state, 'reason_code': reason_code} ORDER BY ticket_id)[1:5] AS items,
    if(count(*) > 5, list(ticket_id ORDER BY ticket_id)[5], NULL) AS next_cursor
FROM outcomes GROUP BY poll_id
