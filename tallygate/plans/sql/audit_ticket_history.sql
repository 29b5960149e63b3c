WITH moves AS (
    SELECT *, coalesce(lag(state) OVER so_far, '') AS before, row_number() OVER so_far - 1 AS earlier,
        count(*) FILTER (state = 'verified_success') OVER so_far AS verifications
    FROM ticket_journal WHERE kind = 'state' AND state IS NOT NULL
    WINDOW so_far AS (PARTITION BY ticket_id ORDER BY place)
)
SELECT ticket_id, arg_max(state, place) AS current_state, count(*) AS version,
    count(*) FILTER (NOT list_contains(if(earlier = 0, ['discovered'], CASE before
        WHEN 'discovered' THEN ['awaiting_ritm_approval', 'awaiting_action_approval', 'ready_to_claim', 'failed']
        WHEN 'awaiting_ritm_approval' THEN ['awaiting_action_approval', 'ready_to_claim', 'failed']
        WHEN 'awaiting_action_approval' THEN ['ready_to_claim', 'failed']
        WHEN 'ready_to_claim' THEN ['claimed', 'failed']
        WHEN 'claimed' THEN ['execution_bound', 'failed']
        WHEN 'execution_bound' THEN ['write_started', 'verification_pending', 'failed']
        WHEN 'write_started' THEN ['verification_pending', 'failed', 'inconclusive']
        WHEN 'verification_pending' THEN ['verified_success', 'failed', 'inconclusive']
        WHEN 'verified_success' THEN ['closed']
        WHEN 'inconclusive' THEN ['verification_pending']
        WHEN 'failed' THEN ['discovered']
        ELSE [] END), state)) AS bad_transitions,
    count(*) FILTER (expected_version IS DISTINCT FROM earlier) AS stale_versions,
    greatest(count(*) FILTER (state = 'write_started') - 1, 0) AS extra_writes,
    bool_or(state = 'closed' AND verifications = 0) AS closed_unverified
FROM moves GROUP BY ticket_id
