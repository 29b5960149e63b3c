SELECT event_id, ticket_id,
    if(ref_id IS NULL, NULL, row_number() OVER by_approval) AS approval_use,
    if(claim_id IS NULL, NULL, row_number() OVER by_claim) AS claim_use,
    (approval_use > 1 OR claim_use > 1) IS TRUE AS replay,
    CASE WHEN approval_use > 1 THEN first(event_id) OVER by_approval
         WHEN claim_use > 1 THEN first(event_id) OVER by_claim END AS first_event_id
FROM ticket_journal WHERE kind = 'consume'
WINDOW by_approval AS (PARTITION BY ref_id ORDER BY place), by_claim AS (PARTITION BY claim_id ORDER BY place)
