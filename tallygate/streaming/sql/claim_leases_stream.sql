WITH claims AS (
    SELECT *, (SELECT min(u.ts) FROM ticket_journal u WHERE u.kind = 'consume' AND u.ticket_id = c.ticket_id
               AND u.claim_id = c.claim_id AND u.place > c.place) AS consumed_at
    FROM ticket_journal c WHERE kind = 'claim'
)
SELECT event_id, ticket_id, claim_id, consumed_at,
    CASE WHEN expires_at IS NULL THEN 'no_lease'
         WHEN consumed_at < expires_at THEN 'consumed'
         WHEN consumed_at >= expires_at THEN 'consumed_late'
         WHEN expires_at <= (SELECT max(ts) FROM ticket_events) THEN 'expired'
         ELSE 'live' END AS outcome
FROM claims
