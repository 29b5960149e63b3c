WITH eligible AS (
    SELECT *, (row_number() OVER (ORDER BY opened_at, ticket_id))::INT AS position, count(*) OVER () AS waiting
    FROM tickets
    WHERE assigned_to = 'automation' AND status IN ('new', 'in_progress')
      AND opened_at >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
      AND ticket_id NOT IN (SELECT ticket_id FROM ticket_journal
                            WHERE kind = 'state' AND (state = 'closed' OR reason_code = 'NOT_M365'))
)
SELECT ticket_id, position, ticket_number, opened_at,
    (SELECT count(*) FROM ticket_journal e
     WHERE e.ticket_id = t.ticket_id AND ts > TIMESTAMPTZ '2024-03-10 00:00:00+00') AS new_events,
    waiting > 50 AS has_more
FROM eligible t WHERE position <= 50
