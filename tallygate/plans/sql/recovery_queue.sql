WITH attempts AS (
    SELECT ticket_id, attempt_id, count(*) FILTER (kind = 'dispatch') AS dispatches,
        max(place) FILTER (kind = 'response') > max(place) FILTER (kind = 'dispatch') AS answered,
        min(place) FILTER (kind = 'consume') < min(place) FILTER (kind = 'dispatch') AS consumed,
        max(place) FILTER (kind = 'assertion' AND expires_at > ts) > max(place) FILTER (kind = 'dispatch') AS asserted
    FROM ticket_journal WHERE attempt_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(kind IN ('claim', 'consume', 'dispatch'))
)
SELECT ticket_id, attempt_id, dispatches,
    CASE WHEN dispatches = 0 THEN 'no' WHEN answered THEN 'yes' ELSE 'unknown' END AS write_attempted,
    CASE WHEN write_attempted <> 'unknown' THEN 'none' WHEN consumed AND asserted THEN 'verify_only'
         ELSE 'hold' END AS route
FROM attempts
