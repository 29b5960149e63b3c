WITH attempts AS (
    SELECT * FROM ticket_journal WHERE kind = 'consume' AND attempt_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY ticket_id, attempt_id)
), reads AS (
    SELECT ticket_id, attempt_id, r.event_id, r.place, (r.match_count = 1 AND len(r.facts) > 0) IS TRUE AS conclusive,
        len([f FOR f IN a.facts IF f.name IS NULL OR f.value IS NULL OR NOT list_contains(r.facts, f)]) = 0 AS agrees
    FROM attempts a JOIN ticket_journal r USING (ticket_id, attempt_id)
    WHERE r.kind = 'read' AND r.place > a.place
    QUALIFY row_number() OVER (PARTITION BY ticket_id, attempt_id ORDER BY r.place) <= 3
), summed AS (
    SELECT ticket_id, attempt_id, count(*) AS seen, arg_max(conclusive, place) AS ends_conclusive,
        arg_min(event_id, place) FILTER (conclusive AND agrees) AS proof
    FROM reads GROUP BY ALL
)
SELECT ticket_id, attempt_id, coalesce(seen, 0)::INT AS read_count,
    CASE WHEN coalesce(len(facts), 0) = 0 THEN 'inconclusive' WHEN proof IS NOT NULL THEN 'verified_success'
         WHEN ends_conclusive THEN 'failed' ELSE 'inconclusive' END AS outcome,
    if(outcome = 'verified_success', proof, NULL) AS confirmed_by
FROM attempts LEFT JOIN summed USING (ticket_id, attempt_id)
