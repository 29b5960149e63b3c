-- The last review of each unresolved line.
SELECT run_id, row_id, event_id, ts, actor, decision, candidate_id
FROM run_journal SEMI JOIN (SELECT * FROM matched_lines WHERE status <> 'auto_matched') USING (run_id, row_id)
WHERE kind = 'review'
QUALIFY place = max(place) OVER (PARTITION BY run_id, row_id)
