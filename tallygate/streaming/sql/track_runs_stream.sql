SELECT run_id,
    CASE WHEN bool_or(status = 'failed') THEN 'failed'
         WHEN bool_or(stage_no = 13 AND status = 'completed') THEN 'completed'
         WHEN count(event_id) > 0 THEN 'running' ELSE 'created' END AS run_state,
    last(stage_no ORDER BY place) AS stage_no, last(status ORDER BY place) AS stage_status,
    max(ts) AS last_event_at, count(event_id) AS event_count,
    run_state = 'running' AND last_event_at < TIMESTAMPTZ '2024-03-25 00:00:00+00' AS stuck
FROM recon_runs LEFT JOIN (SELECT * FROM run_journal WHERE kind = 'stage') USING (run_id)
GROUP BY run_id
