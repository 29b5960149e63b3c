WITH judged AS (
    SELECT l.row_id, l.run_id, v.event_id, l.status, l.candidate_id, v.candidate_id AS chosen,
        CASE WHEN l.run_id NOT IN (SELECT run_id FROM recon_runs WHERE persist_resolutions) THEN 'skipped'
             WHEN EXISTS (SELECT 1 FROM billing_records b
                          WHERE b.candidate_id = v.candidate_id AND b.provider = l.provider) THEN 'applied'
             ELSE 'rejected' END AS outcome
    FROM matched_lines l JOIN standing_reviews v ON v.row_id = l.row_id WHERE decision = 'accept'
)
SELECT row_id, run_id, event_id AS review_event_id, outcome, status AS previous_status,
    if(outcome = 'applied', 'resolved', status) AS status,
    if(outcome = 'applied', chosen, candidate_id) AS candidate_id
FROM judged
