SELECT run_id, row_id, candidate_id, status, candidate_ids, abs(amount) AS amount_at_stake
FROM matched_lines WHERE status <> 'auto_matched'
UNION ALL
SELECT run_id, NULL, candidate_id, 'billing_only', [candidate_id], coalesce(abs(amount), 0) FROM billing_only
