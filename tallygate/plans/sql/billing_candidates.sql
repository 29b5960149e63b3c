SELECT row_id, candidate_id, rule_id, run_id, priority, rule_status, best_tier
FROM candidates_by_version WHERE mapping_version = 'v2'
