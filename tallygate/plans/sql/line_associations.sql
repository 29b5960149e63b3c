SELECT row_id, run_id, rule_id, rule_status, candidate_ids, len(candidate_ids) AS candidate_count,
    len(candidate_ids) = 1 AND rule_status = 'verified' AS auto_match_authorized
FROM matched_lines
