-- Every line with its association and status, under each version of the rules.
WITH best AS (
    SELECT *, count(DISTINCT row_id) OVER (PARTITION BY mapping_version, run_id, candidate_id) AS sharers
    FROM candidates_by_version WHERE best_tier
), associated AS (
    SELECT mapping_version, row_id, list_sort(list(DISTINCT candidate_id)) AS found, max(sharers) AS sharers,
        coalesce(min(rule_id) FILTER (rule_status = 'verified'), min(rule_id)) AS rule_id
    FROM best GROUP BY ALL
)
SELECT l.*, a.rule_id, r.rule_status, coalesce(found, []) AS candidate_ids,
    b.candidate_id, b.customer_service_id, b.amount AS billing_amount,
    CASE WHEN found IS NULL THEN 'zero_match'
         WHEN len(found) > 1 THEN 'multi_match'
         WHEN b.customer_service_id IS NULL OR (sharers > 1 AND NOT r.allow_shared_candidate) THEN 'conflicting'
         WHEN r.rule_status <> 'verified' THEN 'provisional'
         ELSE 'auto_matched' END AS status
FROM (SELECT *, unnest(['v1', 'v2', 'v3']) AS mapping_version FROM normalize_lines) l
LEFT JOIN associated a ON a.mapping_version = l.mapping_version AND a.row_id = l.row_id
LEFT JOIN match_rules r ON r.rule_id = a.rule_id
LEFT JOIN (SELECT DISTINCT * FROM billing_records) b ON b.candidate_id = if(len(found) = 1, found[1], NULL)
