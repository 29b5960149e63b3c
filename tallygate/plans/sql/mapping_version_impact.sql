SELECT was.provider, was.status AS current_status, would.status AS proposed_status, count(*) AS line_count,
    sum(was.amount)::DECIMAL(28, 6) AS supplier_amount,
    count(*) FILTER (was.candidate_id IS DISTINCT FROM would.candidate_id) AS candidate_changes
FROM matches_by_version was JOIN matches_by_version would USING (row_id)
WHERE was.mapping_version = 'v2' AND would.mapping_version = 'v3'
GROUP BY ALL
