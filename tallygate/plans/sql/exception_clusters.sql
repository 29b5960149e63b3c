WITH RECURSIVE neighbours AS (
    SELECT DISTINCT run_id, a.candidate_id, b.candidate_id AS neighbour
    FROM billing_candidates a JOIN billing_candidates b USING (run_id, row_id)
), reached AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.run_id, r.candidate_id, n.neighbour
    FROM reached r JOIN neighbours n ON n.run_id = r.run_id AND n.candidate_id = r.neighbour
), members AS (
    SELECT row_id, min(neighbour) AS label, count(DISTINCT neighbour) AS records
    FROM billing_candidates JOIN reached USING (run_id, candidate_id) GROUP BY row_id
)
SELECT min(row_id) AS cluster_id, run_id, count(*) AS line_count, max(records) AS candidate_count,
    count(*) FILTER (status <> 'auto_matched') AS unresolved_lines,
    (sum(amount) FILTER (status <> 'auto_matched'))::DECIMAL(28, 6) AS unresolved_amount
FROM matched_lines JOIN members USING (row_id)
GROUP BY run_id, label HAVING unresolved_lines > 0
