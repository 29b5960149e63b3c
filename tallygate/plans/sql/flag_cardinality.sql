WITH pairs AS (
    SELECT DISTINCT row_id, candidate_id, run_id, customer_service_id
    FROM candidates_by_version WHERE mapping_version = 'v2' AND best_tier
), counted AS (
    SELECT row_id, candidate_id, run_id,
        count(*) OVER (PARTITION BY row_id) AS line_candidates,
        count(DISTINCT customer_service_id) OVER (PARTITION BY row_id) AS line_services,
        count(*) OVER (PARTITION BY run_id, candidate_id) AS candidate_lines
    FROM pairs
)
SELECT *, if(candidate_lines > 1, 'many', 'one') || '_to_' || if(line_candidates > 1, 'many', 'one') AS shape,
    line_candidates > 1 AS review_only
FROM counted
