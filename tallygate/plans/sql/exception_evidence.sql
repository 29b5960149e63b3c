WITH offered AS (
    SELECT e.*,
        CASE WHEN coalesce(trim(case_id, ' '), '') = '' OR query_no IS NULL THEN 'unbound'
             WHEN (l.status <> 'auto_matched') IS NOT TRUE THEN 'not_unresolved' END AS refusal
    FROM run_journal e LEFT JOIN matched_lines l ON l.run_id = e.run_id AND l.row_id = e.row_id
    WHERE kind = 'evidence'
)
SELECT event_id, run_id, case_id, row_id,
    CASE WHEN refusal IS NOT NULL THEN refusal
         WHEN dense_rank() OVER (PARTITION BY refusal, run_id, case_id ORDER BY query_no) > 3 THEN 'over_budget'
         WHEN row_number() OVER (PARTITION BY refusal, run_id, case_id, query_no ORDER BY place) > 5 THEN 'over_limit'
         ELSE 'accepted' END AS verdict
FROM offered
