WITH paused AS (
    SELECT run_id, list(stage_no) FILTER (status IN ('completed', 'skipped')) AS done
    FROM run_journal JOIN recon_runs USING (run_id)
    WHERE kind = 'stage' AND run_mode = 'reconciliation'
    GROUP BY run_id
    HAVING count(*) FILTER (stage_no = 5 AND status = 'completed') > 0
       AND count(*) FILTER (stage_no = 13 AND status = 'completed' OR status = 'failed') = 0
), judged AS (
    SELECT run_id,
        coalesce(list_min([n FOR n IN range(6, 13) IF NOT list_contains(done, n)]), 13)::INT AS resumed_at_stage,
        CASE WHEN run_id NOT IN (SELECT run_id FROM normalize_lines) THEN 'NO_LINES'
             WHEN run_id IN (SELECT run_id FROM resolve_periods WHERE decision = 'blocked') THEN 'PERIOD_MISMATCH'
             WHEN run_id IN (SELECT run_id FROM verify_candidate_responses WHERE blocked) THEN 'RESPONSE_MISMATCH'
             ELSE 'completed' END AS outcome
    FROM paused
)
SELECT * FROM judged LEFT JOIN (
    SELECT run_id, 'completed' AS outcome, count(*) AS report_rows,
        count(*) FILTER (status = 'auto_matched') AS auto_matched,
        count(*) FILTER (status <> 'auto_matched') AS exceptions, count(decision) AS reviewed
    FROM refined_report GROUP BY run_id) USING (run_id, outcome)
