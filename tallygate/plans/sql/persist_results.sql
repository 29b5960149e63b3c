WITH enabled AS (
    SELECT * FROM matches_by_version JOIN recon_runs USING (run_id) WHERE run_mode = 'reconciliation' AND persist_core
), one AS (
    SELECT * FROM enabled WHERE mapping_version = 'v1' AND started_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
), two AS (
    SELECT * FROM enabled WHERE mapping_version = 'v2' AND started_at >= TIMESTAMPTZ '2023-09-01 00:00:00+00'
)
SELECT row_id, run_id, status, candidate_id, mapping_version, 'kept' AS merge_action
FROM one ANTI JOIN two USING (row_id)
UNION ALL
SELECT two.row_id, two.run_id, two.status, two.candidate_id, two.mapping_version,
    CASE WHEN one.row_id IS NULL THEN 'inserted'
         WHEN one.status <> two.status OR one.candidate_id IS DISTINCT FROM two.candidate_id THEN 'updated'
         ELSE 'unchanged' END
FROM two LEFT JOIN one ON one.row_id = two.row_id
