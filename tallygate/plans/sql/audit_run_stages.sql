WITH history AS (
    SELECT *, max(stage_no::BIGINT) OVER earlier AS highest,
        count(*) FILTER (status = 'failed') OVER earlier AS failures,
        count(*) FILTER (stage_no = 13 AND status = 'completed') OVER earlier AS validations
    FROM run_journal JOIN recon_runs USING (run_id)
    WHERE kind = 'stage' AND stage_no IS NOT NULL
    WINDOW earlier AS (PARTITION BY run_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tested AS (
    SELECT event_id, unnest([
        if(stage_no < highest, 'out_of_order', NULL),
        if(failures > 0, 'after_failure', NULL),
        if(stage_no = 14 AND status IN ('completed', 'skipped') AND validations = 0, 'no_validation', NULL),
        if(run_mode = 'reconciliation' AND stage_no - coalesce(highest, 0) > 1, 'stage_gap', NULL),
        if(run_mode = 'reconciliation' AND status = 'skipped'
           AND (stage_no NOT IN (8, 10, 14) OR stage_no = 8 AND persist_core), 'skipped_required', NULL),
        if(run_mode = 'parser_validation' AND stage_no BETWEEN 6 AND 12 AND status = 'completed',
           'matching_reported', NULL)]) AS finding, run_id, stage_no
    FROM history
)
SELECT * FROM tested WHERE finding IS NOT NULL
