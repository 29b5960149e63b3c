WITH milestones AS (
    SELECT run_id, list(stage_no) FILTER (kind = 'stage' AND status = 'completed') AS completed,
        count(*) FILTER (kind = 'request') AS requests, min(place) FILTER (kind = 'request') AS requested,
        max(place) FILTER (kind = 'stored'
            AND path IN ('ParsedOutput/raw_parsed_invoice.csv', 'ParsedOutput/parser_manifest.json')) AS parsed
    FROM run_journal GROUP BY run_id
), files AS (
    SELECT run_id, list(path) FILTER (status = 'ok') AS sound,
        bool_or(starts_with(path, 'ReconciledOutput/')) AND bool_and(status = 'ok') AS published
    FROM verify_publication GROUP BY run_id
), stakes AS (
    SELECT e.run_id, count(*) FILTER (decision IS NULL) AS undecided,
        sum(amount_at_stake) FILTER (decision IS NULL) AS amount
    FROM exception_set e LEFT JOIN refined_report r ON r.row_id = e.row_id GROUP BY ALL
), checked AS (
    SELECT *, run_mode = 'reconciliation' AS is_full, list_sort(list_distinct([
        if(run_id IN (SELECT run_id FROM audit_run_stages), 'stages', NULL),
        if(run_id IN (SELECT run_id FROM normalize_lines JOIN row_accounting USING (run_id) WHERE balanced),
           NULL, 'accounting'),
        if(is_full AND p.decision = 'blocked', 'period', NULL),
        if(is_full AND (requests <> 1 OR blocked), 'lookup', NULL),
        if(is_full AND (parsed > requested OR list_has_all(
           sound, ['ParsedOutput/raw_parsed_invoice.csv', 'ParsedOutput/parser_manifest.json']) IS NOT TRUE),
           'parsed_output', NULL),
        if(is_full AND published IS NOT TRUE, 'publication', NULL),
        if(is_full AND undecided IS NOT NULL AND NOT list_contains(completed, 10), 'investigation', NULL)])) AS failed
    FROM recon_runs JOIN milestones USING (run_id) LEFT JOIN files USING (run_id) LEFT JOIN stakes USING (run_id)
    LEFT JOIN resolve_periods p USING (run_id) LEFT JOIN verify_candidate_responses USING (run_id)
    WHERE list_contains(completed, 13)
)
SELECT run_id, provider, run_mode, len(failed) = 0 AS proven, failed AS problems,
    if(is_full, coalesce(undecided, 0), NULL) AS open_exceptions,
    if(is_full, coalesce(amount, 0), NULL)::DECIMAL(28, 6) AS open_amount
FROM checked
