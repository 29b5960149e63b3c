WITH decided AS (
    SELECT run_id, requested_start, requested_end, invoice_start, invoice_end,
        CASE WHEN requested_start IS NULL AND requested_end IS NULL THEN 'derived'
             WHEN requested_start = invoice_start AND requested_end = invoice_end THEN 'matched'
             WHEN environment <> 'prod' AND trim(period_override.reason, ' ') <> ''
                  AND trim(period_override.actor, ' ') <> ''
                  AND regexp_full_match(period_override.expires_at,
                                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                  AND try_cast(period_override.expires_at AS TIMESTAMPTZ) > started_at THEN 'overridden'
             ELSE 'blocked' END AS decision
    FROM recon_runs JOIN (
        SELECT run_id, min(period_start) AS invoice_start, max(period_end) AS invoice_end
        FROM normalize_lines GROUP BY run_id) USING (run_id)
)
SELECT *, if(decision = 'blocked', NULL, invoice_start) AS effective_start,
    if(decision = 'blocked', NULL, invoice_end) AS effective_end
FROM decided
