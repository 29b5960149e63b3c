WITH charges AS (SELECT * FROM source_rows WHERE row_class = 'charge'),
found AS (
    SELECT row_id, 'UNKNOWN_LAYOUT' AS code, run_id, 'fatal' AS severity FROM source_rows WHERE row_class = 'unknown'
    UNION ALL
    SELECT row_id, 'INVALID_AMOUNT', run_id, 'fatal' FROM charges WHERE written IS NULL
    UNION ALL
    SELECT row_id, 'MISSING_SERVICE', run_id, 'warning' FROM charges
    WHERE coalesce(trim(service_id, ' '), '') = '' AND record_family <> 'rec004'
    UNION ALL
    SELECT row_id, 'MISSING_DESCRIPTION', run_id, 'warning' FROM charges
    WHERE coalesce(trim(description, ' '), '') = ''
    UNION ALL
    SELECT row_id, 'BAD_PERIOD', run_id, 'warning' FROM charges
    WHERE if(provider IN ('vine', 'maple'), invoice_date IS NULL, (period_start <= period_end) IS NOT TRUE)
)
SELECT *, bool_or(severity = 'fatal') OVER (PARTITION BY run_id) AS run_failed FROM found
