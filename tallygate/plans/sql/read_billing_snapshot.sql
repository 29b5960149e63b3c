SELECT DISTINCT candidate_id, provider, account AS lookup_account, service_id, alternate_id,
    customer_service_id, period_start, period_end, amount AS billed_amount,
    provider IS NOT NULL AND account IS NOT NULL AND period_start IS NOT NULL
        AND (service_id IS NOT NULL OR alternate_id IS NOT NULL)
        AND (period_end IS NULL OR period_end >= period_start) AS usable,
    'v2' AS mapping_version
FROM billing_records
