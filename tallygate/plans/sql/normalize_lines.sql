WITH charges AS (
    SELECT *, nullif(trim(service_id, ' '), '') AS service,
        (date_trunc('month', invoice_date) - to_months(if(provider = 'maple', 1, 0)))::DATE AS billed_month
    FROM source_rows
    WHERE row_class = 'charge' AND withheld_for IS NULL
      AND run_id NOT IN (SELECT run_id FROM quality_findings WHERE severity = 'fatal')
)
SELECT row_id, run_id, provider, invoice_id, invoice_date,
    supplier_invoice_account, service_provider_account, metadata_account, customer_billing_account,
    record_family, service_id AS service_id_raw,
    CASE WHEN provider <> 'alder' THEN service
         WHEN record_family = 'rec004' THEN '10000'
         WHEN regexp_full_match(service, '0+') THEN '0'
         ELSE regexp_replace(service, '^0+', '') END AS service_id_normalized,
    nullif(trim(alternate_id, ' '), '') AS alternate_id,
    description,
    if(provider IN ('vine', 'maple'), billed_month, period_start) AS period_start,
    if(provider IN ('vine', 'maple'), last_day(billed_month), period_end) AS period_end,
    if(provider = 'elm', round(written, 2), written)::DECIMAL(18, 6) AS amount,
    source_file, source_row, source_fields
FROM charges
