WITH spans AS (
    SELECT run_id, min(period_start) AS first_day, max(period_end) AS last_day FROM normalize_lines GROUP BY run_id
), accounts AS (
    SELECT DISTINCT run_id, provider,
        unnest([supplier_invoice_account, service_provider_account, metadata_account]) AS account
    FROM normalize_lines
)
SELECT DISTINCT run_id, candidate_id, provider, account, service_id, customer_service_id, amount
FROM spans JOIN accounts USING (run_id) JOIN billing_records USING (provider, account)
ANTI JOIN billing_candidates USING (run_id, candidate_id)
WHERE first_day IS NOT NULL AND last_day IS NOT NULL AND period_start IS NOT NULL
  AND greatest(first_day, period_start) <= least(last_day, period_end)
