-- Every line, billing record and rule that links them, under each version of the rules.
WITH asked AS (
    SELECT l.*, r.* EXCLUDE (provider),
        CASE account_type WHEN 'supplier_invoice_account' THEN supplier_invoice_account
                          WHEN 'service_provider_account' THEN service_provider_account
                          WHEN 'metadata_account' THEN metadata_account
                          WHEN 'customer_billing_account' THEN customer_billing_account END AS account
    FROM normalize_lines l JOIN match_rules r ON r.provider = l.provider
)
SELECT mapping_version, row_id, candidate_id, rule_id, run_id, priority, rule_status, allow_shared_candidate,
    customer_service_id, priority = min(priority) OVER (PARTITION BY mapping_version, row_id) AS best_tier
FROM asked l JOIN (SELECT DISTINCT * FROM billing_records) b ON b.provider = l.provider AND b.account = l.account
WHERE (identifier_type = 'service_id' AND b.service_id = l.service_id_normalized
       OR identifier_type = 'alternate_id' AND b.alternate_id = l.alternate_id)
  AND l.period_start IS NOT NULL AND l.period_end IS NOT NULL AND b.period_start IS NOT NULL
  AND greatest(l.period_start, b.period_start) <= least(l.period_end, b.period_end)
