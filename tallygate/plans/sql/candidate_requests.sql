SELECT run_id, 'v2' AS mapping_version, effective_start, effective_end,
    count(*) AS line_count, count(DISTINCT service_id_normalized) AS service_count,
    list_sort(list_distinct(list(supplier_invoice_account))) AS supplier_invoice_accounts,
    list_sort(list_distinct(list(service_provider_account))) AS service_provider_accounts,
    list_sort(list_distinct(list(metadata_account))) AS metadata_accounts
FROM recon_runs JOIN resolve_periods USING (run_id) JOIN normalize_lines USING (run_id)
WHERE run_mode = 'reconciliation' AND decision <> 'blocked'
GROUP BY ALL
