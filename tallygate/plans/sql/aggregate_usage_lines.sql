SELECT min(row_id) AS row_id, run_id, service_id_normalized, period_start, period_end,
    true AS aggregated, count(*) AS source_rows, sum(amount)::DECIMAL(28, 6) AS amount
FROM normalize_lines
WHERE provider = 'alder' AND record_family = 'rec010'
GROUP BY run_id, invoice_id, supplier_invoice_account, service_id_normalized, period_start, period_end
UNION ALL
SELECT row_id, run_id, service_id_normalized, period_start, period_end, false, 1, amount
FROM normalize_lines
WHERE NOT (provider = 'alder' AND record_family = 'rec010')
