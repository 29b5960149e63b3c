SELECT min(row_id) AS first_row_id, provider, supplier_invoice_account, service_id_normalized,
    period_start, period_end, amount, count(*) AS line_count, list_sort(list(DISTINCT invoice_id)) AS invoice_ids,
    (amount * (count(DISTINCT invoice_id) - 1))::DECIMAL(28, 6) AS excess_amount
FROM normalize_lines
WHERE amount > 0 AND invoice_id IS NOT NULL AND supplier_invoice_account IS NOT NULL AND description IS NOT NULL
  AND service_id_normalized IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL
GROUP BY provider, supplier_invoice_account, service_id_normalized, record_family, description,
    period_start, period_end, amount
HAVING count(DISTINCT invoice_id) > 1
