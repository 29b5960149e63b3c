WITH dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month_start
    FROM matched_lines
    WHERE status <> 'auto_matched' AND supplier_invoice_account IS NOT NULL
      AND service_id_normalized IS NOT NULL AND invoice_date IS NOT NULL
), starts AS (
    SELECT provider, supplier_invoice_account, service_id_normalized, month_start FROM dated
    EXCEPT
    SELECT provider, supplier_invoice_account, service_id_normalized, (month_start + to_months(1))::DATE FROM dated
)
SELECT provider, supplier_invoice_account, service_id_normalized,
    starts.month_start AS first_month, max(dated.month_start) AS last_month,
    count(DISTINCT dated.month_start)::INT AS months, count(*) AS line_count,
    sum(amount)::DECIMAL(28, 6) AS unresolved_amount, list_sort(list(DISTINCT status)) AS statuses
FROM dated ASOF JOIN starts USING (provider, supplier_invoice_account, service_id_normalized, month_start)
GROUP BY ALL HAVING count(DISTINCT dated.month_start) >= 3
