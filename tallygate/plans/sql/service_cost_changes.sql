WITH costs AS (
    SELECT provider, supplier_invoice_account, service_id_normalized,
        date_trunc('month', invoice_date)::DATE AS month_start, sum(amount)::DECIMAL(28, 6) AS cost
    FROM normalize_lines
    WHERE supplier_invoice_account IS NOT NULL AND service_id_normalized IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT * REPLACE ((month_start + to_months(1))::DATE AS month_start) FROM costs
), compared AS (
    SELECT provider, supplier_invoice_account, service_id_normalized, month_start,
        CASE WHEN shifted.cost IS NULL THEN 'new' WHEN costs.cost IS NULL THEN 'ceased'
             WHEN 5 * abs(costs.cost - shifted.cost) <= abs(shifted.cost) THEN NULL
             WHEN costs.cost > shifted.cost THEN 'increased' ELSE 'decreased' END AS change_type,
        shifted.cost AS previous_amount, costs.cost AS current_amount
    FROM costs FULL JOIN shifted USING (provider, supplier_invoice_account, service_id_normalized, month_start)
)
SELECT * FROM compared
SEMI JOIN costs USING (provider, supplier_invoice_account, month_start)
SEMI JOIN shifted USING (provider, supplier_invoice_account, month_start)
WHERE change_type IS NOT NULL
