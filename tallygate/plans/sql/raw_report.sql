SELECT run_id, row_id, candidate_id, status, provider, invoice_id, supplier_invoice_account AS account,
    service_id_normalized AS service_id, description, period_start, period_end,
    amount AS supplier_amount, billing_amount, source_fields
FROM matched_lines
UNION ALL
SELECT DISTINCT o.run_id, NULL, candidate_id, 'billing_only', b.provider, NULL, b.account,
    b.service_id, NULL, b.period_start, b.period_end, NULL, b.amount, NULL
FROM billing_only o JOIN billing_records b USING (candidate_id)
