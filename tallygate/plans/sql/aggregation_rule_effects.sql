SELECT provider, rule_version, record_family, count(*) AS lines_in,
    count(DISTINCT (run_id, invoice_id, supplier_invoice_account, service_id_normalized, period_start, period_end))
        AS rows_out,
    sum(amount)::DECIMAL(28, 6) AS amount
FROM normalize_lines
JOIN (VALUES ('alder', 1, 'rec010')) rules(provider, rule_version, record_family) USING (provider, record_family)
GROUP BY ALL
