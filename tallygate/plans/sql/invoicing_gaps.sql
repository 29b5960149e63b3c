WITH periods AS (
    SELECT provider, supplier_invoice_account AS account, service_id_normalized AS service_id, period_start,
        max(period_end) OVER (PARTITION BY provider, supplier_invoice_account, service_id_normalized
                              ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM normalize_lines
    WHERE supplier_invoice_account IS NOT NULL AND service_id_normalized IS NOT NULL AND period_start <= period_end
)
SELECT provider, account, service_id, covered_to + 1 AS gap_start, period_start - 1 AS gap_end,
    (period_start - covered_to - 1)::INTEGER AS gap_days
FROM periods WHERE period_start > covered_to + 1
