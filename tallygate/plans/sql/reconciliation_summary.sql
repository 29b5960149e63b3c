SELECT CASE grouping(provider, run_id, status) WHEN 0 THEN 'status' WHEN 1 THEN 'run' WHEN 3 THEN 'provider'
            ELSE 'total' END AS level,
    provider, run_id, status, count(*) AS row_count,
    count(*) FILTER (status <> 'auto_matched') AS exception_count,
    coalesce(sum(supplier_amount), 0)::DECIMAL(28, 6) AS supplier_amount,
    coalesce(sum(supplier_amount) FILTER (status <> 'auto_matched'), 0)::DECIMAL(28, 6) AS unresolved_amount,
    coalesce(sum(billing_amount) FILTER (status = 'billing_only'), 0)::DECIMAL(28, 6) AS billing_only_amount
FROM raw_report GROUP BY ROLLUP (provider, run_id, status)
