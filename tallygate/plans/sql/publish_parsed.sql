SELECT run_id, r.provider,
    year(timezone('UTC', started_at))::INT AS year, month(timezone('UTC', started_at))::INT AS month,
    count(*) AS line_count, sum(amount)::DECIMAL(28, 6) AS amount_total,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
    count(*) FILTER (service_id_raw LIKE '0%') AS zero_led_ids,
    coalesce(warnings, 0) AS warning_count
FROM recon_runs r JOIN normalize_lines USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS warnings FROM quality_findings WHERE severity = 'warning' GROUP BY run_id)
    USING (run_id)
GROUP BY ALL
