SELECT run_id, file_id, provider, path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    if(count(*) OVER (PARTITION BY run_id) = 1, 'selected', 'ambiguous') AS selection,
    min(file_id) OVER (PARTITION BY provider, content) AS first_file_id
FROM invoice_files
UNION ALL
SELECT run_id, NULL, provider, NULL, NULL, NULL, 'missing', NULL
FROM recon_runs
WHERE run_id NOT IN (SELECT run_id FROM invoice_files UNION SELECT run_id FROM invoice_rows)
