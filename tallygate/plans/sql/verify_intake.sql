WITH checked AS (
    SELECT f.file_id, f.run_id, list_sort(list_distinct(CASE
        WHEN r.run_id IS NULL THEN ['run']
        WHEN intake_mode = 'provider_api' AND manifest IS NULL THEN ['manifest']
        WHEN intake_mode = 'provider_api' THEN [
            if(manifest.size_bytes = octet_length(content), NULL, 'size_bytes'),
            if(lower(manifest.sha256) = sha256(content), NULL, 'sha256'),
            if(manifest.selection_scope = 'single_invoice', NULL, 'selection_scope'),
            if(trim(manifest.account, ' ') <> '' AND trim(manifest.invoice_id, ' ') <> ''
               AND trim(manifest.parser_contract, ' ') <> '' AND manifest.period_start <= manifest.period_end,
               NULL, 'binding')]
        WHEN run_mode <> 'reconciliation' THEN []
        WHEN receipt IS NULL THEN ['receipt']
        ELSE [
            if(receipt.environment = r.environment, NULL, 'environment'),
            if(receipt.provider = r.provider, NULL, 'provider'),
            if(receipt.source_path = f.path, NULL, 'source_path'),
            if(receipt.purpose = 'reconciliation', NULL, 'purpose'),
            if(receipt.move_mode = 'move', NULL, 'move_mode'),
            if(receipt.can_run, NULL, 'can_run')] END)) AS problems
    FROM invoice_files f LEFT JOIN recon_runs r ON r.run_id = f.run_id
)
SELECT file_id, run_id, len(problems) = 0 AS ok, problems FROM checked
