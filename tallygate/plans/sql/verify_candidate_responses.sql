WITH latest AS (
    SELECT * FROM run_journal QUALIFY place = max(place) OVER (PARTITION BY run_id, kind)
), checked AS (
    SELECT q.run_id, if(a.run_id IS NULL, ['no_response'], list_sort(list_distinct([
        if(q.binding.schema_version = a.binding.schema_version, NULL, 'schema_version'),
        if(q.binding.environment = a.binding.environment, NULL, 'environment'),
        if(q.binding.run_ref = a.binding.run_ref, NULL, 'run_ref'),
        if(q.binding.mapping_version = a.binding.mapping_version, NULL, 'mapping_version'),
        if(q.binding.schema_fingerprint = a.binding.schema_fingerprint, NULL, 'schema_fingerprint'),
        if(q.binding.input_hash = a.binding.input_hash, NULL, 'input_hash'),
        if(q.binding.account = a.binding.account, NULL, 'account'),
        if(q.run_id IN (SELECT run_id FROM run_journal ANTI JOIN invoice_rows USING (run_id, row_id)
                        WHERE kind = 'association'), 'line', NULL),
        if(q.run_id IN (SELECT run_id FROM run_journal ANTI JOIN billing_records USING (candidate_id)
                        WHERE kind = 'association' AND candidate_id IS NOT NULL), 'candidate', NULL)
    ]))) AS problems
    FROM latest q LEFT JOIN latest a ON a.run_id = q.run_id AND a.kind = 'response'
    WHERE q.kind = 'request'
)
SELECT run_id, len(problems) > 0 AS blocked, problems FROM checked
