WITH identified AS (
    SELECT *, if(direction = 'request', '$.request_id', '$.result.request_id') AS id_path,
        if(json_type(doc, id_path) = 'VARCHAR', doc ->> id_path, NULL) AS request_id
    FROM logged_messages
), requests AS (
    SELECT * FROM identified WHERE direction = 'request' AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, message_id) = 1
), results AS (
    SELECT * FROM identified WHERE direction = 'result'
), bound AS (
    SELECT unnest(['correlation_id', 'cmdb_tenant_id', 'operation', 'operation_schema_version', 'risk', 'attempt_id',
        'claim_id', 'ticket.table', 'ticket.sys_id', 'ticket.number', 'ticket.state_version', 'customer.id',
        'target.resolved_object_id', 'plan.fingerprint', 'approval.activity_id', 'execution_binding.fingerprint'
    ]) AS source, replace(source, '.', '_') AS field
    UNION ALL
    VALUES ('target.identifier', 'target_identifier_hash'), ('tenant_assertion.assertion', 'tenant_assertion_hash')
), differences AS (
    SELECT a.message_id, list(field ORDER BY field) AS differing
    FROM results a JOIN requests q USING (request_id), bound
    WHERE json_type(q.doc, '$.' || source) = 'VARCHAR'
      AND (json_type(a.doc, '$.result.' || field) = 'VARCHAR' AND (a.doc ->> ('$.result.' || field)) =
           if(field LIKE '%hash', sha256(q.doc ->> ('$.' || source)), q.doc ->> ('$.' || source))) IS NOT TRUE
    GROUP BY a.message_id
)
SELECT a.message_id, a.request_id,
    CASE WHEN q.message_id IS NULL THEN 'no_request' WHEN differing IS NULL THEN 'bound'
         ELSE 'RESULT_BINDING_MISMATCH' END AS status,
    coalesce(differing, []) AS differing
FROM results a LEFT JOIN requests q ON q.request_id = a.request_id
LEFT JOIN differences d ON d.message_id = a.message_id
UNION ALL
SELECT message_id, request_id, 'no_result', [] FROM requests ANTI JOIN results USING (request_id)
