WITH newest AS (
    SELECT * FROM registry_snapshots JOIN validate_registries USING (snapshot_id)
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY environment)
), entries AS (
    SELECT snapshot_id, key AS operation, value AS entry
    FROM newest, json_each(if(code = 'VALID', registry, NULL), '$.operations')
), judged AS (
    SELECT ticket_id, operation, snapshot_id,
        CASE WHEN code IS DISTINCT FROM 'VALID' THEN 'no_registry'
             WHEN entry IS NULL THEN 'unsupported_operation'
             WHEN (entry -> 'implemented') = 'false' OR (entry ->> 'status') = 'blocked' THEN 'handler_not_ready'
             WHEN write_gate IS NOT TRUE THEN 'write_gate_off'
             WHEN list_contains(enabled_operations, operation) IS NOT TRUE THEN 'operation_not_enabled_in_environment'
             WHEN list_contains(allowed_operations, operation) IS NOT TRUE THEN 'not_allowed_for_tenant'
        END AS blocked_reason
    FROM tickets JOIN triage_tickets USING (ticket_id) JOIN resolve_tenants USING (ticket_id)
    JOIN tenant_map USING (mapping_id) LEFT JOIN newest USING (environment)
    LEFT JOIN entries USING (snapshot_id, operation)
)
SELECT ticket_id, operation, snapshot_id, blocked_reason IS NULL AS enabled, blocked_reason FROM judged
