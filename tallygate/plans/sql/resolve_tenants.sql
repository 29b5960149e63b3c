WITH mapped AS (
    SELECT ticket_id, m.*, count(mapping_id) OVER (PARTITION BY ticket_id) AS active_mappings
    FROM triage_tickets t LEFT JOIN (SELECT * FROM tenant_map WHERE active) m ON m.customer_id = t.customer_id
    WHERE accepted
)
SELECT DISTINCT ticket_id, active_mappings,
    CASE WHEN active_mappings = 0 OR active_mappings = 1 AND tenant_id IS NULL THEN 'TENANT_NOT_FOUND'
         WHEN active_mappings > 1 THEN 'TENANT_AMBIGUOUS'
         WHEN automation_enabled IS NOT TRUE THEN 'AUTOMATION_NOT_ENABLED'
         WHEN lower(token_tenant_id) IS DISTINCT FROM lower(tenant_id)
           OR lower(organization_id) IS DISTINCT FROM lower(tenant_id) THEN 'TENANT_MISMATCH' END AS reason_code,
    if(reason_code IS NULL, mapping_id, NULL) AS mapping_id,
    if(reason_code IS NULL, lower(tenant_id), NULL) AS tenant_id
FROM mapped
