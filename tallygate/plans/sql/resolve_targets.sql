WITH counted AS (
    SELECT t.ticket_id, operation, identifier_type, count(DISTINCT object_id) AS match_count, min(object_id) AS found
    FROM tickets t JOIN triage_tickets USING (ticket_id) JOIN resolve_tenants r USING (ticket_id)
    LEFT JOIN directory_objects d ON lower(d.tenant_id) = r.tenant_id AND object_type = 'user'
        AND lower(target) = lower(CASE identifier_type WHEN 'object_id' THEN object_id
                                  WHEN 'user_principal_name' THEN user_principal_name
                                  WHEN 'immutable_create_key' THEN immutable_create_key END)
    WHERE r.reason_code IS NULL GROUP BY ALL
)
SELECT ticket_id, match_count,
    CASE WHEN (identifier_type IN ('object_id', 'user_principal_name', 'immutable_create_key')) IS NOT TRUE
             THEN 'MISSING_INFORMATION'
         WHEN match_count > 1 OR match_count = 1 AND operation = 'create_user' THEN 'TARGET_AMBIGUOUS'
         WHEN match_count = 0 AND operation <> 'create_user' THEN 'TARGET_NOT_FOUND' END AS reason_code,
    if(reason_code IS NULL, found, NULL) AS object_id
FROM counted
