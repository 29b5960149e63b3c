WITH latest AS (
    SELECT ticket_id, message_id, doc -> 'result' AS result, status AS binding
    FROM logged_messages JOIN check_result_binding USING (message_id)
    WHERE direction = 'result' AND (doc ->> 'kind') = 'operation_verification'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY logged_at DESC, message_id DESC) = 1
)
SELECT ticket_id, message_id,
    CASE WHEN NOT in_scope THEN 'ignore' WHEN message_id IS NULL THEN 'pending' WHEN binding <> 'bound' THEN 'mismatch'
         WHEN (result ->> 'status') = 'verified_success' AND (result -> 'verified') = 'true'
              AND len(json_keys(result, '$.observed_state')) > 0 THEN 'close'
         ELSE 'leave_open' END AS disposition,
    CASE WHEN (result ->> 'write_attempted') IN ('yes', 'no') THEN result ->> 'write_attempted'
         WHEN message_id IS NOT NULL THEN 'unknown' END AS write_attempted
FROM tickets LEFT JOIN latest USING (ticket_id)
