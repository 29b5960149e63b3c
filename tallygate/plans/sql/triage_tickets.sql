WITH listed AS (
    SELECT *,
        list_distinct([trim(v, ' ') FOR v IN coalesce(customer_ids, []) IF trim(v, ' ') <> '']) AS who,
        list_distinct([trim(v, ' ') FOR v IN coalesce(operations, []) IF trim(v, ' ') <> '']) AS what,
        list_distinct([trim(v, ' ') FOR v IN coalesce(targets, []) IF trim(v, ' ') <> '']) AS whom,
        CASE WHEN NOT in_scope THEN 'NOT_M365'
             WHEN in_scope IS NULL THEN 'AMBIGUOUS_INFORMATION'
             WHEN len(who) > 1 OR len(what) > 1 OR len(whom) > 1 OR contains(whom[1], '*') THEN 'NOT_SINGLE_OPERATION'
             WHEN len(who) * len(what) * len(whom) = 0 OR len(missing_fields) > 0 THEN 'MISSING_INFORMATION'
             WHEN len(ambiguities) > 0 THEN 'AMBIGUOUS_INFORMATION' END AS reason_code
    FROM tickets
)
SELECT ticket_id, reason_code IS NULL AS accepted, reason_code, if(accepted, who[1], NULL) AS customer_id,
    if(accepted, what[1], NULL) AS operation, if(accepted, whom[1], NULL) AS target
FROM listed
