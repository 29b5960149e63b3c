SELECT ticket_id, operation,
    ['standard', 'high'][1 + (CASE
        WHEN operation IN ('create_user', 'assign_license', 'enable_user') THEN false
        WHEN operation IN ('disable_user', 'grant_admin_role') THEN true
        WHEN operation = 'assign_group' THEN role_assignable
        WHEN operation = 'remove_license' THEN has_mailbox
        WHEN operation = 'reset_password' THEN privileged END)::INT] AS risk,
    CASE WHEN risk IS NOT NULL THEN NULL
         WHEN operation IN ('assign_group', 'remove_license', 'reset_password') THEN 'AMBIGUOUS_INFORMATION'
         ELSE 'UNSUPPORTED_OPERATION' END AS reason_code
FROM resolved_tickets
