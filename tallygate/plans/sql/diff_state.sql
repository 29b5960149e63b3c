SELECT ticket_id, operation, object_id,
    coalesce(['write', 'no_op'][1 + (CASE
        WHEN operation IN ('assign_group', 'assign_license', 'grant_admin_role') AND resource_id IS NOT NULL
            THEN list_contains(assigned, resource_id)
        WHEN operation = 'remove_license' AND resource_id IS NOT NULL THEN NOT list_contains(assigned, resource_id)
        WHEN operation = 'disable_user' THEN NOT account_enabled
        WHEN operation = 'enable_user' THEN account_enabled
        WHEN operation IN ('create_user', 'reset_password') THEN false END)::INT], 'unknown') AS action
FROM resolved_tickets
