-- The reason code of each of the 14 gates, gate 1 first.
SELECT ['NOT_M365', 'NOT_SINGLE_OPERATION', 'RITM_NOT_APPROVED', 'ACTION_NOT_APPROVED', 'ACTION_NOT_APPROVED',
        'PLAN_CHANGED', 'APPROVAL_ALREADY_CONSUMED', 'TENANT_NOT_FOUND', 'AUTOMATION_NOT_ENABLED', 'TARGET_NOT_FOUND',
        'UNSUPPORTED_OPERATION', 'CONCURRENCY_CONFLICT', 'TENANT_MISMATCH', 'GENERIC_EXECUTE_NOT_PRODUCTION_PATH'
       ] AS codes
