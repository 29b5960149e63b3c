WITH parsed AS (
    SELECT snapshot_id, doc FROM registry_snapshots LEFT JOIN readable_texts ON text = registry
), entries AS (
    SELECT snapshot_id, key AS name, value AS entry FROM parsed, json_each(doc, '$.operations')
    WHERE json_type(doc, '$.operations') = 'OBJECT'
), flaws AS (
    SELECT snapshot_id, unnest(CASE WHEN doc IS NULL THEN ['unreadable']
        WHEN json_type(doc) <> 'OBJECT' THEN ['structure']
        ELSE [if((doc -> 'schema_version') = '"1.0"', NULL, 'schema_version'),
              if((doc -> 'future_write_tool_model') = '"explicit_per_operation_tools"',
                 NULL, 'future_write_tool_model'),
              if((doc -> 'generic_execute_production_allowed') = 'false', NULL, 'generic_execute_production_allowed'),
              if(json_type(doc, '$.operations') = 'OBJECT', NULL, 'operations')] END) AS flaw
    FROM parsed
    UNION ALL
    SELECT snapshot_id, name || '.name' FROM entries WHERE NOT regexp_full_match(name, '[a-z][a-z0-9_]{0,63}')
    UNION ALL
    SELECT snapshot_id, name || '.' || unnest(if(json_type(entry) = 'OBJECT', [
        if(json_type(entry, '$.implemented') = 'BOOLEAN', NULL, 'implemented'),
        if((entry -> 'enabled_by_default') = 'false', NULL, 'enabled_by_default'),
        if((entry -> 'generic_execute_production_allowed') = 'false', NULL, 'generic_execute_production_allowed'),
        if((entry ->> 'future_production_tool') = 'm365_graph_' || name, NULL, 'future_production_tool'),
        if((entry -> '$.parameter_schema.additionalProperties') = 'false', NULL, 'parameter_schema'),
        if((entry -> '$.intended_state_schema.additionalProperties') = 'false', NULL, 'intended_state_schema')
    ], ['structure']))
    FROM entries
), listed AS (
    SELECT snapshot_id, list_sort(list_distinct(list(flaw))) AS problems FROM flaws GROUP BY snapshot_id
)
SELECT snapshot_id,
    CASE WHEN doc IS NULL THEN 'DEPENDENCY_UNAVAILABLE' WHEN len(problems) > 0 THEN 'INVALID_OPERATION_REGISTRY'
         ELSE 'VALID' END AS code,
    problems, if(code = 'VALID', len(json_keys(doc, '$.operations')), NULL)::INT AS operation_count
FROM parsed JOIN listed USING (snapshot_id)
