SELECT row_id, run_id, row_class,
    CASE WHEN row_class <> 'charge' THEN NULL
         WHEN withheld_for IS NOT NULL THEN 'suppressed'
         WHEN provider = 'alder' AND record_family = 'rec010' THEN 'aggregation_input'
         ELSE 'passthrough' END AS disposition,
    CASE WHEN row_class = 'charge' THEN withheld_for END AS reason
FROM source_rows
