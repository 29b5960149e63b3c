WITH incoming AS (
    SELECT run_id, count(*) AS raw_rows,
        count(*) FILTER (row_class = 'charge') AS charge_rows,
        count(*) FILTER (row_class = 'reference') AS reference_rows,
        count(*) FILTER (disposition = 'suppressed') AS suppressed_rows,
        count(*) FILTER (disposition = 'aggregation_input') AS aggregation_in,
        count(*) FILTER (disposition = 'passthrough') AS passthrough_rows
    FROM classify_source_rows GROUP BY run_id
), outgoing AS (
    SELECT run_id, count(*) FILTER (aggregated) AS aggregation_out, count(row_id) AS normalized_rows,
        coalesce(sum(source_rows) FILTER (aggregated), 0) AS absorbed
    FROM incoming LEFT JOIN aggregate_usage_lines USING (run_id) GROUP BY run_id
)
SELECT * EXCLUDE (absorbed),
    raw_rows = charge_rows + reference_rows AND normalized_rows = passthrough_rows + aggregation_out
        AND absorbed = aggregation_in AS balanced
FROM incoming JOIN outgoing USING (run_id)
