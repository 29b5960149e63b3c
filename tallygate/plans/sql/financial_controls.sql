WITH sound AS (
    SELECT run_id,
        coalesce(sum(written) FILTER (row_class = 'charge'), 0) AS charged,
        coalesce(sum(written) FILTER (row_class = 'charge' AND withheld_for IS NOT NULL), 0) AS withheld,
        (SELECT coalesce(sum(amount), 0) FROM normalize_lines l WHERE l.run_id = r.run_id) AS emitted,
        first(written ORDER BY row_id) FILTER (record_family IN ('rec001', 'header') AND written IS NOT NULL) AS stated
    FROM source_rows r
    WHERE run_id NOT IN (SELECT run_id FROM quality_findings WHERE run_failed)
    GROUP BY run_id
)
SELECT run_id, charged IS NOT NULL AS passed,
    charged::DECIMAL(28, 6) AS input_total,
    withheld::DECIMAL(28, 6) AS suppressed_total,
    emitted::DECIMAL(28, 6) AS output_total,
    (charged - withheld - emitted)::DECIMAL(28, 6) AS rounding_difference,
    stated::DECIMAL(28, 6) AS header_total,
    (stated - charged)::DECIMAL(28, 6) AS header_difference
FROM (SELECT DISTINCT run_id FROM invoice_rows) LEFT JOIN sound USING (run_id)
