-- Distinct source rows with their class and, where it is valid, their amount.
SELECT *,
    CASE WHEN record_family IN ('rec004', 'rec005', 'rec006', 'rec010', 'SRVS', 'WUSG', 'detail') THEN 'charge'
         WHEN record_family IN ('rec001', 'rec002', 'header', 'note') THEN 'reference'
         ELSE 'unknown' END AS row_class,
    nullif(trim(suppress_reason, ' '), '') AS withheld_for,
    CASE WHEN regexp_full_match(trim(amount_text, ' '), '-?[0-9]{1,9}(\.[0-9]{1,6})?')
         THEN trim(amount_text, ' ')::DECIMAL(18, 6) END AS written
FROM (SELECT DISTINCT * FROM invoice_rows)
