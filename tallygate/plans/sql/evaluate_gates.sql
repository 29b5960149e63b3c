WITH recorded AS (
    SELECT ticket_id, last(gates ORDER BY place) FILTER (kind = 'gates') AS checklist,
        bool_or(kind = 'dispatch') AS wrote
    FROM ticket_journal WHERE kind IN ('gates', 'dispatch') GROUP BY ticket_id
), tested AS (
    SELECT *, [n::INT FOR n IN range(1, 15) IF checklist[n] IS NOT TRUE] AS failed_gates FROM recorded
)
SELECT ticket_id, len(failed_gates) = 0 AS passed, failed_gates,
    (SELECT codes FROM gate_codes)[failed_gates[1]] AS reason_code,
    wrote AND NOT passed AS wrote_anyway
FROM tested
