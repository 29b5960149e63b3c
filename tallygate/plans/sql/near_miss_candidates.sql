-- Ids are compared as code points, because DuckDB's own edit distance counts bytes.
WITH ids AS (
    SELECT *, translate(trim(service_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
    FROM raw_report WHERE length(trim(service_id, ' ')) >= 6
), pairs AS (
    SELECT l.row_id, b.candidate_id, l.run_id, if(l.id = b.id, 0, 1) AS distance
    FROM ids l JOIN ids b ON b.run_id = l.run_id
    WHERE l.status = 'zero_match' AND b.status = 'billing_only' AND levenshtein(l.id, b.id) <= 4
      AND len([n FOR n IN range(0, length(l.id) + 1) IF left(l.id, n) = left(b.id, n)
               AND (substring(l.id, n + 2) IN (substring(b.id, n + 1), substring(b.id, n + 2))
                    OR substring(l.id, n + 1) = substring(b.id, n + 2))]) > 0
)
SELECT *, count(*) OVER (PARTITION BY row_id) = 1 AND count(*) OVER (PARTITION BY run_id, candidate_id) = 1 AS sole
FROM pairs
