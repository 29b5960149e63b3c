WITH evidence AS (
    SELECT e.row_id, count(*) AS found, arg_max(e.case_id, place) AS case_id
    FROM exception_evidence e JOIN run_journal USING (event_id) WHERE verdict = 'accepted' GROUP BY ALL
)
SELECT r.*, coalesce(found, 0) AS evidence_count, case_id, actor AS reviewer, decision, ts AS reviewed_at
FROM raw_report r
LEFT JOIN evidence e ON e.row_id = r.row_id
LEFT JOIN standing_reviews v ON v.row_id = r.row_id
