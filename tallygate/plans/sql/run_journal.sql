-- Distinct run events, numbered in journal order.
SELECT *, row_number() OVER (ORDER BY ts, event_id) AS place FROM (SELECT DISTINCT * FROM run_events)
