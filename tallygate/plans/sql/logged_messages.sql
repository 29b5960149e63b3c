-- Distinct messages with their payload as JSON, where it is readable.
SELECT * FROM (SELECT DISTINCT * FROM envelope_log) LEFT JOIN readable_texts ON text = payload
