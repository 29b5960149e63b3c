WITH latest AS (
    SELECT * FROM run_journal WHERE path IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY run_id, path, kind)
), compared AS (
    SELECT run_id, path,
        CASE WHEN s.event_id IS NULL THEN 'missing' WHEN f.event_id IS NULL THEN 'extra'
             WHEN f.size_bytes = s.size_bytes AND lower(f.sha256) = lower(s.sha256) THEN 'ok'
             ELSE 'changed' END AS status,
        f.size_bytes AS frozen_bytes, s.size_bytes AS stored_bytes
    FROM (SELECT * FROM latest WHERE kind = 'frozen') f
    FULL JOIN (SELECT * FROM latest WHERE kind = 'stored') s USING (run_id, path)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY run_id) AS run_verified FROM compared
