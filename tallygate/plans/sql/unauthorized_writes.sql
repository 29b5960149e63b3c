WITH approvals AS (
    SELECT a.event_id, a.ticket_id, a.place, p.place AS plan_place, p.fingerprint, p.planned.operation
    FROM bind_approvals b JOIN ticket_journal a USING (event_id) JOIN ticket_journal p ON p.event_id = plan_event_id
    WHERE verdict IN ('bound', 'superseded')
), allowed AS (
    SELECT snapshot_id, key AS operation
    FROM registry_snapshots JOIN validate_registries USING (snapshot_id),
        json_each(if(code = 'VALID', registry, NULL), '$.operations')
    WHERE write_gate AND list_contains(enabled_operations, key) AND (value -> 'implemented') = 'true'
      AND (value ->> 'status') IS DISTINCT FROM 'blocked'
), dated AS (
    SELECT j.*, (SELECT first(snapshot_id ORDER BY taken_at DESC, snapshot_id DESC) FROM registry_snapshots s
                 WHERE s.environment = t.environment AND taken_at <= j.ts) AS snapshot_id,
        (SELECT last([n FOR n IN range(1, 15) IF g.gates[n] IS NOT TRUE][1] ORDER BY g.place) FROM ticket_journal g
         WHERE g.kind = 'gates' AND g.ticket_id = j.ticket_id AND g.place < j.place) AS false_gate
    FROM ticket_journal j LEFT JOIN tickets t USING (ticket_id) WHERE kind = 'consume'
), uses AS (
    SELECT u.ticket_id, u.attempt_id, u.place,
        CASE WHEN a.event_id IS NULL THEN 'ACTION_NOT_APPROVED'
             WHEN EXISTS (SELECT 1 FROM ticket_journal later WHERE later.kind = 'plan' AND later.ticket_id = u.ticket_id
                          AND later.place > a.plan_place AND later.place < u.place
                          AND (later.fingerprint = a.fingerprint) IS NOT TRUE) THEN 'PLAN_CHANGED'
             WHEN r.approval_use > 1 THEN 'APPROVAL_ALREADY_CONSUMED'
             WHEN allowed.operation IS NULL THEN 'UNSUPPORTED_OPERATION'
             WHEN NOT c.ok OR r.claim_use > 1 THEN 'CONCURRENCY_CONFLICT'
             ELSE (SELECT codes FROM gate_codes)[false_gate] END AS failed_gate
    FROM dated u
    JOIN check_claims c ON c.event_id = u.event_id
    JOIN detect_replays r ON r.event_id = u.event_id
    LEFT JOIN approvals a ON a.event_id = u.ref_id AND a.ticket_id = u.ticket_id AND a.place < u.place
    LEFT JOIN allowed ON allowed.snapshot_id = u.snapshot_id AND allowed.operation = a.operation
), writes AS (
    SELECT w.event_id, w.ticket_id, w.attempt_id, w.place,
        bool_or(u.failed_gate IS NULL) FILTER (u.place IS NOT NULL) AS covered,
        first(u.failed_gate ORDER BY u.place) AS first_code
    FROM ticket_journal w
    LEFT JOIN uses u ON u.ticket_id = w.ticket_id AND u.attempt_id = w.attempt_id AND u.place < w.place
    WHERE w.kind = 'dispatch' GROUP BY ALL
)
SELECT event_id, ticket_id, attempt_id,
    CASE WHEN covered THEN 'repeated_write' WHEN NOT covered THEN 'not_authorized'
         ELSE 'no_claim_consumed' END AS finding,
    if(covered, NULL, first_code) AS reason_code
FROM writes
QUALIFY covered IS NOT TRUE OR row_number() OVER (PARTITION BY ticket_id, attempt_id, covered ORDER BY place) > 1
