WITH checked AS (
    SELECT u.event_id, u.ticket_id, c.event_id AS claim_event_id,
        if(c.event_id IS NULL, ['no_claim'], list_sort(list_distinct([
            if(u.attempt_id = c.attempt_id, NULL, 'attempt_id'),
            if(u.expected_version = c.expected_version, NULL, 'expected_version'),
            if(u.fingerprint = c.fingerprint, NULL, 'fingerprint'),
            if(u.ref_id = c.ref_id, NULL, 'ref_id'),
            if(u.binding.assertion_id = c.binding.assertion_id, NULL, 'binding.assertion_id'),
            if(u.binding.assertion_sha256 = c.binding.assertion_sha256, NULL, 'binding.assertion_sha256'),
            if(u.binding.expires_at = c.binding.expires_at, NULL, 'binding.expires_at'),
            if(u.binding.fingerprint = c.binding.fingerprint, NULL, 'binding.fingerprint'),
            if(u.binding.issued_at = c.binding.issued_at, NULL, 'binding.issued_at'),
            if(c.expires_at > u.ts, NULL, 'lease')]))) AS problems
    FROM ticket_journal u
    LEFT JOIN ticket_journal c
        ON c.kind = 'claim' AND c.ticket_id = u.ticket_id AND c.claim_id = u.claim_id AND c.place < u.place
    WHERE u.kind = 'consume'
    QUALIFY row_number() OVER (PARTITION BY u.event_id ORDER BY c.place DESC) = 1
)
SELECT event_id, ticket_id, claim_event_id, len(problems) = 0 AS ok, problems FROM checked
