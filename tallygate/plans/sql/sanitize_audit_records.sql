SELECT event_id, run_id, ts, kind, stage_no, status, sha256(binding.account) AS account_hash,
    (length(note) > 4096
     OR regexp_matches(note, '(?i)^Bearer[\s\v\pZ]|-----BEGIN [A-Z ]*PRIVATE KEY-----')
     OR regexp_full_match(note, '[\w-]{20,}\.[\w-]{20,}\.[\w-]{20,}\n?')) IS TRUE AS redacted,
    if(redacted, NULL, note) AS safe_note
FROM run_journal
