"""Determine attempt and ticket outcomes. Only an independent read verifies a change; a write response does not."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.json import extract_keys_and_strings
from tallygate.functions.secrets import is_secret_name, is_secret_value
from tallygate.functions.sql import (
    is_not_true,
    first_match,
    holds,
    let,
    to_named_columns,
)
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.distributed.ordering import top_n_per_key
from tallygate.operators.envelopes.identity import LOG_ORDER
from tallygate.operators.journal import (
    JOURNAL_ORDER,
    get_distinct_events,
    event_struct,
    filter_events,
    first_event,
    last_event,
)
from tallygate.operators.tickets.notes import (
    REDACTION_PLACEHOLDER,
    failure_note,
    sanitize_value,
    success_note,
)

READ_RETRIES = 3

_ATTEMPT_KEY = ["ticket_id", "attempt_id"]


def verify_attempts(events: DataFrame, read_retries: int = READ_RETRIES) -> DataFrame:
    """Verify each attempt against the first `read_retries` reads after its claim was consumed."""
    events = events.filter("attempt_id IS NOT NULL")
    attempts = (
        filter_events(events, "consume")
        .groupBy(*_ATTEMPT_KEY)
        .agg(*to_named_columns(intent=first_event("facts")))
    )
    later_reads = skew_join(
        get_distinct_events(events, "read"), attempts, _ATTEMPT_KEY
    ).filter(f"{event_struct()} > struct(intent.ts, intent.event_id)")
    is_observed = holds(
        "exists(facts, seen -> seen.name = wanted.name AND seen.value = wanted.value)"
    )
    reads = later_reads.selectExpr(
        *_ATTEMPT_KEY,
        *JOURNAL_ORDER,
        f"{holds('match_count = 1 AND size(facts) > 0 AND size(intent.facts) > 0')} AS conclusive",
        f"conclusive AND forall(intent.facts, wanted -> {is_observed}) AS confirms",
    )
    read_summaries = (
        top_n_per_key(reads, _ATTEMPT_KEY, JOURNAL_ORDER, read_retries)
        .groupBy(*_ATTEMPT_KEY)
        .agg(
            *to_named_columns(
                reads="count(*)",
                proof=first_event(where="confirms"),
                last_read=last_event("conclusive"),
            )
        )
    )
    outcome = first_match(
        ("verified_success", "proof IS NOT NULL"),
        ("failed", "last_read.conclusive"),
        otherwise="inconclusive",
    )
    return attempts.join(read_summaries, _ATTEMPT_KEY, "left").selectExpr(
        *_ATTEMPT_KEY,
        "int(coalesce(reads, 0)) AS read_count",
        f"{outcome} AS outcome",
        "proof.event_id AS confirmed_by",
    )


def route_recovery(events: DataFrame) -> DataFrame:
    """Return each attempt's write status and recovery route. Unacknowledged writes are verified or held, never retried."""
    attempt_events = get_distinct_events(
        events.filter("attempt_id IS NOT NULL"),
        "claim",
        "consume",
        "dispatch",
        "response",
        "assertion",
    )
    attempts = attempt_events.groupBy(*_ATTEMPT_KEY).agg(
        *to_named_columns(
            is_attempt="bool_or(kind IN ('claim', 'consume', 'dispatch'))",
            dispatches="count_if(kind = 'dispatch')",
            first_consume=first_event(where="kind = 'consume'"),
            first_dispatch=first_event(where="kind = 'dispatch'"),
            last_dispatch=last_event(where="kind = 'dispatch'"),
            last_response=last_event(where="kind = 'response'"),
            last_fresh_assertion=last_event(
                where="kind = 'assertion' AND expires_at > ts"
            ),
        )
    )
    write_attempted = first_match(
        ("no", "dispatches = 0"),
        ("yes", "last_response > last_dispatch"),
        otherwise="unknown",
    )
    route = first_match(
        ("none", "write_attempted <> 'unknown'"),
        (
            "verify_only",
            "first_consume < first_dispatch AND last_fresh_assertion > last_dispatch",
        ),
        otherwise="hold",
    )
    return attempts.filter("is_attempt").selectExpr(
        *_ATTEMPT_KEY,
        "dispatches",
        f"{write_attempted} AS write_attempted",
        f"{route} AS route",
    )


def find_outcome_mismatches(events: DataFrame) -> DataFrame:
    """Return tickets whose last recorded state conflicts with the verification outcome of their latest attempt."""
    recorded_states = events.groupBy("ticket_id").agg(
        *to_named_columns(
            recorded_state=f"""{last_event("state", where="kind = 'state' AND state IS NOT NULL")}.state""",
            latest=last_event(
                "attempt_id", where="kind = 'consume' AND attempt_id IS NOT NULL"
            ),
        )
    )
    is_recorded_success = "recorded_state IN ('verified_success', 'closed')"
    finding = first_match(
        ("success_disproved", f"{is_recorded_success} AND outcome = 'failed'"),
        (
            "success_unproven",
            f"{is_recorded_success} AND NOT (outcome <=> 'verified_success')",
        ),
        (
            "success_unrecorded",
            "recorded_state IN ('failed', 'inconclusive') AND outcome = 'verified_success'",
        ),
    )
    return (
        recorded_states.selectExpr("ticket_id", "latest.attempt_id", "recorded_state")
        .join(verify_attempts(events), _ATTEMPT_KEY, "left")
        .selectExpr(
            *_ATTEMPT_KEY,
            "recorded_state",
            "outcome AS observed_outcome",
            f"{finding} AS finding",
        )
        .filter("finding IS NOT NULL")
    )


def dispositions(tickets: DataFrame, bound_results: DataFrame) -> DataFrame:
    """Use each ticket's latest verification result to decide whether to close it or leave it open with a sanitized note."""
    latest_results = (
        bound_results.filter(
            "claims.kind = 'operation_verification' AND ticket_id IS NOT NULL"
        )
        .groupBy("ticket_id")
        .agg(
            *to_named_columns(
                result=f"max(struct({', '.join(LOG_ORDER)}, status, claims))"
            )
        )
        .selectExpr(
            "ticket_id",
            "result.message_id",
            "result.logged_at",
            "result.status AS binding",
            "result.claims",
        )
    )
    is_verified = "claims.status = 'verified_success' AND claims.verified AND size(claims.observed_state) > 0"
    disposition = first_match(
        ("ignore", "NOT in_scope"),
        ("pending", "message_id IS NULL"),
        ("mismatch", "binding <> 'bound'"),
        ("close", is_verified),
        otherwise="leave_open",
    )
    write_attempted = (
        "if(claims.write_attempted IN ('yes', 'no'), claims.write_attempted, 'unknown')"
    )
    reason = first_match(
        ("RESULT_BINDING_MISMATCH", "disposition = 'mismatch'"),
        ("VERIFICATION_FAILED", "claims.status = 'failed'"),
        otherwise="VERIFICATION_INCONCLUSIVE",
    )
    context = {
        "Ticket": "ticket_number",
        "Correlation id": "claims.correlation_id",
        "Stage": "'verification'",
    }
    success_note_expr = success_note(
        "claims.operation",
        "claims.target",
        "claims.tenant_id",
        "evidence",
        "logged_at",
        context,
    )
    note = f"""CASE WHEN disposition = 'close' THEN {success_note_expr}
        WHEN disposition IN ('mismatch', 'leave_open') THEN {failure_note(reason, "write_attempted", context)} END"""
    return (
        tickets.select("ticket_id", "ticket_number", "in_scope")
        .join(latest_results, "ticket_id", "left")
        .selectExpr(
            "ticket_id",
            "message_id",
            f"{disposition} AS disposition",
            f"CASE WHEN message_id IS NOT NULL THEN {write_attempted} END AS write_attempted",
            f"CASE WHEN disposition = 'close' THEN {_format_redacted_state('claims.observed_state')} END AS evidence",
            f"{note} AS note",
        )
    )


def determine_outcomes(
    plans: DataFrame,
    approvals: DataFrame,
    decisions: DataFrame,
    closures: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Derive one outcome per planned ticket from evidence alone, along with its sanitized notes."""
    approved_tickets = (
        approvals.filter("verdict = 'bound'")
        .selectExpr("ticket_id", "true AS is_approved")
        .distinct()
    )
    authorizations = decisions.groupBy("ticket_id").agg(
        *to_named_columns(
            first_use=first_event("reason_code", "attempt_id"),
            granted=first_event("attempt_id", where="authorized"),
        )
    )
    attempts = (
        authorizations.selectExpr(
            "*",
            "if(granted IS NULL, first_use.attempt_id, granted.attempt_id) AS attempt_id",
        )
        .join(verify_attempts(events), _ATTEMPT_KEY, "left")
        .join(route_recovery(events), _ATTEMPT_KEY, "left")
    )
    evidence = (
        plans.withColumnsRenamed({"reason_code": "plan_code", "note": "plan_note"})
        .join(approved_tickets, "ticket_id", "left")
        .join(attempts, "ticket_id", "left")
        .join(
            closures.selectExpr("ticket_id", "disposition", "note AS closing_note"),
            "ticket_id",
            "left",
        )
    )
    is_unverified = is_not_true("outcome = 'verified_success'")
    # (condition, state, reason code) in priority order; the first matching rule applies.
    outcome_rules = (
        ("plan_code IS NOT NULL", "state", "plan_code"),
        ("first_use IS NULL AND is_approved", "'ready_to_claim'", "NULL"),
        ("first_use IS NULL", "'awaiting_action_approval'", "NULL"),
        ("granted IS NULL", "'failed'", "first_use.reason_code"),
        ("outcome = 'failed'", "'failed'", "'VERIFICATION_FAILED'"),
        (
            f"{is_unverified} AND write_attempted = 'unknown'",
            "'inconclusive'",
            "'EXECUTION_OUTCOME_UNKNOWN'",
        ),
        (is_unverified, "'inconclusive'", "'VERIFICATION_INCONCLUSIVE'"),
        ("disposition = 'close'", "'closed'", "NULL"),
        ("disposition = 'mismatch'", "'failed'", "'RESULT_BINDING_MISMATCH'"),
        ("true", "'verified_success'", "NULL"),
    )
    state_cases = " ".join(
        f"WHEN {condition} THEN {state}" for condition, state, _ in outcome_rules
    )
    code_cases = " ".join(
        f"WHEN {condition} THEN {code}" for condition, _, code in outcome_rules
    )
    context = {
        "Ticket": "ticket_number",
        "Stage": "if(granted IS NULL, 'authorization', 'verification')",
    }
    failure_note_expr = failure_note(
        "reason_code", "coalesce(write_attempted, 'unknown')", context
    )
    return evidence.selectExpr(
        "ticket_id",
        "ticket_number",
        f"CASE {state_cases} END AS result_state",
        f"CASE {code_cases} END AS reason_code",
        f"""map('planned', CASE WHEN plan_code IS NULL THEN plan_note END,
                'blocked', CASE WHEN plan_code IS NOT NULL THEN plan_note END,
                'success', CASE WHEN result_state = 'closed' THEN closing_note END,
                'failure', CASE WHEN plan_code IS NULL AND reason_code IS NOT NULL THEN {failure_note_expr} END) AS notes""",
    )


def _format_redacted_state(facts: str) -> str:
    """Format an observed state as `name=value` pairs, redacting values that contain a secret or have a sensitive key."""
    has_secret_key = f"exists(found.names, name -> {is_secret_name('name')} OR {is_secret_value('name')})"
    has_secret_value = f"exists(found.strings, text -> {is_secret_value('text')})"
    contains_secret = let(
        "found",
        extract_keys_and_strings("fact.value"),
        f"{has_secret_key} OR {has_secret_value}",
    )
    is_safe = f"fact.value IN ('true', 'false') OR NOT ({is_secret_name('fact.name')} OR {contains_secret})"
    pair = f"concat({sanitize_value('fact.name')}, '=', if({is_safe}, fact.value, '{REDACTION_PLACEHOLDER}'))"
    return f"array_join(transform({facts}, fact -> {pair}), ', ')"
