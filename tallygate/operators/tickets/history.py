"""Derive ticket states, scheduled run summaries, failure alerts and leases from the ticket journal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.sql import (
    is_not_true,
    first_match,
    literal,
    to_named_columns,
    is_in,
)
from tallygate.operators.distributed.ordering import (
    Earlier,
    top_n_per_key,
    with_running_aggregates,
)
from tallygate.operators.journal import (
    JOURNAL_ORDER,
    event_struct,
    filter_events,
    first_event,
    last_event,
)

# The happy-path ticket states in order, followed by the subset that may be skipped.
MAIN_PATH = (
    "discovered",
    "awaiting_ritm_approval",
    "awaiting_action_approval",
    "ready_to_claim",
    "claimed",
    "execution_bound",
    "write_started",
    "verification_pending",
    "verified_success",
    "closed",
)
SKIPPABLE_STATES = frozenset(
    {"awaiting_ritm_approval", "awaiting_action_approval", "write_started"}
)

LEGAL_TRANSITIONS = (
    *(
        (from_state, to_state)
        for start, from_state in enumerate(MAIN_PATH)
        for end, to_state in enumerate(MAIN_PATH)
        if start < end and SKIPPABLE_STATES.issuperset(MAIN_PATH[start + 1 : end])
    ),
    *(
        (from_state, "failed")
        for from_state in MAIN_PATH[: MAIN_PATH.index("verified_success")]
    ),
    ("write_started", "inconclusive"),
    ("verification_pending", "inconclusive"),
    ("inconclusive", "verification_pending"),
    ("failed", "discovered"),
)

# Failures that always alert. Configuration can add codes but never remove these.
MANDATORY_ALERTS = (
    "EXECUTION_FAILED",
    "EXECUTION_OUTCOME_UNKNOWN",
    "VERIFICATION_FAILED",
    "VERIFICATION_INCONCLUSIVE",
)
EXTRA_ALERTS = ("DEPENDENCY_UNAVAILABLE", "AUTHENTICATION_CLEANUP_FAILED")
MAX_SUMMARY_ITEMS = 5


def get_state_changes(events: DataFrame) -> DataFrame:
    """Return the ticket state transition events."""
    return filter_events(events, "state").filter("state IS NOT NULL")


def audit_states(events: DataFrame) -> DataFrame:
    """Rebuild each ticket's state and count illegal transitions, stale versions and repeated writes."""
    changes = (
        get_state_changes(events)
        .select("ticket_id", *JOURNAL_ORDER, "state", "expected_version")
        .distinct()
    )
    history = with_running_aggregates(
        changes,
        ["ticket_id"],
        JOURNAL_ORDER,
        previous=Earlier("max", event_struct("state")),
        seen=Earlier("sum", "1"),
    )
    transitions = ", ".join(
        f"({literal(from_state)}, {literal(to_state)})"
        for from_state, to_state in LEGAL_TRANSITIONS
    )
    is_legal = f"if(previous IS NULL, state = '{MAIN_PATH[0]}', (previous.state, state) IN ({transitions}))"
    first_closed = first_event(where="state = 'closed'")
    first_verified = first_event(where="state = 'verified_success'")
    return history.groupBy("ticket_id").agg(
        *to_named_columns(
            current_state=f"{last_event('state')}.state",
            version="count(*)",
            bad_transitions=f"count_if(NOT {is_legal})",
            stale_versions=f"count_if({is_not_true('expected_version = coalesce(seen, 0)')})",
            extra_writes="greatest(count_if(state = 'write_started') - 1, 0)",
            closed_unverified=f"{first_closed} IS NOT NULL AND {is_not_true(f'{first_verified} < {first_closed}')}",
        )
    )


def get_poll_outcomes(events: DataFrame) -> DataFrame:
    """Return each ticket's final state in each scheduled run that updated it."""
    return (
        get_state_changes(events)
        .filter("poll_id IS NOT NULL")
        .groupBy("poll_id", "ticket_id")
        .agg(*to_named_columns(outcome=last_event("state", "reason_code")))
        .selectExpr("poll_id", "ticket_id", "outcome.state", "outcome.reason_code")
    )


def summarize_polls(
    outcomes: DataFrame, max_items: int = MAX_SUMMARY_ITEMS
) -> DataFrame:
    """Summarize each scheduled run with counts over all its tickets, up to `max_items` tickets and a pagination cursor."""
    counter = first_match(
        ("verified_successes", "state IN ('verified_success', 'closed')"),
        (
            "tickets_waiting",
            "state IN ('awaiting_ritm_approval', 'awaiting_action_approval')",
        ),
        ("failures", "state = 'inconclusive'"),
        (
            "failures",
            "state = 'failed' AND reason_code IN ('EXECUTION_FAILED', 'VERIFICATION_FAILED')",
        ),
        ("safe_stops", "state = 'failed'"),
        otherwise="tickets_advanced",
    )
    counter_names = (
        "tickets_advanced",
        "tickets_waiting",
        "verified_successes",
        "safe_stops",
        "failures",
    )
    counters = (
        outcomes.selectExpr("poll_id", f"{counter} AS counter")
        .groupBy("poll_id")
        .agg(
            *to_named_columns(
                candidates_seen="count(*)",
                **{name: f"count_if(counter = '{name}')" for name in counter_names},
            )
        )
    )
    first_page = (
        top_n_per_key(outcomes, ["poll_id"], ["ticket_id"], max_items)
        .groupBy("poll_id")
        .agg(
            *to_named_columns(
                items="sort_array(collect_list(struct(ticket_id, state, reason_code)))"
            )
        )
    )
    cursor = (
        "CASE WHEN candidates_seen > size(items) THEN array_max(items.ticket_id) END"
    )
    return counters.join(first_page, "poll_id").selectExpr(
        "*", f"{cursor} AS next_cursor"
    )


def requires_alert(extra_codes: Sequence[str]) -> str:
    """Return a SQL predicate matching failure events that require an alert."""
    return f"(kind = 'state' AND {is_in('reason_code', [*MANDATORY_ALERTS, *extra_codes])})"


def failure_alerts(events: DataFrame, extra_codes: Sequence[str] = ()) -> DataFrame:
    """Return each failure's non-sensitive fields and status: `suppressed` if unchanged, else `delivered` or `fallback`."""
    failures = (
        events.filter(requires_alert(extra_codes))
        .select("event_id", "ticket_id", "ts", "reason_code")
        .distinct()
    )
    history = with_running_aggregates(
        failures,
        ["ticket_id"],
        JOURNAL_ORDER,
        previous=Earlier("max", event_struct("reason_code")),
    )
    confirmations = (
        filter_events(events, "notify")
        .filter("delivered")
        .selectExpr("ticket_id", "ref_id AS event_id", "delivered")
    )
    status = first_match(
        ("suppressed", "reason_code = previous.reason_code"),
        ("delivered", "delivered"),
        otherwise="fallback",
    )
    alerts = history.join(confirmations.distinct(), ["ticket_id", "event_id"], "left")
    return alerts.selectExpr(*failures.columns, f"{status} AS alert_status")


def get_claim_leases(events: DataFrame) -> DataFrame:
    """Return each claim with its expiry and the timestamp of its first subsequent consume event."""
    claim_events = filter_events(events, "claim", "consume").select(
        "ticket_id", "claim_id", *JOURNAL_ORDER, "kind", "expires_at"
    )
    # Running aggregates cover preceding rows, so reverse the journal order to aggregate over later events.
    history = with_running_aggregates(
        claim_events.distinct().selectExpr(
            "*", "~unix_micros(ts) AS reversed_ts", "~event_id AS reversed_id"
        ),
        ["ticket_id", "claim_id"],
        ["reversed_ts", "reversed_id"],
        consumed_at=Earlier(
            "min", "CASE WHEN kind = 'consume' AND claim_id IS NOT NULL THEN ts END"
        ),
    )
    return history.filter("kind = 'claim'").select(
        "event_id", "ticket_id", "claim_id", "consumed_at", "expires_at"
    )


def lease_outcome(as_of: str) -> str:
    """Return a SQL expression for the outcome of a `get_claim_leases` row at `as_of`. The expiry bound is exclusive."""
    return first_match(
        ("no_lease", "expires_at IS NULL"),
        ("consumed", "consumed_at < expires_at"),
        ("consumed_late", "consumed_at IS NOT NULL"),
        ("expired", f"expires_at <= {as_of}"),
        otherwise="live",
    )
