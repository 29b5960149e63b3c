"""Build work notes and alerts from ticket journal events. A separate notifier reads the tables and sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.deep_json import with_parsed_json
from tallygate.functions.json import string_at
from tallygate.functions.secrets import is_secret_name, null_if_secret
from tallygate.functions.sql import (
    is_not_true,
    first_match,
    to_named_columns,
    is_in,
    switch,
)
from tallygate.functions.text import full_match
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.operators.envelopes.identity import LOG_ORDER
from tallygate.operators.envelopes.request_schema import ID_PATTERN
from tallygate.operators.journal import JOURNAL_ORDER, get_distinct_events, event_struct
from tallygate.operators.tickets import notes
from tallygate.operators.tickets.history import MAIN_PATH
from tallygate.operators.tickets.outcomes import verify_attempts
from tallygate.operators.tickets.planning import HAS_TARGET, OUT_OF_SCOPE

PROGRESS_KINDS = ("state", "dispatch", "response")


def with_progress(events: DataFrame, **more: Earlier) -> DataFrame:
    """Add the ticket's latest `stage` and `write_attempted` status prior to each distinct event."""
    history = with_running_aggregates(
        events,
        ["ticket_id"],
        JOURNAL_ORDER,
        last_stage=Earlier(
            "max",
            event_struct(
                "state", where=f"kind = 'state' AND {is_in('state', MAIN_PATH)}"
            ),
        ),
        last_dispatch=Earlier("max", event_struct(where="kind = 'dispatch'")),
        last_response=Earlier("max", event_struct(where="kind = 'response'")),
        **more,
    )
    write_attempted = first_match(
        ("no", "last_dispatch IS NULL"),
        ("yes", "last_response > last_dispatch"),
        otherwise="unknown",
    )
    return history.selectExpr(
        *events.columns,
        *more,
        "last_stage.state AS stage",
        f"{write_attempted} AS write_attempted",
    )


def get_correlation_ids(log: DataFrame) -> DataFrame:
    """Return the earliest well-formed correlation id from each ticket's parseable requests."""
    requests = with_parsed_json(
        log.filter("direction = 'request' AND ticket_id IS NOT NULL"), "payload"
    )
    requests_with_ids = requests.selectExpr(
        "*", f"{string_at('document', 'correlation_id')} AS id"
    )
    earliest_id = f"min(struct({', '.join(LOG_ORDER)}, id)).id"
    return (
        requests_with_ids.filter(full_match("id", ID_PATTERN))
        .groupBy("ticket_id")
        .agg(*to_named_columns(correlation_id=earliest_id))
    )


def build_journal_notes(
    events: DataFrame,
    assessed_tickets: DataFrame,
    correlation_ids: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Build a note for each plan, read that verified a change, and failed or inconclusive state of `assessed_tickets`.

    These states produce a `failure` note once a claim was consumed or a write dispatched, and `blocked` before that.
    """
    ticket_events = get_distinct_events(
        events, *PROGRESS_KINDS, "plan", "consume", "read"
    ).select(
        "ticket_id",
        *JOURNAL_ORDER,
        "kind",
        "state",
        "reason_code",
        "fingerprint",
        "planned",
        "facts",
    )
    history = with_progress(
        ticket_events,
        plan=Earlier("max", event_struct("planned", where="kind = 'plan'")),
        has_begun=Earlier("max", "kind IN ('consume', 'dispatch')"),
    )
    confirmations = (
        verify_attempts(events)
        .filter("confirmed_by IS NOT NULL")
        .selectExpr("confirmed_by AS event_id", "outcome")
    )
    is_unsuccessful = f"kind = 'state' AND state IN ('failed', 'inconclusive') AND NOT (reason_code <=> '{OUT_OF_SCOPE}')"
    note_kind = first_match(
        ("planned", "kind = 'plan'"),
        ("success", "outcome IS NOT NULL"),
        ("failure", f"{is_unsuccessful} AND has_begun"),
        ("blocked", is_unsuccessful),
    )
    note_events = (
        history.filter(f"kind IN ('plan', 'read') OR {is_unsuccessful}")
        .join(confirmations, "event_id", "left")
        .join(alerts.select("event_id", "alert_status"), "event_id", "left")
        .selectExpr(
            "*",
            f"{note_kind} AS note_kind",
            "if(kind = 'plan', planned, plan.planned) AS change",
        )
        .filter("note_kind IS NOT NULL")
        .selectExpr("*", "change.*")
    )
    risk = f"CASE WHEN triage_code IS NULL AND {HAS_TARGET} THEN risk END AS risk"
    tickets = assessed_tickets.selectExpr(
        "ticket_id", "ticket_number", "customer_id", "tenant_id", risk
    )
    context = {"Ticket": "ticket_number", "Correlation id": "correlation_id"}
    context_with_stage = context | {"Stage": "stage"}
    note_exprs = {
        "planned": notes.planned_note("intended_state", "fingerprint", context),
        "success": notes.success_note(
            "operation",
            "target",
            "tenant_id",
            _format_redacted_facts("facts"),
            "ts",
            context,
        ),
        "failure": notes.failure_note(
            "reason_code", "write_attempted", context_with_stage
        ),
        "blocked": notes.blocked_note("reason_code", context_with_stage),
    }
    return skew_join(
        note_events, tickets.join(correlation_ids, "ticket_id", "left"), "ticket_id"
    ).selectExpr(
        *(
            "event_id",
            "ticket_id",
            "ticket_number",
            "note_kind",
            "reason_code",
            "stage",
            "write_attempted",
        ),
        *(
            "target",
            "operation",
            "intended_state",
            "customer_id",
            "tenant_id",
            "risk",
            "alert_status",
        ),
        "correlation_id",
        f"{switch('note_kind', note_exprs)} AS note",
    )


def open_alerts(journal_notes: DataFrame) -> DataFrame:
    """Return unsuppressed alerts from the output of `build_journal_notes`, with ticket context and the next action."""
    display_columns = (
        "ticket_number",
        "customer_id",
        "stage",
        "reason_code",
        "write_attempted",
        "correlation_id",
    )
    return journal_notes.filter("alert_status <> 'suppressed'").selectExpr(
        "event_id",
        "ticket_id",
        "alert_status",
        *(f"{null_if_secret(name)} AS {name}" for name in display_columns),
        f"{notes.next_step('reason_code')} AS next_action",
    )


def _format_redacted_facts(facts: str) -> str:
    """Format a read event's facts as `name=value` pairs, redacting secrets and non-boolean values of sensitive keys."""
    is_non_sensitive = (
        f"fact.value IN ('true', 'false') OR {is_not_true(is_secret_name('fact.name'))}"
    )
    redacted_value = f"if({is_non_sensitive}, {notes.sanitize_value('fact.value')}, '{notes.REDACTION_PLACEHOLDER}')"
    return f"array_join(transform({facts}, fact -> concat({notes.sanitize_value('fact.name')}, '=', {redacted_value})), ', ')"
