"""Single-purpose jobs that analyze tickets, the ticket event journal and the directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import literal
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.operators.journal import JOURNAL_ORDER, get_distinct_events
from tallygate.operators.tickets import (
    authorization,
    directory,
    extraction,
    history,
    outcomes,
    planning,
    worklist,
)
from tallygate.plans.learning import TICKET_CUTOFF
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table, read_tables

WORKLIST_START = datetime(2024, 3, 10, tzinfo=UTC)


def ticket_worklist(
    spark: SparkSession,
    data_dir: str,
    opened_from: datetime = WORKLIST_START,
    after_ticket_id: int | None = None,
    limit: int = worklist.PAGE_SIZE,
    assignee: str = planning.AUTOMATION_ASSIGNEE,
    statuses: Sequence[str] = planning.OPEN_STATUSES,
) -> DataFrame:
    """Return the next page of pending tickets, with their activity since the cursor.

    The last row's `opened_at` and `ticket_id` form the cursor for the next page (see `worklist.next_cursor`).
    """
    tickets_df, events_df = read_tables(spark, data_dir, "tickets", "ticket_events")
    return worklist.get_page(
        tickets_df,
        events_df,
        worklist.Cursor(opened_from, after_ticket_id),
        limit,
        assignee,
        statuses,
    )


def extract_ticket_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TICKET_CUTOFF,
) -> DataFrame:
    """Extract the customer, target, operation, resource, missing fields and ambiguities from each ticket's text.

    Trains on the triage labels of tickets opened before `cutoff` and saves the accuracy measured on later tickets.
    """
    tickets_df, texts_df = read_tables(spark, data_dir, "tickets", "ticket_texts")
    output = OutputFolder(spark, out_dir)
    train_filter = f"opened_at < {literal(cutoff)}"
    facts_df = output.save(
        "facts",
        extraction.extract_facts(
            tickets_df, ensure_parallelism(texts_df), tickets_df.filter(train_filter)
        ),
    )
    holdout_df = tickets_df.filter(f"NOT ({train_filter})").join(
        texts_df.select("ticket_id").distinct(), "ticket_id", "left_semi"
    )
    output.save("accuracy", extraction.compute_agreement(facts_df, holdout_df))
    return facts_df


def triage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept only tickets with exactly one customer, operation and target."""
    return planning.triage(read_table(spark, data_dir, "tickets")).selectExpr(
        "ticket_id",
        "triage_code IS NULL AS accepted",
        "triage_code AS reason_code",
        "customer_id",
        "operation",
        "target",
    )


def resolve_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each accepted ticket to exactly one active, automation-enabled tenant."""
    return _load_accepted_tickets(spark, data_dir).selectExpr(
        "ticket_id",
        "active_mappings",
        "tenant_code AS reason_code",
        "mapping_id",
        "tenant_id",
    )


def resolve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticket to exactly one user in its tenant, or verify that a user to be created does not exist."""
    return _load_tickets_with_targets(spark, data_dir).selectExpr(
        "ticket_id", "match_count", "target_code AS reason_code", "object_id"
    )


def classify_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change as standard or high risk, blocking it when a required attribute is unknown."""
    resolved_df = _load_tickets_with_targets(spark, data_dir).filter(
        planning.HAS_TARGET
    )
    risk_df = planning.assess_risk(
        resolved_df, read_table(spark, data_dir, "directory_objects")
    )
    return risk_df.selectExpr(
        "ticket_id", "operation", "risk", "risk_code AS reason_code"
    )


def check_enablement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the registry, the environment and the tenant all allow each ticket's operation."""
    with_tenant_df = _load_accepted_tickets(spark, data_dir).filter(planning.HAS_TENANT)
    return planning.judge_enablement(
        with_tenant_df, read_table(spark, data_dir, "registry_snapshots")
    ).selectExpr(
        "ticket_id",
        "operation",
        "snapshot_id",
        "blocked_reason IS NULL AS enabled",
        "blocked_reason",
    )


def diff_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each ticket's desired state with the directory and save the pending changes."""
    output = OutputFolder(spark, out_dir)
    actions_df = output.save(
        "actions",
        directory.get_pending_actions(
            _load_tickets_with_targets(spark, data_dir).filter(planning.HAS_TARGET)
        ),
    )
    output.save("pending_changes", actions_df.filter("action = 'write'").drop("action"))
    return actions_df.select("ticket_id", "operation", "object_id", "action")


def bind_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each approval to the plan as of its timestamp, and reject ambiguous, unauthorized or stale approvals."""
    input_dfs = read_tables(spark, data_dir, "ticket_events", "tickets", "tenant_map")
    return authorization.judge_approvals(*input_dfs).drop("ts")


def check_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each use of a claim against the issued claim, its lease and its tenant assertion."""
    return authorization.validate_claim_uses(
        _read_ticket_events(spark, data_dir)
    ).selectExpr(
        "event_id",
        "ticket_id",
        "claim_event_id",
        "size(problems) = 0 AS ok",
        "problems",
    )


def detect_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approvals and claims that were consumed more than once."""
    consume_events_df = get_distinct_events(
        _read_ticket_events(spark, data_dir), "consume"
    ).select(*JOURNAL_ORDER, "ticket_id", "ref_id", "claim_id")
    return authorization.number_claim_uses(consume_events_df).select(
        "event_id", "ticket_id", "approval_use", "claim_use", "replay", "first_event_id"
    )


def evaluate_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ticket's recorded gate checks, failing closed, and flag writes that bypassed them."""
    return authorization.audit_recorded_gates(_read_ticket_events(spark, data_dir))


def verify_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each attempt using a bounded number of independent reads of the end state."""
    return outcomes.verify_attempts(_read_ticket_events(spark, data_dir))


def recovery_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each attempt performed a write, and route uncertain attempts to verification only."""
    return outcomes.route_recovery(_read_ticket_events(spark, data_dir))


def audit_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ticket states; count invalid transitions, stale versions, duplicate writes and unverified closures."""
    return history.audit_states(_read_ticket_events(spark, data_dir))


def audit_recorded_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets recorded as successful despite the evidence, or as failed although the change took effect."""
    return outcomes.find_outcome_mismatches(_read_ticket_events(spark, data_dir))


def ticket_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scheduled run with six counters, a bounded list of tickets and a cursor."""
    return history.summarize_polls(
        history.get_poll_outcomes(_read_ticket_events(spark, data_dir))
    )


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand nested groups to list each user's effective groups, licences and roles."""
    return directory.find_reachable_resources(
        read_table(spark, data_dir, "directory_objects")
    )


def _read_ticket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_events")


def _load_accepted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets_df, tenant_map_df = read_tables(spark, data_dir, "tickets", "tenant_map")
    return planning.bind_tenant(
        planning.triage(tickets_df).filter("triage_code IS NULL"), tenant_map_df
    )


def _load_tickets_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    with_tenant_df = _load_accepted_tickets(spark, data_dir).filter(planning.HAS_TENANT)
    return planning.find_target(
        with_tenant_df, read_table(spark, data_dir, "directory_objects")
    )
