"""Change-control jobs: plan, authorize, apply, close out, and the scheduled end-to-end run.

Jobs are idempotent: rerunning with the same `out_dir` does not duplicate changes or notes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.digests import fingerprint
from tallygate.functions.sql import literal
from tallygate.operators.distributed.joins import (
    materialize_for_joins,
    shuffled_unless_small,
)
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.operators.envelopes import identity, registry
from tallygate.operators.tickets import (
    authorization,
    correspondence,
    directory,
    history,
    outcomes,
    planning,
)
from tallygate.session import run_concurrently, materialize
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table, read_tables


class _AuthorizationContext(NamedTuple):
    plans: DataFrame
    approvals: DataFrame
    decisions: DataFrame


def plan_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a fingerprinted plan for each open ticket or block it; write plans, notes and out-of-scope markers."""
    plans = materialize(_build_plans(spark, data_dir))
    out = OutputFolder(spark, out_dir)
    output_columns = (
        "ticket_id",
        "state",
        "reason_code",
        "tenant_id",
        "object_id",
        "operation",
        "risk",
        "plan_fingerprint",
    )
    notes = plans.selectExpr(
        "ticket_id", "if(reason_code IS NULL, 'planned', 'blocked') AS kind", "note"
    )
    out_of_scope = plans.filter(f"reason_code = '{planning.OUT_OF_SCOPE}'").select(
        "ticket_id", "reason_code"
    )
    run_concurrently(
        spark,
        partial(
            out.table("plans", "ticket_id").upsert,
            plans.select(*output_columns, "resource_id"),
        ),
        partial(out.table("evaluation_markers", "ticket_id").upsert, out_of_scope),
        partial(_append_new_notes, out, notes),
    )
    return plans.select(*output_columns, "note")


def authorize_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rerun all authorization checks for each use of an execution claim, and write the decisions for audit."""
    return (
        OutputFolder(spark, out_dir)
        .save("authorizations", _build_authorization_context(spark, data_dir).decisions)
        .drop("ts")
    )


def unauthorized_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes dispatched without a claim, despite an authorization check that failed at the time, or twice."""
    events, tickets, tenant_map, snapshots = read_tables(
        spark, data_dir, "ticket_events", "tickets", "tenant_map", "registry_snapshots"
    )
    claim_uses, approvals, write_windows = run_concurrently(
        spark,
        lambda: authorization.number_claim_uses(
            authorization.validate_claim_uses(events)
        ),
        partial(authorization.judge_approvals, events, tickets, tenant_map),
        partial(registry.write_windows, snapshots),
    )
    decisions = authorization.authorize_as_of_use(
        claim_uses, approvals, events, tickets, write_windows
    )
    return authorization.find_unauthorized_writes(events, decisions)


def compose_notes_and_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build work notes and alerts from the ticket journal: required approvals, verified results and next steps."""
    events, log, *planning_inputs = read_tables(
        spark,
        data_dir,
        "ticket_events",
        "envelope_log",
        "tickets",
        "tenant_map",
        "directory_objects",
    )
    context = run_concurrently(
        spark,
        partial(planning.assess, *planning_inputs),
        lambda: materialize(
            correspondence.get_correlation_ids(ensure_parallelism(log))
        ),
        partial(history.failure_alerts, events, history.EXTRA_ALERTS),
    )
    notes = materialize(correspondence.build_journal_notes(events, *context))
    out = OutputFolder(spark, out_dir)
    run_concurrently(
        spark,
        partial(out.table("work_notes", "event_id").upsert, notes),
        partial(out.table("open_alerts").replace, correspondence.open_alerts(notes)),
    )
    return notes


def apply_directory_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the authorized changes into a new directory snapshot without modifying the source.

    The change log is written first and has one row per ticket. The snapshot is built by replaying that
    log over the source, so a restart cannot apply a ticket twice.
    """
    source = read_table(spark, data_dir, "directory_objects")
    auth_context = _build_authorization_context(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    log = out.table("change_log", "ticket_id")
    changes = log.not_yet_stored(
        directory.get_authorized_changes(auth_context.plans, auth_context.decisions)
    )
    if log.exists():
        changes = changes.unionByName(log.read().select(*changes.columns))
    log.upsert(log.not_yet_stored(directory.change_log(changes, source)))
    snapshot = out.save(
        "directory_snapshot", directory.apply_change_log(source, log.read())
    )
    return snapshot.select(
        "object_id",
        "tenant_id",
        "account_enabled",
        "assigned",
        "tickets_applied",
        "changed",
    )


def close_out_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close only tickets whose result is bound to its request and verified, writing the evidence first."""
    closures = _build_closures(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    evidence = closures.filter("disposition = 'close'").select(
        "ticket_id", "message_id", "evidence"
    )
    out.table("verified_evidence", "ticket_id").upsert(evidence)
    out.table("dispositions", "ticket_id").upsert(closures.drop("evidence"))
    return closures.drop("evidence")


def govern_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_id: str = "manual",
) -> DataFrame:
    """Run one scheduled poll: determine a safe outcome for every open ticket; write notes, states and a summary."""
    auth_context, closures = run_concurrently(
        spark,
        partial(_build_authorization_context, spark, data_dir),
        partial(_build_closures, spark, data_dir),
    )
    ticket_outcomes = outcomes.determine_outcomes(
        *auth_context, closures, read_table(spark, data_dir, "ticket_events")
    )
    ticket_outcomes = materialize(
        ticket_outcomes.selectExpr("*", f"{literal(poll_id)} AS poll_id")
    )
    out = OutputFolder(spark, out_dir)
    # Notes contain the evidence, so write them before the states that depend on them.
    _append_new_notes(
        out, ticket_outcomes.selectExpr("ticket_id", "explode(notes) AS (kind, note)")
    )
    states = ticket_outcomes.drop("notes", "poll_id")
    summary = history.summarize_polls(
        ticket_outcomes.withColumnRenamed("result_state", "state")
    )
    run_concurrently(
        spark,
        partial(out.table("ticket_state", "ticket_id").upsert, states),
        partial(out.table("run_summaries", "poll_id").upsert, summary),
    )
    return states


def _read_large_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read input tables that can be small on disk yet have too many rows to broadcast."""
    tables = read_tables(spark, data_dir, *names)
    return run_concurrently(
        spark, *(partial(shuffled_unless_small, table) for table in tables)
    )


def _build_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan(
        *_read_large_tables(
            spark, data_dir, "tickets", "tenant_map", "directory_objects"
        )
    )


def _build_authorization_context(
    spark: SparkSession, data_dir: str
) -> _AuthorizationContext:
    events, tickets, tenant_map = _read_large_tables(
        spark, data_dir, "ticket_events", "tickets", "tenant_map"
    )
    snapshots = read_table(spark, data_dir, "registry_snapshots")
    plans, approvals, claim_uses = run_concurrently(
        spark,
        lambda: materialize(
            planning.judge_enablement(_build_plans(spark, data_dir), snapshots)
        ),
        lambda: materialize(authorization.judge_approvals(events, tickets, tenant_map)),
        lambda: authorization.number_claim_uses(
            authorization.validate_claim_uses(events)
        ),
    )
    return _AuthorizationContext(
        plans, approvals, authorization.authorize(claim_uses, plans, approvals)
    )


def _build_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets, log = read_tables(spark, data_dir, "tickets", "envelope_log")
    results = identity.bind_results(identity.parse_messages(ensure_parallelism(log)))
    return materialize_for_joins(outcomes.dispositions(tickets, results))


def _append_new_notes(out: OutputFolder, notes: DataFrame) -> None:
    """Append the `(ticket_id, kind, note)` rows that are not already in the notes table."""
    table = out.table("notes", "note_id")
    note_id = fingerprint("note/1", "ticket_id", "kind", "note")
    table.upsert(
        table.not_yet_stored(
            notes.filter("note IS NOT NULL").selectExpr(f"{note_id} AS note_id", "*")
        )
    )
