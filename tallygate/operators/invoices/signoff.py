"""Validate runs for sign-off against audit evidence. A "completed" journal status alone is not sufficient."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from tallygate.functions.money import TOTAL_TYPE, total
from tallygate.functions.sql import (
    failed_checks,
    is_not_true,
    holds,
    literal,
    to_named_columns,
    is_in,
)
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.invoices import accounting, lookups, reports
from tallygate.operators.invoices.investigation import last_reviews
from tallygate.operators.invoices.matching import IS_UNRESOLVED
from tallygate.operators.invoices.runs import Stage, check_publication, stage_findings
from tallygate.operators.journal import filter_events, first_event, last_event
from tallygate.session import run_concurrently, materialize
from tallygate.sinks.publication import (
    PARSED_CSV,
    PARSED_OUTPUT,
    PARSER_MANIFEST,
    RECONCILED_OUTPUT,
)

_PARSED_PATHS = [f"{PARSED_OUTPUT}/{name}" for name in (PARSED_CSV, PARSER_MANIFEST)]
_IS_FULL_RUN = "run_mode = 'reconciliation'"

# Checks for every run, followed by the additional checks for runs that include matching.
_CHECKS = {
    "stages": "stage_findings IS NULL",
    "accounting": "normalized_rows > 0 AND balanced",
}
_MATCHING_CHECKS = {
    "period": is_not_true("decision = 'blocked'"),
    "lookup": "first_request = last_request AND NOT blocked",
    "parsed_output": f"parsed_files = {len(_PARSED_PATHS)} AND {is_not_true('parsed_stored > first_request')}",
    "publication": "report_files > 0 AND damaged_files = 0",
    "investigation": "exceptions IS NULL OR was_investigated",
}
_COUNT_COLUMNS = (
    "stage_findings",
    "raw_rows",
    "normalized_rows",
    "report_files",
    "damaged_files",
    "exceptions",
)


def get_completed_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return runs whose validation is recorded as completed, with the milestones used by the sign-off checks."""

    def stage_completed_expr(stage: Stage) -> str:
        return (
            f"bool_or(kind = 'stage' AND stage_no = {stage} AND status = 'completed')"
        )

    milestones = (
        filter_events(events, "stage", "request", "stored")
        .groupBy("run_id")
        .agg(
            *to_named_columns(
                is_completed=stage_completed_expr(Stage.VALIDATION),
                was_investigated=stage_completed_expr(Stage.INVESTIGATION),
                first_request=first_event(where="kind = 'request'"),
                last_request=last_event(where="kind = 'request'"),
                parsed_stored=last_event(
                    where=f"kind = 'stored' AND {is_in('path', _PARSED_PATHS)}"
                ),
            )
        )
    )
    return runs.join(milestones.filter("is_completed"), "run_id")


def gather_evidence(
    runs: DataFrame,
    events: DataFrame,
    rows: DataFrame,
    lines: DataFrame,
    billing: DataFrame,
) -> DataFrame:
    """Join per-run stage, accounting, lookup and publication results onto the output of `get_completed_runs`."""

    def count_stage_findings() -> DataFrame:
        return materialize(
            stage_findings(events, runs)
            .groupBy("run_id")
            .agg(*to_named_columns(stage_findings="count(*)"))
        )

    file_counts = (
        check_publication(events)
        .groupBy("run_id")
        .agg(
            *to_named_columns(
                parsed_files=f"count_if(status = 'ok' AND {is_in('path', _PARSED_PATHS)})",
                report_files=f"count_if(startswith(path, '{RECONCILED_OUTPUT}/'))",
                damaged_files="count_if(status <> 'ok')",
            )
        )
    )
    evidence_dfs = run_concurrently(
        runs.sparkSession,
        count_stage_findings,
        lambda: materialize(
            accounting.reconcile_row_counts(rows).select(
                "run_id", "raw_rows", "normalized_rows", "balanced"
            )
        ),
        partial(
            materialize,
            lookups.decide_periods(lines, runs).select("run_id", "decision"),
        ),
        partial(
            materialize,
            lookups.check_responses(events, rows, billing).select("run_id", "blocked"),
        ),
        partial(materialize, file_counts),
    )
    return reduce(lambda acc, df: acc.join(df, "run_id", "left"), evidence_dfs, runs)


def open_exceptions(report: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate a raw report by run: total `exceptions`, plus the count and amount of those awaiting a decision."""
    reviews = last_reviews(events).select("run_id", "row_id", "decision")
    with_reviews = skew_join(
        report.filter(IS_UNRESOLVED), reviews, ["run_id", "row_id"], "left"
    )
    is_open = "decision IS NULL"
    return with_reviews.groupBy("run_id").agg(
        *to_named_columns(
            exceptions="count(*)",
            undecided=f"count_if({is_open})",
            at_stake=total(reports.AT_STAKE, is_open),
        )
    )


def sign_off(evidence: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Build an audit record per run: applicable `checks`, failures (`problems`) and counts, without invoice content."""
    checks = _CHECKS | {
        name: f"NOT {_IS_FULL_RUN} OR {holds(check)}"
        for name, check in _MATCHING_CHECKS.items()
    }
    check_results = evidence.join(exceptions, "run_id", "left").selectExpr(
        "*", f"{failed_checks(checks)} AS problems"
    )
    return check_results.selectExpr(
        *("run_id", "provider", "run_mode", "size(problems) = 0 AS proven", "problems"),
        f"CASE WHEN {_IS_FULL_RUN} THEN coalesce(undecided, 0) END AS open_exceptions",
        f"CASE WHEN {_IS_FULL_RUN} THEN CAST(coalesce(at_stake, 0) AS {TOTAL_TYPE}) END AS open_amount",
        f"if({_IS_FULL_RUN}, {literal(sorted(checks))}, {literal(sorted(_CHECKS))}) AS checks",
        f"struct({', '.join(f'coalesce({name}, 0) AS {name}' for name in _COUNT_COLUMNS)}) AS counts",
    )
