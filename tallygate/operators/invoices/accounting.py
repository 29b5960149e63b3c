"""Reconcile row counts and control totals between source rows and invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.money import TOTAL_TYPE, parse_amount, total
from tallygate.functions.sql import to_named_columns, is_in
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.invoices.normalize import (
    IS_CHARGE,
    IS_FATAL,
    IS_REFERENCE,
    IS_SUPPRESSED,
    to_lines_with_duplicates,
    deduplicate_rows,
    is_aggregated,
    line_amount,
)
from tallygate.providers import HEADER_FAMILIES, PROVIDERS, Provider

_USAGE_GROUP = """struct(run_id, invoice_id, supplier_invoice_account, service_id_normalized,
    period_start, period_end) AS usage_group"""
_USAGE_OUTPUT_COLUMNS = (
    "run_id",
    "service_id_normalized",
    "period_start",
    "period_end",
)

_INPUT_COUNTS = {
    "raw_rows": "count(*)",
    "charge_rows": "count_if(is_charge)",
    "reference_rows": "count_if(is_reference)",
    "suppressed_rows": "count_if(is_charge AND is_suppressed)",
    "aggregation_in": "count_if(is_charge AND NOT is_suppressed AND is_aggregated)",
    "passthrough_rows": "count_if(is_charge AND NOT is_suppressed AND NOT is_aggregated)",
}
_OUTPUT_COUNTS = {
    "aggregation_out": "count_if(aggregated)",
    "normalized_rows": "count(*)",
    "absorbed_rows": "sum(if(aggregated, source_rows, 0))",
}
_CONTROL_TOTAL_AGGREGATES = {
    "passed": "NOT bool_or(is_fatal)",
    "input": total("written", "is_charge"),
    "suppressed": total("written", "is_charge AND is_suppressed"),
    "output": total("emitted", "is_charge AND NOT is_suppressed"),
    "header": "min_by(written, CASE WHEN is_header AND written IS NOT NULL THEN row_id END)",
}


def aggregate_usage(
    lines: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Aggregate usage lines by invoice, account, service and period where a provider rule allows it.

    An aggregated row takes the lowest `row_id` in its group. All other lines are deduplicated and passed through.
    """
    aggregated = (
        _filter_usage_lines(lines, providers)
        .groupBy("usage_group")
        .agg(
            *to_named_columns(
                row_id="min(row_id)", source_rows="count(*)", amount=total("amount")
            )
        )
        .selectExpr(
            "row_id",
            *(f"usage_group.{name}" for name in _USAGE_OUTPUT_COLUMNS),
            "true",
            "source_rows",
            "amount",
        )
    )
    passthrough = _get_unaggregated_lines(lines, providers).selectExpr(
        "row_id",
        *_USAGE_OUTPUT_COLUMNS,
        "false AS aggregated",
        "1L AS source_rows",
        f"CAST(amount AS {TOTAL_TYPE}) AS amount",
    )
    return passthrough.union(aggregated)


def usage_lineage(
    lines: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Map each input line to its output row in `aggregate_usage`."""
    usage = _filter_usage_lines(lines, providers)
    output_ids = usage.groupBy("usage_group").agg(
        *to_named_columns(output_row_id="min(row_id)")
    )
    aggregated = skew_join(usage, output_ids, "usage_group").selectExpr(
        "row_id", "run_id", "output_row_id"
    )
    passthrough = _get_unaggregated_lines(lines, providers).selectExpr(
        "row_id", "run_id", "row_id"
    )
    return aggregated.union(passthrough)


def summarize_aggregation_effects(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the input line count, output row count and total amount for each version of each aggregation rule."""
    families = rules.filter("kind = 'aggregate'").selectExpr(
        "provider", "rule_version", "subject AS record_family"
    )
    usage = skew_join(
        lines.selectExpr("*", _USAGE_GROUP),
        families.distinct(),
        ["provider", "record_family"],
    )
    groups = usage.groupBy(*families.columns, "usage_group").agg(
        *to_named_columns(lines="count(*)", amount="sum(amount)")
    )
    metrics = to_named_columns(
        lines_in="sum(lines)", rows_out="count(*)", amount=total("amount")
    )
    return groups.groupBy(*families.columns).agg(*metrics)


def reconcile_row_counts(
    rows: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Count input rows and output lines per run and check that they reconcile."""
    input_counts = (
        _select_accounting_columns(rows, providers)
        .groupBy("run_id")
        .agg(*to_named_columns(**_INPUT_COUNTS))
    )
    return _with_balance(
        input_counts, to_lines_with_duplicates(rows, providers), providers
    )


def compute_control_totals(
    rows: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Compute the input, suppressed and output totals per run. The header total is informational only."""
    return _with_totals(
        _select_accounting_columns(rows, providers)
        .groupBy("run_id")
        .agg(*to_named_columns(**_CONTROL_TOTAL_AGGREGATES))
    )


def reconcile_counts_and_totals(
    rows: DataFrame, lines: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Compute row counts and control totals in one pass over `rows`, reconciled against the derived `lines`."""
    input_metrics = (
        _select_accounting_columns(rows, providers)
        .groupBy("run_id")
        .agg(*to_named_columns(**_INPUT_COUNTS, **_CONTROL_TOTAL_AGGREGATES))
    )
    return _with_totals(_with_balance(input_metrics, lines, providers))


def _select_accounting_columns(
    rows: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    """Select the reconciliation flags and amounts before deduplicating, to avoid shuffling text columns."""
    projected = rows.selectExpr(
        "row_id",
        "run_id",
        f"{IS_FATAL} AS is_fatal",
        f"{IS_CHARGE} AS is_charge",
        f"{IS_REFERENCE} AS is_reference",
        f"{IS_SUPPRESSED} AS is_suppressed",
        f"{is_aggregated(providers)} AS is_aggregated",
        f"{is_in('record_family', HEADER_FAMILIES)} AS is_header",
        f"{parse_amount('amount_text')} AS written",
        f"{line_amount('written', providers)} AS emitted",
    )
    return deduplicate_rows(projected)


def _with_balance(
    input_counts: DataFrame, lines: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    output_counts = (
        aggregate_usage(lines, providers)
        .groupBy("run_id")
        .agg(*to_named_columns(**_OUTPUT_COUNTS))
    )
    is_balanced = """raw_rows = charge_rows + reference_rows
        AND normalized_rows = passthrough_rows + aggregation_out
        AND absorbed_rows = aggregation_in"""
    counts = input_counts.join(output_counts, "run_id", "left").fillna(
        0, list(_OUTPUT_COUNTS)
    )
    return counts.selectExpr("* EXCEPT (absorbed_rows)", f"{is_balanced} AS balanced")


def _with_totals(run_totals: DataFrame) -> DataFrame:
    total_exprs = {
        "input_total": "input",
        "suppressed_total": "suppressed",
        "output_total": "output",
        "rounding_difference": "input - suppressed - output",
        "header_total": "header",
        "header_difference": "header - input",
    }
    return run_totals.selectExpr(
        f"* EXCEPT ({', '.join(_CONTROL_TOTAL_AGGREGATES)})",
        "passed",
        *(
            f"CASE WHEN passed THEN CAST({expr} AS {TOTAL_TYPE}) END AS {name}"
            for name, expr in total_exprs.items()
        ),
    )


def _filter_usage_lines(lines: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Return the lines covered by an aggregation rule. The grouping key is a struct, so comparisons are null-safe."""
    return (
        lines.filter(is_aggregated(providers))
        .selectExpr("row_id", "run_id", "amount", _USAGE_GROUP)
        .distinct()
    )


def _get_unaggregated_lines(
    lines: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    return deduplicate_rows(lines.filter(f"NOT {is_aggregated(providers)}"))
