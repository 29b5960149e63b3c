"""Normalize extracted source rows into canonical invoice lines for matching.

Nothing is repaired or imputed: a row with an unknown record family, or a charge without a valid amount,
fails its whole run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.dates import month_start
from tallygate.functions.money import (
    AMOUNT_TYPE,
    cast_amount,
    is_amount,
    parse_amount,
    round_to_cents,
)
from tallygate.functions.sql import (
    is_not_true,
    first_match,
    holds,
    matching_labels,
    literal,
    is_in,
    switch,
)
from tallygate.functions.text import is_blank, trim_to_null, strip_leading_zeros
from tallygate.operators.distributed.joins import (
    exclude_ids,
    build_id_list,
    filter_by_ids,
    skew_join,
)
from tallygate.providers import (
    ACCOUNT_LEVEL_FAMILY,
    CHARGE_FAMILIES,
    PROVIDERS,
    REFERENCE_FAMILIES,
    TYPED_ACCOUNTS,
    Provider,
)

IS_CHARGE = is_in("record_family", CHARGE_FAMILIES)
IS_REFERENCE = is_in("record_family", REFERENCE_FAMILIES)
IS_SUPPRESSED = f"(NOT {is_blank('suppress_reason')})"

FATAL_FINDINGS = {
    "UNKNOWN_LAYOUT": is_not_true(f"{IS_CHARGE} OR {IS_REFERENCE}"),
    "INVALID_AMOUNT": holds(f"{IS_CHARGE} AND NOT {is_amount('amount_text')}"),
}
IS_FATAL = f"({' OR '.join(FATAL_FINDINGS.values())})"

# Non-fatal data quality checks on canonical lines. They must be reported but never fail a run.
LINE_WARNINGS = {
    "MISSING_SERVICE": f"{is_blank('service_id_raw')} AND record_family <> '{ACCOUNT_LEVEL_FAMILY}'",
    "MISSING_DESCRIPTION": is_blank("description"),
    "BAD_PERIOD": is_not_true("period_start <= period_end"),
}


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate source rows by `row_id`."""
    return rows.dropDuplicates(["row_id"])


def is_aggregated(providers: Sequence[Provider] = PROVIDERS) -> str:
    """Build a SQL predicate that checks whether a row is covered by its provider's aggregation rule."""
    rules = {
        p.name: is_in("record_family", p.aggregated_families)
        for p in providers
        if p.aggregated_families
    }
    return switch("provider", rules, "false")


def line_amount(amount: str, providers: Sequence[Provider] = PROVIDERS) -> str:
    """Build a SQL expression that applies the provider's rounding rule to an exact charge `amount`."""
    should_round = is_in("provider", [p.name for p in providers if p.rounds_to_cents])
    return (
        f"if({should_round}, {round_to_cents(amount)}, CAST({amount} AS {AMOUNT_TYPE}))"
    )


def line_columns(amount: str, providers: Sequence[Provider] = PROVIDERS) -> list[str]:
    """Build the SQL expressions that map a source row to a canonical line. Provider rules are applied only here."""
    month_starts = {
        p.name: month_start("invoice_date", p.billed_month)
        for p in providers
        if p.billed_month is not None
    }
    month_ends = {name: f"last_day({start})" for name, start in month_starts.items()}
    service_id_exprs = {
        p.name: _normalize_service_id(p)
        for p in providers
        if p.strips_leading_zeros or p.account_level_service
    }
    return [
        "row_id",
        "run_id",
        "provider",
        "invoice_id",
        "invoice_date",
        *TYPED_ACCOUNTS,
        "record_family",
        "service_id AS service_id_raw",
        f"{switch('provider', service_id_exprs, trim_to_null('service_id'))} AS service_id_normalized",
        f"{trim_to_null('alternate_id')} AS alternate_id",
        "description",
        f"{switch('provider', month_starts, 'period_start')} AS period_start",
        f"{switch('provider', month_ends, 'period_end')} AS period_end",
        f"{line_amount(amount, providers)} AS amount",
        "source_file",
        "source_row",
        "source_fields",
    ]


def classify_rows(
    rows: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Deduplicate rows and add `row_class`, plus `disposition` and `reason` for charges."""
    row_class = first_match(
        ("charge", IS_CHARGE), ("reference", IS_REFERENCE), otherwise="unknown"
    )
    disposition = first_match(
        (None, is_not_true(IS_CHARGE)),
        ("suppressed", IS_SUPPRESSED),
        ("aggregation_input", is_aggregated(providers)),
        otherwise="passthrough",
    )
    return deduplicate_rows(rows).selectExpr(
        "*",
        f"{row_class} AS row_class",
        f"{disposition} AS disposition",
        f"CASE WHEN {IS_CHARGE} THEN {trim_to_null('suppress_reason')} END AS reason",
    )


def get_failed_run_ids(rows: DataFrame) -> DataFrame:
    """Return the IDs of runs with a fatal finding, as built by `build_id_list`."""
    return build_id_list(rows.filter(IS_FATAL).select("run_id").distinct(), "run_id")


def quarantined_rows(rows: DataFrame, failed_run_ids: DataFrame) -> DataFrame:
    """Return all deduplicated rows of the failed runs, including their valid rows."""
    return deduplicate_rows(filter_by_ids(rows, failed_run_ids))


def to_lines_with_duplicates(
    rows: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Return the same lines as `to_lines`, skipping deduplication to avoid a shuffle."""
    charges = exclude_ids(
        rows.filter(f"{IS_CHARGE} AND NOT {IS_SUPPRESSED}"), get_failed_run_ids(rows)
    )
    return charges.selectExpr(*line_columns(cast_amount("amount_text"), providers))


def to_lines(rows: DataFrame, providers: Sequence[Provider] = PROVIDERS) -> DataFrame:
    """Return one canonical line per distinct, unsuppressed charge, excluding failed runs."""
    return deduplicate_rows(to_lines_with_duplicates(rows, providers))


def find_line_warnings(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per line and warning `code`, with the given line columns."""
    flagged = lines.filter(
        " OR ".join(f"({condition})" for condition in LINE_WARNINGS.values())
    )
    return flagged.selectExpr(
        *columns, f"explode({matching_labels(LINE_WARNINGS)}) AS code"
    )


def find_row_warnings(
    rows: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Return `(row_id, run_id, code)` warnings for all charges, including suppressed ones and those in failed runs."""
    charges = rows.filter(IS_CHARGE).selectExpr(
        *line_columns(parse_amount("amount_text"), providers)
    )
    return find_line_warnings(charges, "row_id", "run_id").distinct()


def findings(
    rows: DataFrame,
    failed_run_ids: DataFrame,
    providers: Sequence[Provider] = PROVIDERS,
) -> DataFrame:
    """Return every fatal finding and warning per source row, flagging whether its run is in `failed_run_ids`."""
    fatal_findings = rows.filter(IS_FATAL).selectExpr(
        "row_id", "run_id", f"explode({matching_labels(FATAL_FINDINGS)}) AS code"
    )
    all_findings = fatal_findings.distinct().union(find_row_warnings(rows, providers))
    return skew_join(
        all_findings,
        failed_run_ids.selectExpr("run_id", "true AS failed"),
        "run_id",
        "left",
    ).selectExpr(
        "row_id",
        "code",
        "run_id",
        f"if({is_in('code', FATAL_FINDINGS)}, 'fatal', 'warning') AS severity",
        f"{holds('failed')} AS run_failed",
    )


def _normalize_service_id(provider: Provider) -> str:
    service_id_expr = trim_to_null("service_id")
    if provider.strips_leading_zeros:
        service_id_expr = strip_leading_zeros(service_id_expr)
    if provider.account_level_service:
        service_id_expr = switch(
            "record_family",
            {ACCOUNT_LEVEL_FAMILY: literal(provider.account_level_service)},
            service_id_expr,
        )
    return service_id_expr
