"""Analysis across invoices and months: margins, duplicate charges, price changes and rule change impact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallygate.functions.dates import month_start
from tallygate.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from tallygate.functions.sql import first_match, literal, to_named_columns
from tallygate.operators.distributed.intervals import merge_periods
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.invoices.matching import (
    IS_UNRESOLVED,
    Matches,
    classify,
    with_match_status,
)
from tallygate.session import materialize

_ACCOUNT_KEY = ("provider", "supplier_invoice_account")
_SERVICE_KEY = (*_ACCOUNT_KEY, "service_id_normalized")
_CHARGE_KEY = (
    *_SERVICE_KEY,
    "record_family",
    "description",
    "period_start",
    "period_end",
    "amount",
)
_INVOICE_MONTH = f"{month_start('invoice_date')} AS month_start"
_SKETCH_BITS = 14


def compute_service_margins(matches: Matches) -> DataFrame:
    """Compare supplier cost with the billed rate per customer service and month, using auto-matched lines.

    Each billing record counts once per month, regardless of how many lines matched it. Amounts are not prorated.
    """
    matched = classify(matches).filter(f"NOT {IS_UNRESOLVED}")
    per_record = (
        matched.selectExpr("*", f"{month_start('period_start')} AS month_start")
        .groupBy("customer_service_id", "month_start", "candidate_id", "billing_amount")
        .agg(*to_named_columns(lines="count(*)", cost=total("supplier_amount")))
    )
    per_service = per_record.groupBy("customer_service_id", "month_start").agg(
        *to_named_columns(
            line_count="sum(lines)",
            supplier_amount=total("cost"),
            billed_amount=f"CASE WHEN bool_and(billing_amount IS NOT NULL) THEN {total('billing_amount')} END",
        )
    )
    return per_service.selectExpr(
        "*",
        f"CAST(billed_amount - supplier_amount AS {TOTAL_TYPE}) AS margin",
        "margin < 0 AS below_cost",
    )


def find_invoicing_gaps(lines: DataFrame) -> DataFrame:
    """Return the uninvoiced date ranges between each service's invoiced periods."""
    invoiced_periods = merge_periods(
        lines.dropna(subset=list(_SERVICE_KEY)), _SERVICE_KEY
    )
    gap_expr = "struct(date_add(ends[i], 1) AS gap_start, date_sub(day, 1) AS gap_end)"
    return invoiced_periods.selectExpr(
        "provider",
        "supplier_invoice_account AS account",
        "service_id_normalized AS service_id",
        f"inline(transform(slice(starts, 2, size(starts)), (day, i) -> {gap_expr}))",
    ).selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")


def find_duplicate_charges(lines: DataFrame) -> DataFrame:
    """Return identical charges that appear on at least two different invoices."""
    per_invoice = (
        lines.filter("amount > 0")
        .dropna(subset=[*_CHARGE_KEY, "invoice_id"])
        .groupBy(*_CHARGE_KEY, "invoice_id")
        .agg(*to_named_columns(first_row_id="min(row_id)", lines="count(*)"))
    )
    return (
        per_invoice.groupBy(*_CHARGE_KEY)
        .agg(
            *to_named_columns(
                first_row_id="min(first_row_id)",
                line_count="sum(lines)",
                invoice_ids="sort_array(collect_list(invoice_id))",
            )
        )
        .filter("size(invoice_ids) > 1")
        .selectExpr(
            "first_row_id",
            "* EXCEPT (first_row_id, record_family, description)",
            f"CAST(amount * (size(invoice_ids) - 1) AS {TOTAL_TYPE}) AS excess_amount",
        )
    )


def find_unresolved_streaks(
    classified_lines: DataFrame, min_months: int = 3
) -> DataFrame:
    """Return services that stayed unresolved for at least `min_months` consecutive invoice months."""
    monthly_totals = (
        classified_lines.filter(IS_UNRESOLVED)
        .dropna(subset=[*_SERVICE_KEY, "invoice_date"])
        .selectExpr("*", _INVOICE_MONTH)
        .groupBy(*_SERVICE_KEY, "month_start", "status")
        .agg(*to_named_columns(lines="count(*)", amount=total("supplier_amount")))
    )
    # Aggregation leaves a few rows per service and month, so window partitions stay small regardless of line count.
    month_rank = f"dense_rank() OVER (PARTITION BY {', '.join(_SERVICE_KEY)} ORDER BY month_start)"
    return (
        monthly_totals.selectExpr(
            "*", f"12 * year(month_start) + month(month_start) - {month_rank} AS streak"
        )
        .groupBy(*_SERVICE_KEY, "streak")
        .agg(
            *to_named_columns(
                first_month="min(month_start)",
                last_month="max(month_start)",
                months="int(months_between(max(month_start), min(month_start))) + 1",
                line_count="sum(lines)",
                unresolved_amount=total("amount"),
                statuses="sort_array(collect_set(status))",
            )
        )
        .filter(f"months >= {min_months:d}")
        .drop("streak")
    )


def detect_cost_changes(
    lines: DataFrame, threshold: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return services that are new, ceased or repriced by more than `threshold` month over month.

    Months are compared only if the account was invoiced in both, so a failed invoice does not mark services as ceased.
    """
    monthly_costs = materialize(
        lines.dropna(subset=[*_SERVICE_KEY, "invoice_date"])
        .selectExpr("*", _INVOICE_MONTH)
        .groupBy(*_SERVICE_KEY, "month_start")
        .agg(*to_named_columns(cost=total("amount")))
    )
    # Emit each cost twice: as the current amount for its month and the previous amount for the next month.
    stacked_costs = monthly_costs.selectExpr(
        *_SERVICE_KEY,
        """stack(2, month_start, NULL, cost, add_months(month_start, 1), cost, NULL)
            AS (month_start, previous_amount, current_amount)""",
    )
    amount_aggs = to_named_columns(
        previous_amount="max(previous_amount)", current_amount="max(current_amount)"
    )
    per_service = stacked_costs.groupBy(*_SERVICE_KEY, "month_start").agg(*amount_aggs)
    comparable_months = (
        stacked_costs.groupBy(*_ACCOUNT_KEY, "month_start")
        .agg(*amount_aggs)
        .dropna()
        .select(*_ACCOUNT_KEY, "month_start")
    )
    tolerance = f"{literal(threshold)} * abs(previous_amount)"
    change_type = first_match(
        ("new", "previous_amount IS NULL"),
        ("ceased", "current_amount IS NULL"),
        ("increased", f"current_amount - previous_amount > {tolerance}"),
        ("decreased", f"previous_amount - current_amount > {tolerance}"),
    )
    changed_services = per_service.selectExpr(
        "*", f"{change_type} AS change_type"
    ).filter("change_type IS NOT NULL")
    return skew_join(
        changed_services, comparable_months, comparable_months.columns, "left_semi"
    ).selectExpr(
        *_SERVICE_KEY, "month_start", "change_type", "previous_amount", "current_amount"
    )


def compute_rule_change_impact(current: Matches, proposed: Matches) -> DataFrame:
    """Compute the line count and amount for each status transition under the proposed match rules."""
    current_statuses = with_match_status(current.lookups, current).selectExpr(
        "lookup_key",
        "provider",
        "lookup_lines",
        "lookup_amount",
        "status AS current_status",
        "candidate_id AS current_candidate_id",
    )
    return (
        with_match_status(current_statuses, proposed)
        .withColumnRenamed("status", "proposed_status")
        .groupBy("provider", "current_status", "proposed_status")
        .agg(
            *to_named_columns(
                line_count="sum(lookup_lines)",
                supplier_amount=total("lookup_amount"),
                candidate_changes="sum(if(current_candidate_id <=> candidate_id, 0, lookup_lines))",
            )
        )
    )


def profile_charges(lines: DataFrame) -> DataFrame:
    """Compute exact totals, plus approximate distinct service counts and amount percentiles, per provider and month."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    # percentile_approx uses doubles. Scaling to integer millionths avoids precision loss, so each estimate is an input amount.
    scaled_percentiles = (
        f"percentile_approx(bigint(amount * 1000000), array{tuple(quantiles.values())})"
    )
    return (
        lines.filter("invoice_date IS NOT NULL")
        .selectExpr("*", _INVOICE_MONTH)
        .groupBy("provider", "month_start")
        .agg(
            *to_named_columns(
                line_count="count(*)",
                total_amount=total("amount"),
                services=f"hll_sketch_estimate(hll_sketch_agg(service_id_normalized, {_SKETCH_BITS}))",
                millionths=scaled_percentiles,
            )
        )
        .selectExpr(
            "* EXCEPT (millionths)",
            *(
                f"CAST(millionths[{i}] * 0.000001 AS {AMOUNT_TYPE}) AS {name}"
                for i, name in enumerate(quantiles)
            ),
        )
    )
