"""Ordered per-key window operations that avoid processing a hot key in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, substring

from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.sizing import group_rows, shuffle_partitions
from tallygate.session import materialize

_SLICES_PER_TASK = 4
_SAMPLED_BYTES = 32
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class Earlier(NamedTuple):
    """An aggregate of `value` over the preceding rows with the same key, excluding the current row."""

    function: Literal["sum", "max", "min"]
    value: str


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Earlier
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. They are null for a key's first row.

    `order_by` must be unique within a key. A row's position is a running sum of 1, and the previous or first
    row is the max or min of a struct that starts with the sort columns, so this covers `row_number`,
    `lag`, `first` and as-of joins.

    A plain window sorts each key in one task. It is used only after checking that no key exceeds a
    task's even share of the rows; otherwise the rows are range-partitioned into slices.
    """
    return with_running_aggregates_from_table(materialize(df), keys, order_by, **aggs)


def with_running_aggregates_from_table(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Earlier
) -> DataFrame:
    """Like `with_running_aggregates`, but skips materialization. For stored tables that are cheap to read twice."""
    spark = df.sparkSession
    if _has_hot_key(df, keys):
        return _with_sliced_running_aggregates(
            df, keys, order_by, aggs, _SLICES_PER_TASK * shuffle_partitions(spark)
        )
    return df.selectExpr("*", *_running_aggregate_exprs(aggs, keys, order_by))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the rows with the `limit` lowest distinct values of `order_by` for each key.

    Spark applies a rank limit on both sides of the shuffle, so only the top rows of a hot key are
    shuffled from each input partition. There must be few ties in `order_by`.
    """
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}) AS _rank"
    return df.selectExpr("*", rank_expr).filter(f"_rank <= {limit:d}").drop("_rank")


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).agg(*to_named_columns(size="count(*)"))
    max_key_rows, total_rows = key_counts.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    return max_key_rows > max(group_rows(spark), total_rows / shuffle_partitions(spark))


def _running_aggregate_exprs(
    aggs: Mapping[str, Earlier], keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return [
        f"{function}({value}) OVER ({window}) AS {name}"
        for name, (function, value) in aggs.items()
    ]


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, Earlier],
    num_slices: int,
) -> DataFrame:
    """Run the window within each range partition of (keys, order_by), then combine with earlier partitions' totals."""
    # Range partitioning samples the sort columns on the driver, so truncate a binary tiebreaker to a short prefix.
    *leading_columns, last_column = order_by
    last_column = (
        substring(last_column, 1, _SAMPLED_BYTES)
        if (last_column, "binary") in df.dtypes
        else last_column
    )
    # Range bounds depend on that sample, so materialize the slices to keep them stable across both reads.
    sliced = materialize(
        df.repartitionByRange(
            num_slices, *keys, *leading_columns, last_column
        ).selectExpr(
            "*", f"struct({', '.join(keys)}) AS _key", "spark_partition_id() AS _slice"
        )
    )
    slice_totals = sliced.groupBy("_key", "_slice").agg(
        *to_named_columns(
            **{name: f"{function}({value})" for name, (function, value) in aggs.items()}
        )
    )
    prefix_aggs = {
        f"_carried_{name}": Earlier(agg.function, name) for name, agg in aggs.items()
    }
    prefix_totals = slice_totals.selectExpr(
        "_key",
        "_slice",
        *_running_aggregate_exprs(
            {"_continues": Earlier("max", "true"), **prefix_aggs}, ["_key"], ["_slice"]
        ),
    ).filter("_continues")
    combined_exprs = [
        f"{_COMBINE_TEMPLATES[agg.function].format(name, f'_carried_{name}')} AS {name}"
        for name, agg in aggs.items()
    ]
    # Safe to broadcast: only one key can continue into each slice, so `prefix_totals` has fewer than `num_slices` rows.
    return (
        sliced.selectExpr(
            "*", *_running_aggregate_exprs(aggs, [*keys, "_slice"], order_by)
        )
        .join(broadcast(prefix_totals), ["_key", "_slice"], "left")
        .selectExpr(*df.columns, *combined_exprs)
    )
