"""Interval overlap joins that avoid a per-key cross join.

Periods are inclusive date ranges from `period_start` to `period_end`. For the rows matched against them, the caller
specifies the bounds, and a null last day means open-ended. In the segment tree, rows with a null key, a null first
day or a reversed range never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.sql import count_below, to_named_columns
from tallygate.operators.distributed.joins import fan_out_join, filter_join, skew_join
from tallygate.session import materialize

# Days are the leaves of a single binary tree with heap-style node numbering.
_EPOCH_LEAF = 3 << 31
_PERIOD = ("period_start", "period_end")


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into sorted `starts` and `ends` arrays.

    Only the longest period per start date is collected, so array size is bounded by the number of dates, not rows.
    A single sweep over the sorted bounds then finds the gaps.
    """
    valid_periods = periods.filter("period_start <= period_end")
    longest_periods = valid_periods.groupBy(*keys, "period_start").agg(
        *to_named_columns(period_end="max(period_end)")
    )
    bounds = longest_periods.groupBy(*keys).agg(
        *to_named_columns(
            starts="sort_array(collect_list(period_start))",
            ends="sort_array(collect_list(period_end))",
        )
    )
    return bounds.selectExpr(
        *keys,
        "filter(starts, (day, i) -> i = 0 OR datediff(day, ends[i - 1]) > 1) AS starts",
        "filter(ends, (day, i) -> i = size(ends) - 1 OR datediff(starts[i + 1], day) > 1) AS ends",
    )


def exclude_overlapping(
    df: DataFrame,
    first_day: str,
    last_day: str,
    periods: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows that overlap none of the `periods` with the same key.

    Each row is joined to its key's merged periods and checked by binary search. Hot keys are split across tasks.
    """
    next_start = f"get(starts, {count_below('ends', first_day)})"
    overlap_condition = f"{next_start} <= coalesce({last_day}, element_at(starts, -1))"
    return filter_join(
        df, merge_periods(periods, keys), keys, overlap_condition, "left_anti"
    )


def aggregate_overlapping(
    periods: DataFrame,
    df: DataFrame,
    first_day: str,
    last_day: str,
    keys: Sequence[str],
    **aggs: str,
) -> DataFrame:
    """Compute min/max `aggs` (such as `a="min(a)"`) over the same-key rows that overlap each distinct period.

    Periods with no overlap are omitted. Rows are pre-aggregated per segment tree node and each period looks up its own
    nodes, so the cost is linear in both inputs. The node is the first grouping column, because sorting by key first
    would require full comparisons between the rows of a hot key.
    """
    tree = _DateSegmentTree(periods, keys)
    per_node = (
        tree.filed(df, first_day, last_day)
        .groupBy(tree.node)
        .agg(*to_named_columns(**aggs))
    )
    per_period = (
        skew_join(tree.asking(), per_node, tree.node)
        .groupBy(*_PERIOD, *keys)
        .agg(*to_named_columns(**aggs))
    )
    return per_period.select(*keys, *_PERIOD, *aggs)


def filter_overlapping(
    df: DataFrame,
    first_day: str,
    last_day: str,
    periods: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows that overlap a period with the same key. Expects few `periods` and may return duplicates."""
    tree = _DateSegmentTree(periods, keys)
    return skew_join(
        tree.filed(df, first_day, last_day), tree.asking(), tree.node, "left_semi"
    ).drop("node")


def join_overlapping(
    periods: DataFrame,
    df: DataFrame,
    first_day: str,
    last_day: str,
    keys: Sequence[str],
) -> DataFrame:
    """Inner join `periods` to the rows of `df` that have the same key and an overlapping date range.

    Only distinct ranges are matched through the segment tree, and the full rows are then equi-joined back. The cost
    scales with the output size, and a single key is spread across many tasks. Both inputs are read several times.
    """
    tree = _DateSegmentTree(periods, keys)
    with_span = df.selectExpr(
        "*", f"struct({first_day} AS opens, {last_day} AS closes) AS _span"
    )
    span_nodes = materialize(
        tree.filed(
            with_span.select(*keys, "_span").distinct(), "_span.opens", "_span.closes"
        )
    )
    overlaps = materialize(
        fan_out_join(tree.asking(), span_nodes, tree.node).drop("node")
    )
    matched = materialize(
        fan_out_join(with_span, overlaps, [*keys, "_span"]).drop("_span")
    )
    return fan_out_join(periods, matched, [*keys, *_PERIOD])


class _DateSegmentTree:
    """Reduces overlap with the distinct `periods` to an equi-join: each overlapping pair shares exactly one `node`.

    A row overlaps a period if it starts within the period, or if the period starts within the row after its first day.
    A range is covered by a few nodes, and contains a day if one of them is an ancestor of that day. The second case
    uses negated node ids. A covering node never has more leaves than its range has days, so each key's periods limit
    how many ancestors are needed.
    """

    def __init__(self, periods: DataFrame, keys: Sequence[str]):
        self._keys, self.node = keys, ["node", *keys]
        self._periods = materialize(
            periods.filter("period_start <= period_end")
            .select(*keys, *_PERIOD)
            .distinct()
        )
        start, end = map(_leaf_node, _PERIOD)
        extent = f"struct(min({start}) AS first_start, max({start}) AS last_start, max({end} - {start}) + 1 AS longest)"
        self._extents = self._periods.groupBy(*keys).agg(
            *to_named_columns(_extent=extent)
        )

    def asking(self) -> DataFrame:
        """Explode each period into one row per tree node that it queries."""
        start, end = map(_leaf_node, _PERIOD)
        start_ancestors = _ancestor_nodes(
            start, "_extent.last_start - _extent.first_start + 1"
        )
        return self._under_nodes(
            self._periods, _covering_nodes(start, end), start_ancestors
        )

    def filed(self, df: DataFrame, first_day: str, last_day: str) -> DataFrame:
        """Explode each input row into one row per tree node that indexes it."""
        start = _leaf_node(first_day)
        end = _leaf_node(last_day)
        tail_nodes = _covering_nodes(
            f"greatest({start} + 1, _extent.first_start)",
            f"least({end}, _extent.last_start)",
        )
        valid_rows = df.filter(f"{first_day} <= coalesce({last_day}, {first_day})")
        return self._under_nodes(
            valid_rows, _ancestor_nodes(start, "_extent.longest"), tail_nodes
        )

    def _under_nodes(
        self, df: DataFrame, positive_nodes: str, negated_nodes: str
    ) -> DataFrame:
        node_expr = f"explode(concat({positive_nodes}, transform({negated_nodes}, node -> -node))) AS node"
        return skew_join(df, self._extents, self._keys).selectExpr(
            "* EXCEPT (_extent)", node_expr
        )


def _leaf_node(day: str) -> str:
    return f"(unix_date({day}) + {_EPOCH_LEAF}L)"


def _levels(max_days: str) -> str:
    """Return SQL for the tree levels whose nodes have at most `max_days` leaves."""
    return f"sequence(0, length(bin(greatest({max_days}, 1))) - 1)"


def _ancestor_nodes(leaf: str, max_days: str) -> str:
    return f"transform({_levels(max_days)}, level -> shiftright({leaf}, level))"


def _covering_nodes(start: str, end: str) -> str:
    """Return SQL for the minimal set of nodes covering exactly the leaves `start` to `end`, at most two per level."""
    low = f"(shiftright({start} - 1, level) + 1)"
    high = f"shiftright({end} + 1, level)"
    boundary_nodes = (
        f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
    )
    per_level = f"transform({_levels(f'{end} - {start} + 1')}, level -> if({low} < {high}, {boundary_nodes}, array()))"
    return f"array_compact(flatten({per_level}))"
