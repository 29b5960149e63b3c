"""Partition sizing and per-task limits for handling skewed groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import to_named_columns
from tallygate.session import materialize_and_count

GROUP_ROWS_SETTING = "spark.tallygate.groupRows"
DEFAULT_GROUP_ROWS = 50_000
RANGE_BYTES_SETTING = "spark.tallygate.rangeBytes"
DEFAULT_RANGE_BYTES = 8 << 20
ROWS_PER_SORT = 100_000


def group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split. Affects query plans, not results."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def range_bytes(spark: SparkSession) -> int:
    """Return how many bytes of a text file one task splits into records. Affects query plans, not results."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def max_fan_out(spark: SparkSession) -> int:
    """Return the join fan-out limit per row, chosen so that two sides of this size produce about `group_rows` rows."""
    return max(2, math.isqrt(group_rows(spark)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bound_partitions(spark: SparkSession) -> int:
    """Return a fixed partition count for CPU-bound work whose cost Spark would underestimate from its input size.

    Uses one partition per core, or the configured number of shuffle partitions if that is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for sorting wide rows, scaled with `row_count` to bound the rows per task."""
    return max(compute_bound_partitions(spark), math.ceil(row_count / ROWS_PER_SORT))


def repartition_for_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition wide `rows` into `sort_partitions` by a high-cardinality `key`, so grouping needs one small sort.

    Otherwise Spark sorts each whole input split for partial aggregation before the shuffle. That only pays off when
    there is a hot key, in which case `rows` is returned unchanged.
    """
    group_sizes = rows.groupBy(key).agg(*to_named_columns(size="count(*)"))
    max_group_size, row_count = group_sizes.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    if max_group_size > group_rows(rows.sparkSession):
        return rows
    return rows.repartition(sort_partitions(rows.sparkSession, row_count), key)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for a scan whose rows are expensive to process.

    A scan that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def in_slices(
    rows: DataFrame, key: str, column: str, *finer_keys: Sequence[str]
) -> DataFrame:
    """Add an integer salt `column` that splits large `key` groups into slices of about `group_rows` rows.

    Groups are split by the first of `finer_keys`, and slices that are still too large by the next. The salt is derived
    from row values, so it is deterministic across passes over `rows`. Rows are only counted, never shuffled.
    """
    # Always zero. Spark would fold a constant into the partitioning, then fail to recognise it and shuffle again.
    salted = rows.selectExpr("*", f"pmod(hash({key}), 1) AS {column}")
    num_slices = f"ceil(count(*) / {group_rows(rows.sparkSession)})"
    for salt_keys in finer_keys:
        large_groups, count = materialize_and_count(
            salted.groupBy(key, column)
            .agg(*to_named_columns(_parts=num_slices))
            .filter("_parts > 2")
        )
        if not count:
            break
        salt = f"hash({column}, pmod(xxhash64({', '.join(salt_keys)}), _parts))"
        salted = salted.join(
            large_groups.hint("broadcast"), [key, column], "left"
        ).selectExpr(*rows.columns, f"if(_parts IS NULL, {column}, {salt}) AS {column}")
    return salted
