"""Skew-aware equi-joins and size-checked broadcasts."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.sizing import (
    compute_bound_partitions,
    max_fan_out,
    group_rows,
)
from tallygate.session import materialize_and_count

# Maximum number of ids or full rows to broadcast; either takes a few tens of megabytes.
BROADCAST_IDS = 500_000
BROADCAST_ROWS = 100_000
FILTER_WORDS = BROADCAST_IDS


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute `left.join(right, on, how)` where `left` may be skewed on the join key.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later
    step relies on the join's partitioning. That excludes the most common patterns: joining rows to
    their own per-key aggregate, and grouping by the key afterwards. Adding a seeded hash of the key
    to the join columns gives the join a partitioning that no other step reuses, so a key that is large
    in bytes is split. The result is the same, and Spark can still broadcast a small side. For
    many-to-many joins, use `SkewedKeys`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(right, keys, how)
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    """Run a semi or anti `skew_join` with an additional `condition` on the non-key columns of both sides."""
    key_hash = _key_hash(right, keys, how)
    on = ["_key_hash", *keys]
    renamed = right.selectExpr("*", key_hash).withColumnsRenamed(
        {key: f"_right_{key}" for key in on}
    )
    keys_match = " AND ".join(f"{key} = _right_{key}" for key in on)
    return (
        left.selectExpr("*", key_hash)
        .join(renamed, expr(f"{keys_match} AND ({condition})"), how)
        .drop("_key_hash")
    )


class SkewedKeys:
    """The high-frequency values of `keys` in `df`, used to salt many-to-many joins.

    These joins output far more rows than they read. Spark splits by input size, so it would leave a key in one task.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        salt_count_expr = f"int(ceil(count(*) / {max_fan_out(df.sparkSession)}))"
        salt_counts = (
            df.dropna(subset=self.keys)
            .groupBy(*keys)
            .agg(*to_named_columns(_salts=salt_count_expr))
        )
        skewed_keys, self.count = materialize_and_count(
            salt_counts.filter("_salts > 1")
        )
        self._salts = (
            skewed_keys.hint("broadcast")
            if self.count <= BROADCAST_ROWS
            else skewed_keys
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is skewed."""
        return skew_join(df, self._salts, self.keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not skewed."""
        return skew_join(df, self._salts, self.keys, "left_anti") if self.count else df

    def join(self, left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
        """Inner join, salting each skewed key on both sides: `right` is bucketed by `_salt` and `left` by `_lane`."""
        on = [*self.keys, *extra_keys]
        spark = left.sparkSession
        unsalted_join = skew_join(left, self.outside(right), on)
        if not self.count:
            return unsalted_join
        left_buckets = (
            self.among(left)
            .groupBy(*self.keys)
            .agg(*to_named_columns(_lanes=f"int(ceil(count(*) / {group_rows(spark)}))"))
        )
        bucket_counts = broadcast_if_small(left_buckets.join(self._salts, self.keys))

        def salt_and_replicate(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            return (
                skew_join(df, bucket_counts, self.keys)
                .selectExpr(
                    *df.columns,
                    f"pmod(hash({', '.join(df.columns)}), {salt_column}s) AS {salt_column}",
                    f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}",
                )
                .repartition(compute_bound_partitions(spark), *on, "_salt", "_lane")
            )

        salted_join = salt_and_replicate(left, "_lane", "_salt").join(
            salt_and_replicate(right, "_salt", "_lane").hint("merge"),
            [*on, "_salt", "_lane"],
        )
        return unsalted_join.union(salted_join.drop("_salt", "_lane"))


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `left.join(right, keys)`, spreading each skewed key across many tasks. `right` is read twice."""
    return SkewedKeys(right, keys).join(left, right)


def broadcast_if_small(df: DataFrame, max_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame for a join to a much larger table, adding a broadcast hint if it is small.

    Spark cannot tell in advance that filtering a large table leaves few rows, and would shuffle the
    other side before finding out. The hint is therefore based on an actual row count.
    """
    df, row_count = materialize_and_count(df)
    return df.hint("broadcast") if row_count <= max_broadcast else df


def build_id_list(
    df: DataFrame, id_column: str, max_broadcast: int = BROADCAST_IDS
) -> DataFrame:
    """Materialize the integer ids in `df` for use with `filter_by_ids` and `exclude_ids`."""
    return broadcast_if_small(df.select(id_column), max_broadcast)


def shuffled_unless_small(
    table: DataFrame, max_broadcast: int = BROADCAST_ROWS
) -> DataFrame:
    """Prevent `table` from being broadcast unless its row count is at most `max_broadcast`.

    Spark estimates from file size, so a highly compressible table can look far smaller than it is.
    """
    return table if table.count() <= max_broadcast else table.hint("merge")


def materialize_for_joins(df: DataFrame) -> DataFrame:
    """Materialize `df` and prevent it from being broadcast unless its row count is small.

    A checkpoint inherits Spark's size estimate from the compressed files, regardless of its actual size.
    """
    df, row_count = materialize_and_count(df)
    return df if row_count <= BROADCAST_ROWS else df.hint("merge")


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in `ids`, as returned by `build_id_list`."""
    return skew_join(df, ids, ids.columns, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `ids`, as returned by `build_id_list`."""
    return skew_join(df, ids, ids.columns, "left_anti")


def apply_bloom_filter(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` to the rows whose `keys` may occur in `build_side`, without shuffling `df`.

    Each key of `build_side` sets three bits in a broadcast Bloom filter of bounded size. There are no false negatives,
    but false positives increase as it fills, so an exact join must follow. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_exprs = (f"pmod({key_hash}, {FILTER_WORDS}) AS _word", f"{bitmask} AS _bits")
    table = (
        build_side.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(*to_named_columns(_set="bit_or(_bits)"))
    )
    probed = df.selectExpr("*", *bloom_exprs).join(table.hint("broadcast"), "_word")
    return probed.filter("(_set & _bits) = _bits").select(*df.columns)


def _key_hash(right: DataFrame, keys: Sequence[str], how: str) -> str:
    seed = zlib.crc32(" ".join([how, *right.columns]).encode())
    # Hashes do not compress, so keep only two bytes per row to limit shuffle size.
    return f"xxhash64({seed}, {', '.join(keys)}) & 65535 AS _key_hash"
