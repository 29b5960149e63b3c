"""Crash-safe output tables stored as plain Parquet directories.

    <table>/snapshot=<number>-<attempt>/[bucket=<b>/]part-*     a table that is replaced or upserted
    <table>/batch=<number>-<attempt>/part-*                     an append-only log

Every write goes to a new directory and is committed by its `_done.json` marker. Nothing is overwritten or deleted, so
previously committed data stays readable if a job is interrupted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from tallygate.operators.distributed.joins import skew_join
from tallygate.session import run_concurrently, materialize, run_with_metrics
from tallygate.sinks.folders import Folder

IDS_PER_BUCKET = 10_000
MAX_BUCKETS = 4096

_COMMIT_MARKER = "_done.json"


class ShortWriteError(RuntimeError):
    """Raised when the data read back does not match the data written."""


class _Snapshot(NamedTuple):
    """Metadata for a committed write. `buckets` maps each bucket to the snapshot that last wrote it."""

    number: int
    folder: str
    schema: dict
    file_format: str
    bucket: str | None
    buckets: dict[str, str]


def id_bucket(column: str) -> str:
    """Return the SQL bucket expression for an integer ID. Nearby IDs share a bucket, as they are active together."""
    return f"pmod({column} DIV {IDS_PER_BUCKET}, {MAX_BUCKETS})"


class OutputTable:
    """A table that supports full replacement and upserts by `key`. Keys need not be unique but must not be null.

    An upsert rewrites only the affected buckets. `bucket` is an integer expression over the key, and defaults to
    `id_bucket` if the first key column is a bigint. With `verified`, a write commits only if it reads back unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        *,
        bucket: str | None = None,
        file_format: str = "parquet",
        partition_by: Iterable[str] = (),
        rows_per_file: int = 0,
        verified: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.bucket = bucket
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.rows_per_file = rows_per_file
        self.verified = verified

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._newest() is not None

    def last_written(self) -> str:
        """Return the path of the latest snapshot."""
        return f"{self.folder.uri}/{self._current().folder}"

    def read(self) -> DataFrame:
        """Read the latest snapshot, using the schema and file format stored in its metadata."""
        snapshot = self._current()
        return self._scan(snapshot, snapshot.buckets)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all current rows in the buckets that the keys in `keys_df` map to, pruning all other buckets."""
        snapshot = self._current()
        return self._scan(snapshot, _get_affected_buckets(keys_df, snapshot))

    def not_yet_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not already in the table."""
        if not self.exists():
            return df
        return skew_join(
            df, self.read().select(*self.key).distinct(), self.key, "left_anti"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and read back the result."""
        latest_snapshot = self._newest()
        self._write(
            df,
            latest_snapshot.number + 1 if latest_snapshot else 0,
            self._bucket_of(df),
            {},
        )
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        *,
        batch: int | None = None,
        clearing: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, removing all existing rows whose key appears in `df` or `clearing`.

        Each `batch` ID is committed at most once, so a stream can safely replay it after a restart.
        """
        if not self.exists():
            self._write(df, batch or 0, self._bucket_of(df), {})
            return
        df = materialize(df)
        keys_df = df.select(*self.key)
        keys_df = (
            keys_df if clearing is None else keys_df.union(clearing.select(*self.key))
        )
        self._rewrite(
            keys_df,
            lambda existing_df: df.unionByName(
                skew_join(existing_df, keys_df.distinct(), self.key, "left_anti")
            ),
            batch,
        )

    def accumulate(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], *, batch: int
    ) -> None:
        """Merge a batch into the table at most once. `combine` aggregates existing and new rows to one row per key."""
        if self.exists():
            self._rewrite(
                df, lambda existing_df: combine(df.unionByName(existing_df)), batch
            )
        else:
            self.upsert(combine(df), batch=batch)

    def _rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: int | None,
    ) -> None:
        snapshot = self._current()
        version = snapshot.number + 1 if batch is None else batch
        if version > snapshot.number:
            affected_buckets = _get_affected_buckets(keys_df, snapshot)
            unchanged_buckets = {
                name: folder
                for name, folder in snapshot.buckets.items()
                if name not in affected_buckets
            }
            self._write(
                transform(self._scan(snapshot, affected_buckets)),
                version,
                snapshot.bucket,
                unchanged_buckets,
            )

    def _write(
        self,
        df: DataFrame,
        version: int,
        bucket: str | None,
        unchanged_buckets: dict[str, str],
    ) -> None:
        attempt_name = _new_attempt_name("snapshot", version)
        schema = df.schema.jsonValue()
        folder = Folder(self.spark, f"{self.folder.uri}/{attempt_name}")
        partition_by = self.partition_by
        metric_exprs = {
            "row_count": "count(*)",
            "row_hash": f"sum(hash({', '.join(df.columns)}))",
        }
        if bucket:
            df = df.selectExpr("*", f"{bucket} AS bucket")
            partition_by = ["bucket", *partition_by]
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        save = partial(self._save, folder.uri, partition_by)
        write_metrics = (
            run_with_metrics(df, save, **metric_exprs)[1] if self.verified else save(df)
        )

        buckets = dict.fromkeys(
            folder.names("bucket=*") if bucket else (), attempt_name
        )
        snapshot = _Snapshot(
            version,
            attempt_name,
            schema,
            self.file_format,
            bucket,
            unchanged_buckets | buckets,
        )
        if self.verified:
            read_metrics = (
                self._scan(snapshot, buckets).selectExpr(*metric_exprs.values()).first()
            )
            if dict(zip(metric_exprs, read_metrics)) != write_metrics:
                raise ShortWriteError(
                    f"{self.folder.uri} does not hold the {write_metrics['row_count']} rows written to it"
                )
        folder.write_text(_COMMIT_MARKER, json.dumps(snapshot._asdict()))

    def _save(self, uri: str, partition_by: Sequence[str], df: DataFrame) -> None:
        df.write.save(
            uri,
            self.file_format,
            partitionBy=partition_by or None,
            maxRecordsPerFile=self.rows_per_file,
        )

    def _scan(self, snapshot: _Snapshot, buckets: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        bucket_folders = [
            f"{snapshot.buckets[name]}/{name}"
            for name in buckets
            if name in snapshot.buckets
        ]
        paths = [
            f"{self.folder.uri}/{folder}"
            for folder in (bucket_folders if snapshot.bucket else [snapshot.folder])
        ]
        df = self.spark.read.load(
            paths, snapshot.file_format, schema, basePath=self.folder.uri
        )
        return df.selectExpr(*schema.names)

    def _bucket_of(self, df: DataFrame) -> str | None:
        has_bigint_key = self.key and isinstance(
            df.schema[self.key[0]].dataType, LongType
        )
        return self.bucket or (id_bucket(self.key[0]) if has_bigint_key else None)

    def _newest(self) -> _Snapshot | None:
        for name in self.folder.names("snapshot=*"):
            if self.folder.holds(f"{name}/{_COMMIT_MARKER}"):
                return _Snapshot(
                    **json.loads(self.folder.read_text(f"{name}/{_COMMIT_MARKER}"))
                )
        return None

    def _current(self) -> _Snapshot:
        if latest_snapshot := self._newest():
            return latest_snapshot
        raise FileNotFoundError(f"Nothing has been written to {self.folder.uri}")


class BatchLog:
    """An append-only table that commits each micro-batch exactly once, even if it is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append `df` unless this batch has already been committed."""
        if not self.folder.paths(f"batch={batch:010d}-*/{_COMMIT_MARKER}"):
            self._write(df, batch)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.parquet(
            *(
                path.removesuffix(_COMMIT_MARKER)
                for path in self.folder.paths(f"batch=*/{_COMMIT_MARKER}")
            )
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        attempt_name = _new_attempt_name("batch", batch_id)
        df.write.parquet(f"{self.folder.uri}/{attempt_name}")
        self.folder.write_text(f"{attempt_name}/{_COMMIT_MARKER}", "{}")


class OutputFolder:
    """The root directory for a job's output tables. Uses a new temporary directory if `out_dir` is omitted."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (Folder(spark, out_dir) if out_dir else Folder.scratch(spark)).uri

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, *key: str, **options) -> OutputTable:
        """Return the named output table with the given key columns."""
        return OutputTable(self.spark, self.path(name), key, **options)

    def log(self, name: str) -> BatchLog:
        """Return the named batch log."""
        return BatchLog(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with `df` and read back the result."""
        return self.table(name).replace(df)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently and read back the results."""
        saved_dfs = run_concurrently(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, saved_dfs))


def _new_attempt_name(prefix: str, sequence_number: int) -> str:
    return f"{prefix}={sequence_number:010d}-{uuid.uuid4().hex[:12]}"


def _get_affected_buckets(keys_df: DataFrame, snapshot: _Snapshot) -> set[str]:
    bucket_ids = (
        keys_df.selectExpr(f"collect_set({snapshot.bucket})").first()[0]
        if snapshot.bucket
        else []
    )
    return {f"bucket={bucket_id}" for bucket_id in bucket_ids}
