"""Shared streaming infrastructure: checkpointing, micro-batch processing, row archiving and table replay."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.joins import (
    BROADCAST_IDS,
    exclude_ids,
    filter_by_ids,
)
from tallygate.session import (
    run_concurrently,
    materialize,
    run_with_metrics,
    using_settings,
)
from tallygate.sinks.folders import Folder
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table, table_path, read_table_stream

REPLAY_BATCHES = 3
MAX_BATCH_FILES = 128
MAX_DELIVERY_ROWS = 1_000_000
NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

_SECONDS_PER_WEEK = 7 * 24 * 3600
# A streaming query copies the session config on start, so jobs that share a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class BucketedArchive:
    """An append-only Parquet archive of a stream's rows, partitioned by the integer expression `bucket`.

    A batch lists and reads only the buckets that it needs. A replayed batch appends its rows again, so readers must
    tolerate duplicates.
    """

    def __init__(self, out: OutputFolder, name: str, bucket: str):
        self.folder = Folder(out.spark, out.path(name))
        self.bucket = bucket

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch to the archive."""
        bucketed = df.selectExpr(
            "*", f"{batch_id}L AS batch_id", f"{self.bucket} AS bucket"
        )
        bucketed.hint("rebalance", "bucket").write.parquet(
            self.folder.uri, "append", partitionBy="bucket"
        )

    def near(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read rows archived before `batch_id` from the buckets that `df` maps to, each with its own `batch_id`."""
        partition_names = (
            f"bucket={bucket_id}"
            for bucket_id in df.selectExpr(f"collect_set({self.bucket})").first()[0]
        )
        paths = [
            f"{self.folder.uri}/{name}"
            for name in partition_names
            if self.folder.holds(name)
        ]
        archived = df.sparkSession.read.load(
            paths, "parquet", df.selectExpr("*", "0L AS batch_id").schema
        )
        return archived.filter(f"batch_id < {batch_id}")


class StreamJob(ABC):
    """Base class for jobs that incrementally update output tables from micro-batches of one input table.

    Spark replays an interrupted batch on restart. Output tables commit each batch id at most
    once, which gives exactly-once semantics.
    """

    source: str
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, out: OutputFolder):
        self.out = out

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all batches processed so far."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or restart the job with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.prepare(stream)
            .writeStream.trigger(**trigger)
            .foreachBatch(self.process)
        )
        with _QUERY_START_LOCK, using_settings(stream.sparkSession, self.settings):
            return writer.option(
                "checkpointLocation", self.out.path("checkpoint")
            ).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def replay(self, data_dir: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay a stored table as a stream of about `num_batches` micro-batches, or more if it is large.

        A table with enough files is streamed in place. Otherwise it is first rewritten as multiple
        files, preserving row order.
        """
        spark = self.out.spark
        source_dir = table_path(data_dir, self.source)
        df = read_table(spark, data_dir, self.source)
        if len(df.inputFiles()) < max(num_batches, 2):
            rows_per_file = min(math.ceil(df.count() / num_batches), MAX_DELIVERY_ROWS)
            staging_table = self.out.table("deliveries", rows_per_file=rows_per_file)
            df = (
                staging_table.read()
                if staging_table.exists()
                else staging_table.replace(df)
            )
            source_dir = staging_table.last_written()
        files_per_batch = min(
            math.ceil(len(df.inputFiles()) / num_batches), MAX_BATCH_FILES
        )
        return self.drain(
            read_table_stream(spark, source_dir, self.source, files_per_batch)
        )


class DeduplicatingStreamJob(StreamJob):
    """A job that processes each row once using bounded state, however late the row or its duplicates arrive.

    Spark's state store holds only the ids within `watermark_delay` of the latest event time, and flags the first
    occurrence of each. An unflagged row is either a duplicate or late. These few rows are looked up among the
    archived ids for their week, since a duplicate has the same event time as its original.
    """

    id_column: str
    time_column: str
    settings: ClassVar[Mapping[str, str]] = {NO_DATA_BATCHES_SETTING: "false"}

    def __init__(self, out: OutputFolder, watermark_delay: str = "1 day"):
        super().__init__(out)
        self.patience = watermark_delay
        self.seen = BucketedArchive(
            out, "seen", f"unix_seconds({self.time_column}) DIV {_SECONDS_PER_WEEK}"
        )

    @abstractmethod
    def relevant(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs."""

    @abstractmethod
    def take(self, df: DataFrame, batch_id: int) -> None:
        """Process deduplicated rows not seen in any earlier batch, and write the output."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        df = self.relevant(stream)
        watermarked = df.select(self.id_column, self.time_column).withWatermark(
            self.time_column, self.patience
        )
        first_seen_ids = watermarked.dropDuplicates().selectExpr(
            self.id_column, "true AS is_first"
        )
        return df.selectExpr(self.id_column, "struct(*) AS row").unionByName(
            first_seen_ids, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(self.id_column).agg(
            *to_named_columns(
                row="any_value(row, true)", is_doubtful="count(is_first) = 0"
            )
        )
        df, metrics = run_with_metrics(
            deduplicated.select("row.*", "is_doubtful"),
            materialize,
            doubtful="count_if(is_doubtful)",
        )
        if metrics["doubtful"]:
            join_hint = "broadcast" if metrics["doubtful"] <= BROADCAST_IDS else "merge"
            candidates = df.filter("is_doubtful").select(
                self.id_column, self.time_column
            )
            duplicates = filter_by_ids(
                self.seen.near(candidates, batch_id),
                candidates.select(self.id_column).hint(join_hint),
            )
            df = materialize(
                exclude_ids(df, duplicates.select(self.id_column).hint(join_hint))
            )
        run_concurrently(
            self.out.spark,
            partial(
                self.seen.add, df.select(self.id_column, self.time_column), batch_id
            ),
            partial(self.take, df.drop("is_doubtful"), batch_id),
        )
