"""Validate change requests as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.dates import utc_date
from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.operators.envelopes.registry import Baseline, load_baseline
from tallygate.operators.envelopes.validation import validate
from tallygate.session import run_concurrently, materialize
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table
from tallygate.streaming.job import DeduplicatingStreamJob

_DAILY_COUNT_KEYS = ("log_date", "safe_reason_code")


class RequestRouter(DeduplicatingStreamJob):
    """Routes each request to the accepted or quarantine table, and counts validation results by event date."""

    source, id_column, time_column = "envelope_log", "message_id", "logged_at"

    def __init__(self, out: OutputFolder, baseline: Baseline):
        super().__init__(out)
        self.baseline = baseline
        self.accepted = out.log("accepted_requests")
        self.quarantine = out.log("quarantined_requests")
        self.counts = out.table("daily_verdicts", *_DAILY_COUNT_KEYS)

    def relevant(self, stream: DataFrame) -> DataFrame:
        return stream.filter("direction = 'request'")

    def take(self, df: DataFrame, batch_id: int) -> None:
        output_columns = (
            "message_id",
            "ticket_id",
            "logged_at",
            "valid",
            "safe_reason_code",
            "errors",
        )
        validated = validate(ensure_parallelism(df), self.baseline)
        results = materialize(
            validated.selectExpr(
                *output_columns, "CASE WHEN valid THEN payload END AS payload"
            )
        )
        counts = results.selectExpr(
            f"{utc_date('logged_at')} AS log_date",
            "safe_reason_code",
            "1L AS requests",
            "logged_at AS first_logged_at",
            "logged_at AS last_logged_at",
        )
        accepted = results.filter("valid").drop("valid", "safe_reason_code", "errors")
        run_concurrently(
            self.out.spark,
            partial(self.accepted.append, accepted, batch_id),
            partial(
                self.quarantine.append,
                results.filter("NOT valid").drop("valid", "payload"),
                batch_id,
            ),
            partial(
                self.counts.accumulate, counts, _merge_daily_counts, batch=batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_COUNT_KEYS).agg(
        *to_named_columns(
            requests="sum(requests)",
            first_logged_at="min(first_logged_at)",
            last_logged_at="max(last_logged_at)",
        )
    )


def validate_envelopes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate requests as they arrive, route them to accepted and quarantine tables, and count per day."""
    baseline = load_baseline(read_table(spark, data_dir, "registry_snapshots"))
    return RequestRouter(OutputFolder(spark, out_dir), baseline).replay(data_dir)
