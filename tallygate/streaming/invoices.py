"""Reconcile invoice packages as they arrive, and track the current status of each run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.money import TOTAL_TYPE
from tallygate.operators.distributed.sizing import compute_bound_partitions
from tallygate.operators.invoices import reports, runs
from tallygate.operators.invoices.matching import get_account_date_ranges, match_lines
from tallygate.operators.invoices.parsing import parse_packages
from tallygate.operators.journal import filter_events
from tallygate.providers import PROVIDERS, Provider
from tallygate.session import run_concurrently
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.billing import AccountSnapshot
from tallygate.sources.provider_rules import load_providers
from tallygate.sources.tables import read_table, read_tables
from tallygate.streaming.job import DeduplicatingStreamJob, StreamJob

DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=UTC)
STUCK_AFTER = timedelta(days=7)


class PackageReconciler(StreamJob):
    """Parses and matches each package as a separate run. Packages are independent, so the job is stateless.

    Billing records are bucketed by account at initialization, so a batch reads only the buckets for its accounts and
    matches only against the date ranges that its packages cover.
    """

    source = "invoice_files"

    def __init__(
        self,
        out: OutputFolder,
        billing: DataFrame,
        rules: DataFrame,
        providers: Sequence[Provider] = PROVIDERS,
    ):
        super().__init__(out)
        self.billing = AccountSnapshot(billing, out.path("billing"))
        self.rules, self.providers = rules, providers
        self.packages = out.log("packages")
        self.report = out.log("report")
        self.quarantine = out.log("quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.repartition(compute_bound_partitions(self.out.spark), "file_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_packages(batch, providers=self.providers)
        lines = parsed.lines().selectExpr("* EXCEPT (run_id)", "file_id AS run_id")

        def write_report() -> None:
            billing = self.billing.records_of(get_account_date_ranges(lines))
            report = reports.raw(
                match_lines(lines, billing, self.rules, has_repeats=False)
            )
            self.report.append(report.withColumnRenamed("run_id", "file_id"), batch_id)

        run_concurrently(
            self.out.spark,
            write_report,
            partial(self.quarantine.append, parsed.quarantine(), batch_id),
            partial(self.packages.append, parsed.accounting, batch_id),
        )

    def result(self) -> DataFrame:
        totals = reports.status_totals(self.report.read(), "file_id")
        matched = totals.join(
            self.packages.read().select("file_id", "run_id"), "file_id"
        )
        failed = self.quarantine.read().selectExpr(
            "file_id", "reject_code", "run_id", "0L", f"CAST(NULL AS {TOTAL_TYPE})"
        )
        return matched.select(
            "file_id", "status", "run_id", "row_count", "amount"
        ).union(failed)


class RunTracker(DeduplicatingStreamJob):
    """Merges each batch's new stage events into the run progress table."""

    source, id_column, time_column = "run_events", "event_id", "ts"

    def __init__(
        self,
        out: OutputFolder,
        all_runs: DataFrame,
        as_of: datetime,
        stuck_after: timedelta = STUCK_AFTER,
    ):
        super().__init__(out)
        self.all_runs = all_runs
        self.as_of = as_of
        self.stuck_after = stuck_after
        self.progress = out.table("run_progress", "run_id")

    def relevant(self, stream: DataFrame) -> DataFrame:
        return filter_events(stream, "stage").select(
            "event_id", "run_id", "ts", "stage_no", "status"
        )

    def take(self, df: DataFrame, batch_id: int) -> None:
        self.progress.accumulate(
            runs.progress_steps(df), runs.combine_progress, batch=batch_id
        )

    def result(self) -> DataFrame:
        return runs.run_board(
            self.progress.read(), self.all_runs, self.as_of, self.stuck_after
        )


def reconcile_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each incoming invoice package exactly once; return row counts and amounts by package and status."""
    billing, rules = read_tables(spark, data_dir, "billing_records", "match_rules")
    return PackageReconciler(
        OutputFolder(spark, out_dir), billing, rules, load_providers(spark, data_dir)
    ).replay(data_dir)


def track_runs_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Track the state and stage of each run, and flag runs that are stuck at `as_of`."""
    return RunTracker(
        OutputFolder(spark, out_dir), read_table(spark, data_dir, "recon_runs"), as_of
    ).replay(data_dir)
