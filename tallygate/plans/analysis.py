"""Jobs for cross-invoice analysis and exception investigation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.invoices import casework, matching, runs, trends
from tallygate.plans._inputs import (
    load_lines_with_duplicates,
    load_lines,
    load_matches,
    match_against,
)
from tallygate.session import run_concurrently
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table, read_tables


def customer_service_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supplier cost with the billed rate per customer service and month, to find sales below cost."""
    return trends.compute_service_margins(load_matches(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same charge billed on more than one invoice."""
    return trends.find_duplicate_charges(load_lines(spark, data_dir))


def invoicing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days for which an active service was never invoiced and may still be back-billed."""
    return trends.find_invoicing_gaps(load_lines_with_duplicates(spark, data_dir))


def recurring_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that stay unresolved for consecutive months, with the amounts affected."""
    return trends.find_unresolved_streaks(
        matching.classify(load_matches(spark, data_dir))
    )


def service_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an account's consecutive months and list new, ceased and significantly repriced services."""
    return trends.detect_cost_changes(load_lines(spark, data_dir))


def mapping_version_impact(
    spark: SparkSession, data_dir: str, proposed_version: str = "v3"
) -> DataFrame:
    """Replay all invoices under proposed match rules and show what would change before they go live."""
    match_with_version = partial(
        match_against, load_lines_with_duplicates(spark, data_dir), data_dir
    )
    match_tasks = (
        partial(match_with_version, version)
        for version in (matching.CURRENT_VERSION, proposed_version)
    )
    return trends.compute_rule_change_impact(*run_concurrently(spark, *match_tasks))


def near_miss_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest billing-only records whose service id is a fuzzy match for that of an unmatched line."""
    matches = load_matches(spark, data_dir)
    return casework.near_misses(
        matching.classify(matches), matching.find_unbilled_records(matches)
    )


def exception_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines and billing records connected by shared match candidates into cases."""
    return casework.clusters(load_matches(spark, data_dir))


def diagnose_exceptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a root cause and a recommended action for every unresolved line."""
    diagnoses = casework.diagnose(
        load_matches(spark, data_dir), read_table(spark, data_dir, "run_events")
    )
    return OutputFolder(spark, out_dir).save("diagnoses", diagnoses)


def approx_charge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile charges per provider and month, with approximate service counts and amount percentiles."""
    return trends.profile_charges(load_lines(spark, data_dir))


def approx_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles per provider and run stage."""
    return runs.stage_durations(
        *read_tables(spark, data_dir, "run_events", "recon_runs")
    )
