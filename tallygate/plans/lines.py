"""Jobs that classify, validate, normalise and reconcile extracted source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.invoices import accounting, normalize
from tallygate.plans._inputs import load_lines
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.provider_rules import load_providers, read_rules
from tallygate.sources.tables import read_table


def classify_source_rows(
    spark: SparkSession, data_dir: str, rule_version: int | None = None
) -> DataFrame:
    """Label every row as charge or reference, and every charge as passed, aggregated or suppressed."""
    providers = load_providers(spark, data_dir, rule_version)
    classified = normalize.classify_rows(
        read_table(spark, data_dir, "invoice_rows"), providers
    )
    return classified.select("row_id", "run_id", "row_class", "disposition", "reason")


def quality_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data quality warnings and fatal findings for every row, and quarantine all rows of failed runs."""
    rows = read_table(spark, data_dir, "invoice_rows")
    failed_run_ids = normalize.get_failed_run_ids(rows)
    saved = OutputFolder(spark, out_dir).save_all(
        findings=normalize.findings(rows, failed_run_ids),
        quarantined_rows=normalize.quarantined_rows(rows, failed_run_ids),
    )
    return saved["findings"]


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the charge rows of all providers into canonical invoice lines."""
    return load_lines(spark, data_dir)


def row_accounting(
    spark: SparkSession, data_dir: str, rule_version: int | None = None
) -> DataFrame:
    """Reconcile row counts per invoice, checking that every source row is accounted for."""
    providers = load_providers(spark, data_dir, rule_version)
    return accounting.reconcile_row_counts(
        read_table(spark, data_dir, "invoice_rows"), providers
    )


def financial_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the input, suppressed, output and header totals of each invoice reconcile exactly."""
    return accounting.compute_control_totals(
        read_table(spark, data_dir, "invoice_rows")
    )


def aggregate_usage_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_version: int | None = None,
) -> DataFrame:
    """Aggregate usage lines where a provider rule allows it, and write the lineage from each line to its output row."""
    lines = load_lines(spark, data_dir)
    providers = load_providers(spark, data_dir, rule_version)
    OutputFolder(spark, out_dir).save(
        "usage_lineage", accounting.usage_lineage(lines, providers)
    )
    return accounting.aggregate_usage(lines, providers)


def aggregation_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of each version of each aggregation rule before it is enabled."""
    return accounting.summarize_aggregation_effects(
        load_lines(spark, data_dir), read_rules(spark, data_dir)
    )
