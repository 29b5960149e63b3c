"""Loaders for derived inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.invoices.matching import CURRENT_VERSION, Matches, match_lines
from tallygate.operators.invoices.normalize import to_lines_with_duplicates, to_lines
from tallygate.sources.tables import read_table, read_tables


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the canonical lines of all extracted invoices."""
    return to_lines(read_table(spark, data_dir, "invoice_rows"))


def load_lines_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the canonical invoice lines without deduplicating them."""
    return to_lines_with_duplicates(read_table(spark, data_dir, "invoice_rows"))


def match_against(
    lines: DataFrame,
    data_dir: str,
    mapping_version: str = CURRENT_VERSION,
    *,
    has_repeats: bool = True,
) -> Matches:
    """Match `lines` against the billing records and rules in `data_dir`."""
    billing, rules = read_tables(
        lines.sparkSession, data_dir, "billing_records", "match_rules"
    )
    return match_lines(lines, billing, rules, mapping_version, has_repeats=has_repeats)


def load_matches(spark: SparkSession, data_dir: str) -> Matches:
    """Load all extracted invoices and match them against billing records using the current rules."""
    return match_against(load_lines_with_duplicates(spark, data_dir), data_dir)
