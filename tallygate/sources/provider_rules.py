"""Load the optional `provider_rules` table, which lets split and aggregation rules change without a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygate.providers import (
    DEFAULT_RULES,
    SUPPLIERS,
    Provider,
    Rule,
    RuleError,
    apply_rules,
)
from tallygate.sinks.folders import Folder
from tallygate.sources.tables import table_path

RULES_SCHEMA = """provider string, rule_version int, kind string, subject string, component string, share decimal(9,8),
    evidence string"""
# Rules are compiled into the line-parsing expressions to avoid joining or shuffling invoice lines.
MAX_RULES = 10_000

_TABLE = "provider_rules"


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rule versions from `data_dir`, falling back to the default rules if the table is missing."""
    if _has_rules(spark, data_dir):
        return spark.read.schema(RULES_SCHEMA).parquet(table_path(data_dir, _TABLE))
    return spark.createDataFrame(list(DEFAULT_RULES), RULES_SCHEMA)


def build_providers(
    rules_df: DataFrame,
    version: int | None = None,
    suppliers: Sequence[Provider] = SUPPLIERS,
) -> tuple[Provider, ...]:
    """Apply `rules_df` to `suppliers`. Raises `RuleError` if the rules are invalid or exceed `MAX_RULES`."""
    rows = rules_df.select(*Rule._fields).distinct().take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise RuleError(
            f"There are more than {MAX_RULES} provider rules; leave out the versions that are retired"
        )
    return apply_rules(suppliers, map(Rule._make, rows), version)


def load_providers(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> tuple[Provider, ...]:
    """Return the providers with their latest rules up to `version`, from `data_dir` or the defaults."""
    if _has_rules(spark, data_dir):
        return build_providers(read_rules(spark, data_dir), version)
    return apply_rules(SUPPLIERS, DEFAULT_RULES, version)


def _has_rules(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).holds(table_path(".", _TABLE))
