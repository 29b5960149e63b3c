"""Tests that the provider rules table configures splits and aggregations without code changes."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallygate.plans import ingest, lines
from tallygate.providers import DEFAULT_RULES, SUPPLIERS, Rule, RuleError, apply_rules
from tallygate.sources.provider_rules import RULES_SCHEMA
from tallygate.sources.tables import table_path
from tests.support.data import Dataset, arrow_table, index_by, sorted_tuples
from tests.support.invoices import charge
from tests.support.packages import package, workbook_parts, make_zip


def split(component, share, version=2):
    return Rule(
        "elm", version, "split", "Rack", component, Decimal(share), "Made-up contract"
    )


def aggregate(family, version):
    return Rule(
        "teak",
        version,
        "aggregate" if family else "none",
        family,
        None,
        None,
        "Made-up contract",
    )


@pytest.fixture(scope="module")
def ruled(tmp_path_factory):
    charges = [
        ["I", "A", "s", "", description, "", "", "100"]
        for description in ("Rack", "Shared infrastructure")
    ]
    rows = [charge(1), charge(2), charge(3, record_family="WUSG")]
    workbook = package(1, "elm", "a.xlsx", make_zip(workbook_parts(charges)))
    data = Dataset.write(
        tmp_path_factory.mktemp("ruled"), invoice_files=[workbook], invoice_rows=rows
    )
    rules = [
        *DEFAULT_RULES,
        split("a", "0.33333"),
        split("b", "0.33333"),
        *[split("c", "0.33334")] * 2,
    ]
    rules += [aggregate("detail", 1), aggregate(None, 2), aggregate("WUSG", 3)]
    pq.write_table(
        arrow_table(RULES_SCHEMA, [rule._asdict() for rule in rules]),
        table_path(data.dir, "provider_rules"),
    )
    return data.dir


def test_new_rule_version_replaces_provider_splits(spark, ruled):
    amounts = index_by("component", ingest.ingest_workbook(spark, ruled), "amount")
    assert amounts == dict.fromkeys("abc", Decimal("33.33")) | {"whole": 100}


def test_aggregation_uses_requested_rule_version(spark, ruled):
    def get_source_row_counts(version):
        df = lines.aggregate_usage_lines(spark, ruled, rule_version=version)
        return index_by("row_id", df.filter("aggregated"), "source_rows")

    assert [get_source_row_counts(version) for version in (1, 2, None)] == [
        {1: 2},
        {},
        {3: 1},
    ]
    accounting = lines.row_accounting(spark, ruled, rule_version=1)
    assert sorted_tuples(
        accounting, "aggregation_in", "normalized_rows", "balanced"
    ) == [(2, 2, True)]
    assert sorted_tuples(lines.aggregation_rule_effects(spark, ruled)) == [
        ("teak", 1, "detail", 2, 1, 20),
        ("teak", 3, "WUSG", 1, 1, 10),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        [split("a", "0.5"), split("b", "0.4")],
        [split("a", "1.5"), split("b", "-0.5")],
        [split("a", "0.4"), split("a", "0.6")],
        [split(None, "1")],
        [split("a", "1", version=None)],
        [split("a", "1")._replace(evidence="")],
        [split("a", "1")._replace(provider="unknown")],
        [aggregate("header", 1)],
    ],
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(RuleError):
        apply_rules(SUPPLIERS, rules)
