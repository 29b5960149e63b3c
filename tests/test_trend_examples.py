"""Test cross-invoice analysis jobs against hand-computed synthetic examples. Invoice and billing rows are duplicated."""

from datetime import date

import pytest

from tallygate.plans import analysis
from tests.support.data import Dataset, sorted_tuples
from tests.support.invoices import CIRCUIT_MATCH_RULE, charge, record, rule


@pytest.fixture
def invoices(tmp_path):
    def write_dataset(rows, records=(), rules=(rule(),)):
        return Dataset.write(
            tmp_path,
            invoice_rows=rows * 2,
            billing_records=records * 2,
            match_rules=rules,
        ).dir

    return write_dataset


def month(number):
    return date(2024, number, 1)


def test_duplicate_charges(spark, invoices):
    rows = [charge(1), charge(2), charge(3, invoice_id="J"), charge(4, invoice_id=None)]
    rows += [charge(5, "same invoice"), charge(6, "same invoice", run_id=2)]
    rows += [charge(n, "credit", invoice_id=str(n), amount_text="-1") for n in (7, 8)]
    rows += [
        charge(n, "undescribed", invoice_id=str(n), description=None) for n in (9, 10)
    ]
    duplicates = analysis.duplicate_charges(spark, invoices(rows))
    assert sorted_tuples(
        duplicates, "first_row_id", "line_count", "invoice_ids", "excess_amount"
    ) == [(1, 3, ["I", "J"], 10)]


def test_recurring_exceptions(spark, invoices):
    invoice_dates = [
        date(2023, 12, 31),
        month(1),
        month(1),
        date(2024, 2, 29),
        month(4),
        month(5),
        None,
    ]
    streaks = analysis.recurring_exceptions(
        spark,
        invoices([charge(n, invoice_date=d) for n, d in enumerate(invoice_dates)]),
    )
    assert sorted_tuples(streaks) == [
        (
            "teak",
            "A",
            "service-1",
            date(2023, 12, 1),
            month(2),
            3,
            4,
            40,
            ["zero_match"],
        )
    ]


def test_service_cost_changes(spark, invoices):
    costs = {
        "ceased": {1: "10"},
        "edge": {1: "10", 2: "12"},
        "up": {1: "10", 2: "12.01"},
        "new": {2: "1", 4: "9"},
    }
    costs["credit"] = {1: "-10", 2: "-13"}
    lines = [
        (service, month_num, amount)
        for service, by_month in costs.items()
        for month_num, amount in by_month.items()
    ]
    rows = [
        charge(n, name, invoice_date=month(m), amount_text=amount)
        for n, (name, m, amount) in enumerate(lines)
    ]
    changes = analysis.service_cost_changes(spark, invoices(rows))
    assert sorted_tuples(
        changes, "service_id_normalized", "change_type", "month_start"
    ) == [
        ("ceased", "ceased", month(2)),
        ("credit", "decreased", month(2)),
        ("new", "new", month(2)),
        ("up", "increased", month(2)),
    ]


def test_customer_service_variance(spark, invoices):
    rows = [
        charge(1),
        charge(2, run_id=2),
        charge(3, "even", amount_text="12"),
        charge(4, "unpriced"),
        charge(5, "no"),
    ]
    records = [record(1), record(2, "even"), record(3, "unpriced", amount=None)]
    assert sorted_tuples(
        analysis.customer_service_variance(spark, invoices(rows, records))
    ) == [
        ("cs1", month(1), 2, 20, 12, -8, True),
        ("cs2", month(1), 1, 12, 12, 0, False),
        ("cs3", month(1), 1, 10, None, None, None),
    ]


def test_mapping_version_impact(spark, invoices):
    rows = [charge(1, alternate_id="c"), charge(2, "second"), charge(3, "nowhere")]
    records = [record(1), record(2, "second"), record(3, None, alternate_id="c")]
    data_dir = invoices(
        rows, records, [rule(), CIRCUIT_MATCH_RULE | {"mapping_version": "v3"}]
    )
    assert sorted_tuples(analysis.mapping_version_impact(spark, data_dir)) == [
        ("teak", "auto_matched", "provisional", 1, 10, 1),
        ("teak", "auto_matched", "zero_match", 1, 10, 1),
        ("teak", "zero_match", "zero_match", 1, 10, 0),
    ]


def test_exception_clusters(spark, invoices):
    rows = [
        charge(1, "a", alternate_id="c"),
        charge(2, "b"),
        charge(3, "clean"),
        charge(4, "b", run_id=2),
        charge(5),
    ]
    records = [
        record(3, "a"),
        record(2, "b", alternate_id="c"),
        record(9, "b"),
        record(1, "clean"),
    ]
    clusters = analysis.exception_clusters(
        spark, invoices(rows, records, [rule(), CIRCUIT_MATCH_RULE])
    )
    assert sorted_tuples(clusters) == [(1, 1, 2, 3, 1, 10), (4, 2, 1, 2, 1, 10)]
