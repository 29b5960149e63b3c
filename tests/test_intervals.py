"""Tests that interval joins match a brute-force comparison of all pairs."""

import random
from datetime import date, timedelta

import pytest

from tallygate.operators.distributed import intervals
from tallygate.plans.matches import billing_candidates, billing_only
from tallygate.session import using_settings
from tests.support.data import HOT_KEY_SETTINGS, Dataset, sorted_tuples
from tests.support.invoices import charge, record, rule


def day(days_since_epoch):
    return date(1970, 1, 1) + timedelta(days_since_epoch)


@pytest.fixture(scope="module")
def spans(spark):
    rng = random.Random(0)

    def generate_intervals(count):
        for start in rng.choices([-700_000, *range(-150, 150), 2_000_000], k=count):
            yield rng.choice([None, *range(12)]), day(start), day(
                start + rng.choice([0, 0, 1, 2, 7, 31, 64])
            )

    periods = list(generate_intervals(150))
    rows = [
        (n, key, start, end if n % 9 else None)
        for n, (key, start, end) in enumerate(generate_intervals(600))
    ]
    pairs = [
        (period, n)
        for period in periods
        for n, key, start, end in rows
        if key is not None
        and key == period[0]
        and start <= period[2]
        and (end is None or end >= period[1])
    ]
    return (
        spark.createDataFrame(periods, "key int, period_start date, period_end date"),
        spark.createDataFrame(rows, "id int, key int, opens date, closes date"),
        pairs,
    )


def test_semi_and_anti_joins_match_brute_force(spans):
    periods, df, pairs = spans
    matched_ids = {n for _, n in pairs}
    args = (df, "opens", "closes", periods, ["key"])
    assert sorted_tuples(intervals.filter_overlapping(*args).distinct(), "id") == [
        (n,) for n in sorted(matched_ids)
    ]
    assert sorted_tuples(intervals.exclude_overlapping(*args), "id") == [
        (n,) for n in range(600) if n not in matched_ids
    ]


def test_min_max_aggregates_match_brute_force(spans):
    periods, df, pairs = spans
    ids_by_period = {
        period: [n for other, n in pairs if other == period] for period, _ in pairs
    }
    df = df.selectExpr("*", "id AS low", "id AS high")
    agg_exprs = {"low": "min(low)", "high": "max(high)"}
    aggregated = intervals.aggregate_overlapping(
        periods, df, "opens", "closes", ["key"], **agg_exprs
    )
    assert sorted_tuples(aggregated) == sorted(
        (*period, min(ids), max(ids)) for period, ids in ids_by_period.items()
    )


@pytest.mark.parametrize("settings", [{}, HOT_KEY_SETTINGS], ids=["plain", "split"])
def test_inner_join_returns_each_overlapping_pair_once(spark, spans, settings):
    periods, df, pairs = spans
    with using_settings(spark, settings):
        joined = intervals.join_overlapping(
            periods.union(periods), df, "opens", "closes", ["key"]
        )
    expected = [(*period, n) for period, n in pairs] * 2
    assert sorted_tuples(joined, "key", "period_start", "period_end", "id") == sorted(
        expected
    )


def test_reversed_and_null_start_intervals_never_overlap(spark):
    rows = [
        (1, day(0), day(9)),
        (1, day(5), day(4)),
        (1, None, day(5)),
        (1, None, None),
        (None, day(0), day(9)),
    ]
    periods = spark.createDataFrame(rows, "key int, period_start date, period_end date")
    joined = intervals.join_overlapping(
        periods, periods.toDF("key", "opens", "closes"), "opens", "closes", ["key"]
    )
    assert sorted_tuples(joined, "period_start", "period_end", "opens", "closes") == [
        (day(0), day(9)) * 2
    ]


def test_billing_candidates_for_skewed_service_with_many_periods(spark, tmp_path):
    lines = [
        charge(n, period_start=day(3 * n), period_end=day(3 * n + 3))
        for n in range(10_000)
    ]
    records = [
        record(n, period_start=day(3 * n), period_end=day(3 * n + 1))
        for n in range(10_001)
    ]
    data = Dataset.write(
        tmp_path, invoice_rows=lines, billing_records=records, match_rules=[rule()]
    )
    candidates = sorted_tuples(
        billing_candidates(spark, data.dir), "row_id", "candidate_id"
    )
    assert candidates == [(n, n + offset) for n in range(10_000) for offset in (0, 1)]


def test_billing_only_for_skewed_account_with_many_runs_and_periods(spark, tmp_path):
    lines = [
        charge(n, run_id=n, period_start=day(3 * n), period_end=day(3 * n + 3))
        for n in range(10_000)
    ]
    records = [
        record(n, f"other-{n}", period_start=day(3 * n), period_end=day(3 * n + 1))
        for n in range(10_001)
    ]
    records.append(record(-1, "open-ended", period_start=day(29_998), period_end=None))
    data = Dataset.write(
        tmp_path, invoice_rows=lines, billing_records=records, match_rules=[rule()]
    )
    expected = [
        (9999, -1),
        *((n, n + offset) for n in range(10_000) for offset in (0, 1)),
    ]
    assert sorted_tuples(
        billing_only(spark, data.dir), "run_id", "candidate_id"
    ) == sorted(expected)


def test_billing_only_for_skewed_service_with_many_periods(spark, tmp_path):
    lines = [
        charge(n, period_start=day(4 * n), period_end=day(4 * n + 1))
        for n in range(10_000)
    ]
    records = [
        record(n, period_start=day(3 * n), period_end=day(3 * n)) for n in range(10_000)
    ]
    data = Dataset.write(
        tmp_path, invoice_rows=lines, billing_records=records, match_rules=[rule()]
    )
    assert sorted_tuples(billing_only(spark, data.dir), "candidate_id") == [
        (n,) for n in range(10_000) if 3 * n % 4 > 1
    ]
