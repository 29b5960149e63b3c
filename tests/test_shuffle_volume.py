"""Test that long strings are shuffled only where they are needed. All rows are synthetic."""

import re

import pytest

from tallygate.operators.distributed import joins
from tallygate.operators.distributed.sizing import GROUP_ROWS_SETTING, in_slices
from tallygate.operators.invoices import matching, persistence, trends
from tallygate.operators.invoices.normalize import to_lines_with_duplicates
from tallygate.operators.tickets.wording import (
    train_phrase_classifier,
    classify_phrases,
)
from tallygate.session import using_settings
from tests.support.data import index_by, make_df, collect_rows, sorted_tuples
from tests.support.invoices import charge, record, rule, run_event


def run_matching(spark, charges, records):
    lines = to_lines_with_duplicates(make_df(spark, "invoice_rows", *charges))
    return matching.match_lines(
        lines,
        make_df(spark, "billing_records", *records),
        make_df(spark, "match_rules", rule()),
    )


def make_match_cardinality_cases(spark):
    """Return matches where line 1 (duplicated in the input) has one record, line 2 has two and line 3 has none."""
    charges = [
        charge(1, "sole"),
        charge(1, "sole"),
        charge(2, "tied"),
        charge(3, "unknown"),
    ]
    return run_matching(
        spark, charges, [record(1, "sole"), record(3, "tied"), record(2, "tied")]
    )


def capture_join_inputs(monkeypatch, module, keys):
    """Patch `module.skew_join` and return a list that collects the (left, right) inputs of each join on `keys`."""
    join_inputs = []

    def spy_join(left, right, on, *how):
        if list(on) == list(keys):
            join_inputs.append((left, right))
        return joins.skew_join(left, right, on, *how)

    monkeypatch.setattr(module, "skew_join", spy_join)
    return join_inputs


def get_plan_shuffles(df, capsys):
    """Return the input columns and partitioning keys of each shuffle in the physical plan of `df`."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\n(.*\n.*)", capsys.readouterr().out)


def test_stored_hits_exclude_accounts_and_identifiers(spark):
    matches = run_matching(
        spark,
        [charge(1, "long-service", metadata_account="long-account")],
        [record(7, "long-service")],
    )
    assert "long-" not in str(collect_rows(matches.hits))
    assert sorted_tuples(
        matching.classify(matches), "row_id", "status", "candidate_id"
    ) == [(1, "auto_matched", 7)]


def test_slices_are_bounded_and_split_only_large_groups(spark):
    df = spark.range(3000).selectExpr(
        "int(id < 2950) AS run", "if(id < 2000, 0, id DIV 2) AS service", "id"
    )
    with using_settings(spark, {GROUP_ROWS_SETTING: "100"}):
        sizes = sorted_tuples(
            in_slices(df, "run", "part", ["service"], ["id"])
            .groupBy("run", "part")
            .count()
        )
    assert [size for run, _, size in sizes if not run] == [50]
    assert (
        sum(size for *_, size in sizes) == 3000
        and max(size for *_, size in sizes) <= 200
    )


def test_shared_record_conflicts_are_detected_across_run_slices(spark):
    charges = [
        *(charge(n, "busy") for n in range(20)),
        charge(20, "alone"),
        charge(21, "unknown"),
    ] * 2
    with using_settings(spark, {GROUP_ROWS_SETTING: "1"}):
        classified = matching.classify(
            run_matching(spark, charges, [record(1, "busy"), record(2, "alone")] * 2)
        )
        statuses = index_by("row_id", classified, "status")
    assert statuses == dict.fromkeys(range(20), "conflicting") | {
        20: "auto_matched",
        21: "zero_match",
    }


def test_classifier_does_not_group_features_by_phrase_text(spark, capsys):
    examples = [
        (n, [label], f"{label} the account")
        for n, label in enumerate(["block", "open"] * 4)
    ]
    examples = spark.createDataFrame(
        examples, "bag int, labels array<string>, phrase string"
    )
    predictions = classify_phrases(examples, train_phrase_classifier(examples))
    predictions.explain()
    assert not re.search(r"Aggregate\(keys?=\[phrase", capsys.readouterr().out)
    assert index_by("phrase", predictions, "label") == {
        "block the account": "block",
        "open the account": "open",
    }


def test_keys_missing_from_billing_are_filtered_before_join(spark, monkeypatch):
    probe_keys = []

    def spy_join(left, right, on, *how):
        if "identifier" in on:
            probe_keys.extend(sorted_tuples(left, "identifier"))
        return joins.skew_join(left, right, on, *how)

    monkeypatch.setattr(matching, "skew_join", spy_join)
    matches = run_matching(
        spark, [charge(n, f"service-{n}") for n in range(50)], [record(7)]
    )
    assert probe_keys == [("service-1",)]
    statuses = index_by("row_id", matching.classify(matches), "status")
    assert statuses == dict.fromkeys(range(50), "zero_match") | {1: "auto_matched"}


@pytest.mark.parametrize("words", [1, 50, joins.FILTER_WORDS])
def test_bloom_filter_keeps_matching_rows_exactly_once_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    known_keys = spark.range(0, 5000, 10)
    filtered = joins.apply_bloom_filter(
        spark.range(5000), known_keys.union(known_keys), ["id"]
    )
    assert sorted_tuples(filtered.filter("id % 10 = 0")) == sorted_tuples(known_keys)


def test_only_lookups_that_disallow_sharing_are_checked_for_conflicts(
    spark, monkeypatch
):
    rules = [
        rule() | {"allow_shared_candidate": True},
        rule() | {"rule_id": "alt", "identifier_type": "alternate_id"},
    ]
    charges = [
        charge(1, "a"),
        charge(2, "x", alternate_id="circuit"),
        charge(3, "b"),
        charge(4, "b"),
    ]
    billing = make_df(
        spark, "billing_records", record(1, "a", alternate_id="circuit"), record(2, "b")
    )
    lines = to_lines_with_duplicates(make_df(spark, "invoice_rows", *charges))
    join_inputs = capture_join_inputs(monkeypatch, matching, ["run_id", "candidate_id"])
    classified = matching.classify(
        matching.match_lines(lines, billing, make_df(spark, "match_rules", *rules))
    )
    assert index_by("row_id", classified, "status") == dict.fromkeys(
        [1, 3, 4], "auto_matched"
    ) | {2: "conflicting"}
    assert [sorted_tuples(side, "candidate_id") for side in join_inputs[0]] == [
        [(1,)],
        [(1,)],
    ]


def test_text_columns_are_joined_only_for_unbilled_records(spark, monkeypatch):
    records = [
        record(1, "billed"),
        record(2, "missed"),
        record(2, "missed"),
        record(2, "missed", account="other"),
    ]
    join_inputs = capture_join_inputs(monkeypatch, matching, "record")
    unbilled = matching.find_unbilled_records(
        run_matching(spark, [charge(1, "billed")], records)
    )
    assert sorted_tuples(unbilled, "candidate_id", "service_id") == [(2, "missed")]
    assert [sorted_tuples(texts, "service_id") for _, texts in join_inputs] == [
        [("missed",)]
    ]


def test_unused_verdict_columns_are_pruned_before_shuffle(spark, capsys):
    statuses = matching.classify(make_match_cardinality_cases(spark)).select(
        "row_id", "status"
    )
    (repartition_shuffle,) = (
        shuffle
        for shuffle in get_plan_shuffles(statuses, capsys)
        if "REPARTITION" in shuffle
    )
    assert "status#" in repartition_shuffle and not re.search(
        "answer|rule_id|customer_service_id|billing_amount", repartition_shuffle
    )
    assert sorted_tuples(statuses) == [
        (1, "auto_matched"),
        (2, "multi_match"),
        (3, "zero_match"),
    ]


def test_lookup_line_counts_need_no_extra_shuffle(spark, capsys):
    lookups = matching.classify_lookups(make_match_cardinality_cases(spark))
    assert not [
        shuffle
        for shuffle in get_plan_shuffles(lookups, capsys)
        if re.search("sum#|lookup_lines", shuffle)
    ]
    assert sorted_tuples(lookups, "first_row_id", "status", "lookup_lines") == [
        (1, "auto_matched", 1),
        (2, "multi_match", 1),
    ]


def test_resolutions_join_only_chosen_records(spark, monkeypatch):
    results = matching.classify(make_match_cardinality_cases(spark))
    events = make_df(
        spark,
        "run_events",
        run_event(1, "review", row_id=2, decision="accept", candidate_id=3),
    )
    runs = results.selectExpr("run_id", "true AS persist_resolutions").distinct()
    billing = make_df(spark, "billing_records", *(record(n) for n in range(50)))
    join_inputs = capture_join_inputs(
        monkeypatch, persistence, ["chosen_candidate_id", "provider"]
    )
    resolutions = persistence.evaluate_resolutions(results, events, runs, billing)
    assert sorted_tuples(resolutions, "row_id", "outcome", "candidate_id") == [
        (2, "applied", 3)
    ]
    assert [
        sorted_tuples(records, "chosen_candidate_id") for _, records in join_inputs
    ] == [[(3,)]]


def test_only_ties_are_joined_with_their_counts(spark, monkeypatch):
    join_inputs = capture_join_inputs(monkeypatch, matching, "lookup_key")
    cardinalities = sorted_tuples(
        matching.compute_cardinality(make_match_cardinality_cases(spark)),
        "row_id",
        "candidate_id",
        "shape",
    )
    assert cardinalities == [
        (1, 1, "one_to_one"),
        (2, 2, "one_to_many"),
        (2, 3, "one_to_many"),
    ]
    assert [sorted_tuples(links, "candidate_id") for links, _ in join_inputs] == [
        [(2,), (3,)]
    ]


def test_associations_shuffle_lines_once(spark, capsys):
    associations = matching.get_associations(make_match_cardinality_cases(spark))
    assert (
        len(
            [
                shuffle
                for shuffle in get_plan_shuffles(associations, capsys)
                if re.search(r"\brow_id#", shuffle)
            ]
        )
        == 1
    )
    assert index_by("row_id", associations, "candidate_ids") == {
        1: [1],
        2: [2, 3],
        3: [],
    }


def test_margins_avoid_shuffle_join_on_lookup_key(spark, capsys):
    margins = trends.compute_service_margins(make_match_cardinality_cases(spark))
    margins.explain()
    assert not re.search(r"Join \[lookup_key", capsys.readouterr().out)
    assert sorted_tuples(margins, "line_count") == [(1,)]


def test_runs_that_need_no_slicing_are_shuffled_once(spark, capsys):
    df = in_slices(
        spark.range(100).selectExpr("id % 5 AS run", "id % 7 AS service"),
        "run",
        "part",
        ["service"],
    )
    grouped = df.repartition("run", "part").groupBy("part", "run", "service").count()
    assert len(get_plan_shuffles(grouped, capsys)) == 1
