"""Tests for the correctness and skew handling of the distributed operators."""

import random
import re

import pytest

from tallygate.operators.distributed.graphs import connected_components, shortest_paths
from tallygate.operators.distributed.joins import (
    build_id_list,
    filter_by_ids,
    shuffled_unless_small,
    skew_join,
)
from tallygate.operators.distributed.ordering import (
    Earlier,
    top_n_per_key,
    with_running_aggregates,
)
from tallygate.operators.distributed.sizing import GROUP_ROWS_SETTING
from tallygate.operators.invoices import matching
from tallygate.operators.invoices.normalize import to_lines_with_duplicates
from tallygate.session import using_settings
from tests.support.data import (
    assert_same_rows,
    index_by,
    make_df,
    collect_rows,
    sorted_tuples,
)
from tests.support.invoices import charge, record, rule

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_skew_join_to_own_aggregate_splits_partitions_before_group_by(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 3 > 0, 0, id) AS key", "id")
    key_counts = df.groupBy("key").count()
    with using_settings(spark, SMALL_PARTITION_SETTINGS):
        plain_join_df, skew_join_df = (
            joined.groupBy("key").sum("id", "count")
            for joined in (df.join(key_counts, "key"), skew_join(df, key_counts, "key"))
        )
        assert "skew=true" not in executed_plan(plain_join_df, capsys)
        assert "skew=true" in executed_plan(skew_join_df, capsys)
        assert_same_rows(skew_join_df, plain_join_df)


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(100, True), (99, False)])
def test_broadcast_respects_row_count_threshold(
    spark, capsys, max_broadcast, is_broadcast
):
    large_df = spark.range(3_000_000)
    small_df = spark.range(100)
    with using_settings(spark, SMALL_PARTITION_SETTINGS):
        filtered = filter_by_ids(large_df, build_id_list(small_df, "id", max_broadcast))
        assert ("BroadcastHashJoin" in executed_plan(filtered, capsys)) == is_broadcast
    joined = skew_join(
        large_df, shuffled_unless_small(small_df, max_broadcast).distinct(), "id"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined, capsys)) == is_broadcast
    assert_same_rows(filtered, small_df)
    assert_same_rows(joined, small_df)


def test_matching_probes_skewed_service_once_and_stays_in_jvm(
    spark, capsys, monkeypatch
):
    def replicate_row(table_name, row, id_column, count):
        return make_df(spark, table_name, row).selectExpr(
            f"* EXCEPT ({id_column})", f"explode(sequence(1L, {count})) AS {id_column}"
        )

    invoice_rows = replicate_row("invoice_rows", charge(0), "row_id", 30_000)
    billing = replicate_row("billing_records", record(0), "candidate_id", 10_000)
    checkpoint = type(invoice_rows).checkpoint
    monkeypatch.setattr(
        type(invoice_rows), "checkpoint", lambda df: df.explain() or checkpoint(df)
    )

    matches = matching.match_lines(
        to_lines_with_duplicates(invoice_rows),
        billing,
        make_df(spark, "match_rules", rule()),
    )
    statuses = matching.classify(matches).groupBy("status").count()

    assert matches.pairs.count() == 10_000 and index_by(
        "status", statuses, "count"
    ) == {"multi_match": 30_000}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|collect_", executed_plan(statuses, capsys)
    )


def make_skewed_service_data(spark, size, day_expr):
    """Match `size` runs against `size` billing records that all share one service.

    Each row covers a single day. `day_expr` is a SQL expression that derives the day offset from the row number `n`.
    """

    def replicate_row(table_name, row, *id_cols):
        df = make_df(spark, table_name, row).selectExpr(
            "*", f"explode(sequence(1L, {size})) AS n"
        )
        period = [
            f"date_add(DATE '2000-01-01', int({day_expr})) AS period_{bound}"
            for bound in ("start", "end")
        ]
        return df.drop(*id_cols, "period_start", "period_end").selectExpr(
            "*", *(f"n AS {c}" for c in id_cols), *period
        )

    lines = to_lines_with_duplicates(
        replicate_row("invoice_rows", charge(0), "row_id", "run_id")
    )
    billing = replicate_row("billing_records", record(0), "candidate_id")
    return matching.match_lines(lines, billing, make_df(spark, "match_rules", rule()))


@pytest.mark.parametrize(
    ("day", "status"), [("0", "multi_match"), ("n", "auto_matched")]
)
def test_classifies_skewed_service_without_materializing_pairs(spark, day, status):
    matches = make_skewed_service_data(spark, 10_000, day)
    assert index_by(
        "status", matching.classify(matches).groupBy("status").count(), "count"
    ) == {status: 10_000}
    assert matches.hits.count() == 10_000 and "pairs" not in vars(matches)


def test_skewed_service_pairs_are_spread_across_partitions(spark):
    pairs = make_skewed_service_data(spark, 1500, "0").pairs
    row_counts = [
        row[1]
        for row in pairs.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(row_counts) == 1500**2
        and len(row_counts) >= 4
        and max(row_counts) < sum(row_counts) / 2
    )


def test_top_n_per_key_limits_rows_before_shuffle(spark, capsys):
    top_rows = top_n_per_key(
        spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert (
        "dense_rank(id#" in (plan := executed_plan(top_rows, capsys))
        and "2, Partial" in plan
    )
    assert sorted(index_by("id", top_rows)) == [0, 1, 2, 3]


@pytest.mark.parametrize(("group_rows", "is_sliced"), [("10", True), ("100000", False)])
def test_running_aggregates_handle_skewed_null_key_with_tied_timestamps(
    spark, capsys, group_rows, is_sliced
):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS key",
        "if(id % 3 = 0, 0, id % 7) AS ts",
        "id",
        "nullif(hash(id) % 3, 0) AS value",
    )
    expected, values_by_key = [], {}
    for row in sorted(collect_rows(df), key=lambda row: (row["ts"], row["id"])):
        preceding = values_by_key.setdefault(row["key"], [])
        expected.append(
            row
            | {f.__name__: f(preceding) if preceding else None for f in (sum, max, min)}
        )
        preceding += [row["value"]] if row["value"] else []
    with using_settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        result = with_running_aggregates(
            df,
            ["key"],
            ["ts", "id"],
            **{name: Earlier(name, "value") for name in ("sum", "max", "min")},
        )
    assert ("_slice" in executed_plan(result, capsys)) == is_sliced
    assert_same_rows(result, expected)


@pytest.mark.parametrize("group_rows", ["20", "100000"])
def test_connected_components_of_long_chains_stars_and_pairs(spark, group_rows):
    nodes = random.Random(3).sample(range(-(2**62), 2**62 - 1), 1600)
    chain, star, *pairs = (
        nodes[:1000],
        nodes[1000:1500],
        *zip(nodes[1500::2], nodes[1501::2]),
    )
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, star[0], leaf) for leaf in star
    ]
    edges += [(scope, a, b) for scope, (a, b) in enumerate(pairs)] * 2
    with using_settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        labels = index_by(
            "node",
            connected_components(
                spark.createDataFrame(edges, "scope long, a long, b long")
            ),
            "component",
        )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert components == set(map(frozenset, [chain, star, *pairs]))


@pytest.mark.parametrize("group_rows", ["2", "100000"])
def test_shortest_paths_start_only_from_given_sources(spark, group_rows):
    cycle = [(n, (n + 1) % 8) for n in range(8)] + [(1, 5), (7, 7)]
    unreached_chain = [(n, n + 1) for n in range(100, 5000)]
    edges = spark.createDataFrame(
        cycle + unreached_chain, "source int, target int"
    ).selectExpr("0 AS scope", "*")
    with using_settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        paths = sorted_tuples(
            shortest_paths(
                edges, spark.sql("VALUES (0, 0), (0, 4999) AS starts(scope, source)")
            )
        )
    hops = {1: 1, 2: 2, 3: 3, 4: 4, 5: 2, 6: 3, 7: 4}
    assert paths == [*((0, *path) for path in hops.items()), (4999, 5000, 1)]


def test_shortest_paths_on_long_cycle_with_shortcut(spark):
    edges = [(n, (n + 1) % 40) for n in range(40)] + [(3, 20), (7, 7)]
    expected = []
    for source in range(40):
        hops, queue = {source: 0}, [source]
        for node in queue:
            unvisited = [b for a, b in edges if a == node and b not in hops]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        expected += [
            {"source": source, "target": target, "hops": count}
            for target, count in hops.items()
            if count
        ]
    graph = spark.createDataFrame(edges, "source int, target int").selectExpr(
        "0 AS scope", "*"
    )
    assert_same_rows(shortest_paths(graph, graph.drop("target")), expected)


def test_range_partitioning_does_not_sample_tiebreaker_content(
    spark, capsys, monkeypatch
):
    content_expr = "binary(repeat('x', 500) || format_string('%04d', id)) AS content"
    input_df = spark.range(1000).selectExpr(
        "id", "id DIV 1000 AS key", "id DIV 10 AS place", content_expr
    )
    checkpoint = type(input_df).checkpoint
    monkeypatch.setattr(
        type(input_df), "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    with using_settings(spark, {GROUP_ROWS_SETTING: "10"}):
        result = with_running_aggregates(
            input_df, ["key"], ["place", "content"], earlier=Earlier("sum", "1")
        )
    (range_partitioning,) = re.findall("rangepartitioning.*", capsys.readouterr().out)
    assert not re.search(r"content#\d+ ASC", range_partitioning)
    assert index_by("id", result, "earlier") == {n: n or None for n in range(1000)}
