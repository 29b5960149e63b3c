"""Tests for output tables: upserts, bucketing, idempotent batch replays and atomic writes."""

import pytest

from tallygate.sinks.tables import OutputFolder, OutputTable


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(key, value)")


def stored(table):
    """Reopen the table from its path alone and return its rows as sorted tuples."""
    return sorted(
        map(tuple, OutputTable(table.spark, table.folder.uri).read().collect())
    )


@pytest.mark.parametrize("bucket", [None, "key DIV 2"])
@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, out_dir, bucket, partition_by
):
    table = OutputTable(
        spark, out_dir, ["key"], bucket=bucket, partition_by=partition_by
    )
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(
        pairs(spark, (1, "e"), (4, "f")), clearing=pairs(spark, (1, ""), (3, ""))
    )
    table.upsert(pairs(spark, (4, "g")))
    assert stored(table) == [(1, "e"), (2, "c"), (4, "g")]
    assert [
        row.key
        for row in table.not_yet_stored(pairs(spark, (2, ""), (3, ""))).collect()
    ] == [3]
    table.replace(pairs(spark, (9, "z")))
    assert stored(table) == [(9, "z")]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), ["key"], bucket="key DIV 10")
    table.upsert(pairs(spark, (1, "a"), (2, "b"), (10, "c"), (20, "d")))
    table.upsert(pairs(spark, (1, "e")), clearing=pairs(spark, (20, "")))
    assert [folder.name for folder in tmp_path.glob("snapshot=*1-*/bucket=*")] == [
        "bucket=0"
    ]
    assert stored(table) == [(1, "e"), (2, "b"), (10, "c")]
    assert len(table.near(pairs(spark, (11, ""), (99, ""))).inputFiles()) == 1


def test_batch_replay_is_idempotent(spark, out_dir):
    def sum_by_key(df):
        return df.groupBy("key").sum("value").toDF(*df.columns)

    log = OutputFolder(spark, out_dir).log("log")
    table = OutputFolder(spark, out_dir).table("sums", "key")
    for batch_id in (0, 0, 1, 2, 2, 1):
        log.append(pairs(spark, (batch_id, "x")), batch_id)
        table.accumulate(pairs(spark, (7, 1)), sum_by_key, batch=batch_id)
    assert sorted(map(tuple, log.read().collect())) == [(0, "x"), (1, "x"), (2, "x")]
    assert stored(table) == [(7, 3)]


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = OutputTable(spark, out_dir, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="lost on purpose"):
        table.upsert(
            spark.range(4).selectExpr(
                "int(id) AS key",
                "if(id = 3, raise_error('lost on purpose'), 'b') AS value",
            )
        )
    assert stored(table) == [(1, "a")]
    table.upsert(pairs(spark, (2, "c")))
    assert stored(table) == [(1, "a"), (2, "c")]
