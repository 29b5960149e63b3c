"""Tests that the permutation is a bijection and that shards contain every token once, in permuted sequence order."""

import numpy as np
import pytest
import tokenizers

from tallygate.llm import queries, vocabularies
from tallygate.llm import training_shards as shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import collect_rows

END = 50255
SMALL_SHARD_OPTIONS = {"sequence_length": 50, "sequences_per_shard": 300, "end_id": END}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = shards.Permutation(size, "key")
    values = np.arange(size)
    assert sorted(permutation.forward(values)) == list(values)
    assert (permutation.backward(permutation.forward(values)) == values).all()


def test_different_keys_produce_uncorrelated_permutations():
    values = np.arange(20_000)
    orderings = [
        values,
        *(shards.Permutation(len(values), key).forward(values) for key in ("a", "b")),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.03
    large_permutation = shards.Permutation(10**13, "a")
    assert (
        large_permutation.backward(large_permutation.forward(values)) == values
    ).all()


def test_shards_round_trip_and_resume_from_slot(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    shard_dir = tmp_path / "token shards"
    layout = shards.write_shards(
        documents(spark, rows), str(shard_dir), **SMALL_SHARD_OPTIONS
    )

    files = sorted(shard_dir.glob("shard-*"))
    assert len(files) == layout.shards > 2 and {
        file.stat().st_size for file in files[:-1]
    } == {300 * layout.stride}
    records = np.concatenate(
        [np.fromfile(file, layout.id_type) for file in files]
    ).reshape(-1, 50)
    stream = records[
        shards.Permutation(layout.sequences, layout.key).forward(
            np.arange(len(records))
        )
    ].ravel()
    assert (stream[layout.tokens :] == END).all()
    actual = np.split(
        stream[: layout.tokens], np.flatnonzero(stream[: layout.tokens] == END)[:-1] + 1
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for _, text in rows
    ]
    assert sorted(ids.tolist() for ids in actual) == sorted(expected)

    resumed = collect_rows(shards.read_shards(spark, str(shard_dir), first_slot=417))
    assert [row["slot"] for row in resumed] == list(range(417, layout.sequences))
    assert b"".join(row["ids"] for row in resumed) == records[417:].tobytes()
    assert all(
        row["ids"] == stream[row["sequence_id"] * 50 :][:50].tobytes()
        for row in resumed
    )
    assert (
        shards.read_shards(spark, str(shard_dir)).selectExpr("sum(n_tokens)").first()[0]
        == layout.tokens
    )


def test_shard_bytes_depend_on_key_but_not_row_order_or_partitioning(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(4, "one")] * 3,
        (4, "other text"),
        (None, "no id"),
        (50, prose(1, 300)),
    ]

    def write_and_read_first_shard(name, rows, num_partitions, key):
        shards.write_shards(
            documents(spark, rows, num_partitions),
            str(tmp_path / name),
            key,
            **SMALL_SHARD_OPTIONS,
        )
        return (tmp_path / name / shards.shard_name(0)).read_bytes()

    baseline = write_and_read_first_shard("whole", rows, 1, "it's a key")
    assert write_and_read_first_shard("dealt", rows[::-1], 4, "it's a key") == baseline
    rekeyed = write_and_read_first_shard("rekeyed", rows, 1, "another")
    assert rekeyed != baseline and sorted(np.frombuffer(rekeyed, "<u2")) == sorted(
        np.frombuffer(baseline, "<u2")
    )


def test_sorted_and_range_partitioned_inputs_produce_identical_bytes(spark, tmp_path):
    docs = spark.range(20_000, numPartitions=3).selectExpr(
        "id * 7919 % 20011 AS doc_id", "'text ' || id AS text"
    )
    for index, df in enumerate(
        [docs, docs.orderBy("doc_id"), docs.repartitionByRange(4, "doc_id")]
    ):
        shards.write_shards(df, str(tmp_path / str(index)))
    assert (
        len(
            {
                (tmp_path / str(index) / shards.shard_name(0)).read_bytes()
                for index in range(3)
            }
        )
        == 1
    )


def test_nondeterministic_input_is_written_from_a_single_evaluation(spark, tmp_path):
    timestamp_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "string(current_timestamp()) AS text"
    )
    layout = shards.write_shards(timestamp_df, str(tmp_path), end_id=END)
    first, *others = np.split(
        np.fromfile(tmp_path / shards.shard_name(0), "<u2")[: layout.tokens], 3
    )
    assert first[-1] == END and all((first == other).all() for other in others)


def test_shuffled_shards_query_covers_all_sample_tokens(spark, sample, texts):
    tokenizer = tokenizers.Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
    )
    token_count = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in texts.values()
    )
    rows = collect_rows(queries.shuffled_shards(spark, sample.dir))
    assert sum(row["n_tokens"] for row in rows) == token_count
    assert sorted(row["sequence_id"] for row in rows) == sorted(
        row["slot"] for row in rows
    )


def test_overwrites_partial_output_but_not_completed_output(spark, tmp_path):
    docs = documents(spark, [(1, "some text")], partitions=1)
    (tmp_path / shards.shard_name(0)).write_bytes(b"left by a stopped run")
    layout = shards.write_shards(docs, str(tmp_path), **SMALL_SHARD_OPTIONS)
    assert (tmp_path / shards.shard_name(0)).stat().st_size == layout.stride
    with pytest.raises(FileExistsError):
        shards.write_shards(docs, str(tmp_path), **SMALL_SHARD_OPTIONS)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        shards.write_shards(documents(spark, [], partitions=1), str(tmp_path)).shards
        == 0
    )
    assert shards.read_shards(spark, str(tmp_path)).isEmpty()
