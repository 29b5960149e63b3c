"""Test that sequence packing places each token exactly once and minimizes padding."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tallygate.llm import packing, queries, vocabularies
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, index_by, collect_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check_contiguous_lengths(chunks, group_col, offset_col):
    """Assert that each group's chunks are contiguous from offset 0 and return the total length per group."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == lengths[chunk[group_col]] and chunk["length"] > 0
        lengths[chunk[group_col]] += chunk["length"]
    return lengths


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(counts, capacity):
    sums = map(
        sum,
        itertools.product(
            *(range(0, length * count + 1, length) for length, count in counts.items())
        ),
    )
    chosen = packing.solve_subset_sum(counts, capacity)
    assert chosen <= Counter(counts) and sum(chosen.elements()) == max(
        total for total in sums if total <= capacity
    )


@pytest.mark.parametrize(
    "histogram", [{600: 10**10, 100: 1}, {n: 10**7 + n**3 for n in range(1, 1025)}]
)
def test_plan_for_billions_of_chunks_is_compact_with_high_utilization(histogram):
    plan = list(packing.plan_sequences(histogram, 1024, 10))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(placement.take * placement.count for placement in plan) == total_tokens
        and len(plan) < 50_000
    )
    assert (
        total_tokens
        / (1024 * max(placement.sequence_id + placement.count for placement in plan))
        > 0.99
    )


def test_packs_all_sample_tokens_with_high_utilization(spark, sample, texts, ids_of):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()
    }
    chunks = collect_rows(queries.packed_pieces(spark, sample.dir))
    assert check_contiguous_lengths(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for chunk in chunks:
        ids = ids_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["doc_tokens"] == len(ids)
    seq_lengths = check_contiguous_lengths(chunks, "sequence_id", "offset")
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 1024
    )
    assert sum(seq_lengths.values()) > 0.995 * 1024 * len(seq_lengths)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (4, "one"),
        (None, "no id"),
        *[(99, "")] * 700,
    ]
    chunks_df = packing.pack_documents(documents(spark, rows), capacity=48, max_slack=1)
    assert_same_rows(
        chunks_df,
        packing.pack_documents(
            documents(spark, rows[::-1], partitions=1), capacity=48, max_slack=1
        ),
    )
    sequences = index_by("sequence_id", packing.assemble_sequences(chunks_df, 48))
    actual = Counter()
    expected = Counter()
    for chunk in collect_rows(chunks_df):
        ids = sequences[chunk["sequence_id"]]["ids"][chunk["offset"] :][
            : chunk["length"]
        ]
        actual[chunk["doc_id"], chunk["start"], *ids] += 1
    for doc_id, text in rows:
        expected.update(
            (doc_id, 48 * n, *window)
            for n, window in enumerate(itertools.batched(ids_of(text), 48))
        )
    assert actual == expected


def test_pads_to_power_of_two_up_to_capacity_and_handles_empty_input(spark):
    chunks = [
        (0, 0, 4, bytes([7, 0] * 4)),
        (1, 0, 2, bytes([7, 0] * 2)),
        (1, 2, 1, bytes([9, 0])),
    ]
    chunks_df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, length long, ids binary"
    )
    assert index_by("sequence_id", packing.assemble_sequences(chunks_df, 6), "ids") == {
        0: [7, 7, 7, 7],
        1: [7, 7, 9, 0, 0, 0],
    }
    assert packing.assemble_sequences(
        packing.pack_documents(documents(spark, []))
    ).isEmpty()
