"""Test suffix sorting and repeated span removal against brute-force implementations."""

import hashlib
import os
import random

import numpy as np
import pytest

from tallygate.llm import queries, repeated_spans, suffix_sort
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, collect_rows


def brute_force(rows, width):
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed_mask[start : start + width] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": start, "end": end} for start, end in spans],
            "remaining": np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        }


@pytest.mark.parametrize(
    "bases", [None, [0, 1, suffix_sort.HASH_BASE]], ids=["usual", "colliding"]
)
def test_suffixes_are_sorted_within_groups(bases):
    suffixes = (np.random.default_rng(1).random((700, 13)) < 0.15).astype(np.uint8)
    group_offsets = np.array([0, 1, 3, 6, 40, 41, 700])
    order, lcp = suffix_sort.sort_suffixes(suffixes, group_offsets, bases)
    for start, end in zip(group_offsets, group_offsets[1:]):
        rows = [suffixes[index].tobytes() for index in order[start:end]]
        assert rows == sorted(rows) and sorted(order[start:end]) == list(
            range(start, end)
        )
        assert lcp[start:end].tolist() == [
            -1,
            *(len(os.path.commonprefix(pair)) for pair in zip(rows, rows[1:])),
        ]
    with pytest.raises(ArithmeticError):
        suffix_sort.sort_suffixes(suffixes, group_offsets, [1])


@pytest.mark.parametrize(("width", "group_size"), [(100, 2000), (100, 12), (9, 40)])
def test_span_removal_matches_brute_force(spark, width, group_size):
    rng, passage = random.Random(width), prose(0, 60)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [f"<{passage[:size]}>" for size in (99, 100, 101)]
        + ["é" * 70 + "x", "y" + "é" * 49 + "è"]
    )
    for seed in range(1, 90):
        texts.append(
            prose(seed, rng.randint(0, 30))
            + passage[rng.choice([0, 0, seed]) :]
            + prose(100 + seed, 9)
        )
    texts += ["".join(rng.choices(["ab" * 20, "a" * 33, "b"], k=20)) for _ in range(20)]
    rows = list(enumerate(texts, -5))
    result = repeated_spans.remove_repeated_spans(
        documents(spark, rows), width, group_size
    )
    assert_same_rows(result, list(brute_force(rows, width)))


def test_deduplicated_spans_query_matches_brute_force(spark, sample, texts):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["remaining"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["remaining"]).hexdigest(),
        }
        for row in brute_force(sorted(texts.items()), 100)
    ]
    assert_same_rows(queries.deduplicated_spans(spark, sample.dir), expected)


def test_handles_duplicate_rows_null_ids_long_texts_and_empty_input(spark):
    long_text = prose(1, 60_000)
    short_text = prose(2, 40)
    rows = [
        (1, long_text),
        (1, short_text),
        (2, f"start {long_text[70_000:300_000]} end"),
        (None, short_text),
    ]
    expected = list(brute_force(rows, 100))
    assert_same_rows(
        repeated_spans.remove_repeated_spans(documents(spark, rows * 2)), expected * 2
    )
    assert (
        collect_rows(repeated_spans.remove_repeated_spans(documents(spark, []))) == []
    )


def thue_morse(letters):
    return "".join(letters[index.bit_count() % 2] for index in range(1024))


def test_sorts_thue_morse_strings_despite_hash_collisions():
    rows = [
        (thue_morse(letters) + end).encode()
        for letters, end in [("ba", "x"), ("ab", "y"), ("ba", "x")]
    ]
    suffixes = np.array([list(row) for row in rows], np.uint8)
    group_offsets = np.array([0, 3])
    with pytest.raises(ArithmeticError):
        suffix_sort.sort_suffixes(suffixes, group_offsets, [suffix_sort.HASH_BASE])
    order, lcp = suffix_sort.sort_suffixes(suffixes, group_offsets)
    assert [rows[index] for index in order] == sorted(rows) and lcp.tolist() == [
        -1,
        0,
        1025,
    ]


def test_long_windows_match_brute_force_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("tallygate.llm.corpus.BROADCAST_IDS", 0)
    passages = [thue_morse("ab") * 2, thue_morse("ba") * 2, prose(0, 300)] * 2
    rows = [
        (n, prose(n + 1, 10) + passage + prose(n + 10, 10))
        for n, passage in enumerate(passages)
    ]
    assert_same_rows(
        repeated_spans.remove_repeated_spans(documents(spark, rows), 1025),
        list(brute_force(rows, 1025)),
    )
