"""Test alignment groups, links and counts against a naive implementation built on the reference tokenizers."""

import hashlib
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tallygate.llm import queries, token_alignment, vocabularies
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, index_by, collect_rows


@pytest.fixture(scope="module")
def groups_of():
    bpe = tokenizers.Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
    )
    bpe.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(
        vocabularies.resolve_tokenizer_path(vocabularies.SENTENCEPIECE_FILE)
    )

    def get_piece_bytes(token_id):
        piece = sp.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        if not text:
            return []
        a = bpe.encode(" " + text, add_special_tokens=False)
        b = sp.encode(text)
        if b"".join(map(get_piece_bytes, b)) != f" {text}".encode():
            return []
        # Byte-level BPE tokens represent each byte as one character.
        a_ends, b_ends = (
            list(itertools.accumulate(map(len, tokens)))
            for tokens in (a.tokens, map(get_piece_bytes, b))
        )
        boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in boundaries]
        for side, (ids, ends) in enumerate([(a.ids, a_ends), (b, b_ends)]):
            for token_id, group_id in zip(ids, np.searchsorted(boundaries, ends)):
                groups[group_id][side].append(token_id)
        return groups

    return compute_groups


def naive_scores(rows, groups_of):
    groups_by_doc = [groups_of(text) for _, text in rows]
    links_by_doc = [
        Counter(pair for a, b in groups for pair in itertools.product(a, b))
        for groups in groups_by_doc
    ]
    doc_freqs = Counter(itertools.chain.from_iterable(links_by_doc))
    max_doc_freqs = defaultdict(int)
    for (a_id, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], doc_freq)
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
            "n_links": links.total(),
            "n_best": sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            "count_sum": sum(count * doc_freqs[pair] for pair, count in links.items()),
        }
        for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc)
    ]


@given(st.sets(st.integers(1, 199)), st.sets(st.integers(1, 199)))
def test_groups_split_at_shared_token_boundaries(a_boundaries, b_boundaries):
    ends = [
        np.array([*sorted(boundaries), 200])
        for boundaries in (a_boundaries, b_boundaries)
    ]
    expected = [
        [
            sum(offset < end for offset in a_boundaries & b_boundaries)
            for end in side_ends
        ]
        for side_ends in ends
    ]
    assert [
        group_ids.tolist() for group_ids in token_alignment.assign_group_ids(*ends)
    ] == expected


def test_million_tokens_without_shared_boundaries_form_one_group():
    a, b = token_alignment.assign_group_ids(
        np.arange(2, 2_000_001, 2), np.r_[1:2_000_000:2, 2_000_000]
    )
    assert not a.any() and not b.any()


def test_aligned_tokens_query_matches_naive_implementation(
    spark, sample, texts, groups_of
):
    expected = naive_scores(list(texts.items()), groups_of)
    for row in expected:
        row["groups_sha256"] = (groups := row.pop("groups")) and hashlib.sha256(
            groups.encode()
        ).hexdigest()
    assert_same_rows(queries.aligned_tokens(spark, sample.dir), expected)


@pytest.mark.parametrize("max_broadcast", [1, 2000])
def test_edge_case_scores_match_with_shuffle_or_broadcast(
    spark, groups_of, max_broadcast
):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "=" * 3000])]
    rows += [(4, "one"), (4, "tie"), (None, "no id <|endoftext|>")]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS pairs", "2 AS serial", "3 AS n_links"
    )
    aligned_df = token_alignment.align_tokens(
        docs, keep=["doc_id", "pairs", "serial", "n_links"]
    )
    scored_df = token_alignment.score_links(aligned_df, max_broadcast)
    assert_same_rows(
        scored_df, [row | {"serial": 2} for row in naive_scores(rows, groups_of)]
    )


def test_token_arrays_and_projected_values_match_naive_groups(spark, groups_of):
    bpe = tokenizers.Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
    )
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS a_ids")
    a_to_b = token_alignment.project_token_values("a_ids")
    b_to_a = token_alignment.project_token_values("b_ids", "b_groups", "a_groups")
    rows = collect_rows(
        token_alignment.group_tokens(docs, keep=["text", "a_ids"]).withColumns(
            {"on_a": b_to_a, "on_b": a_to_b}
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        groups = groups_of(row["text"])
        for side, name in enumerate("ab"):
            expected = [
                (token_id, group_id)
                for group_id, group in enumerate(groups)
                for token_id in group[side]
            ]
            assert (
                list(zip(row[f"{name}_ids"], row[f"{name}_groups"], strict=True))
                == expected
            )
            assert row[f"on_{name}"] == [
                sum(group[1 - side]) / len(group[side])
                for group in groups
                for _ in group[side]
            ]
        byte_lengths = (
            sum(len(bpe.id_to_token(token_id)) for token_id in a) for a, _ in groups
        )
        assert row["group_ends"] == [
            end - 1 for end in itertools.accumulate(byte_lengths)
        ]
        assert not groups or row["group_ends"][-1] == len(row["text"].encode())
    assert token_alignment.group_tokens(documents(spark, [])).isEmpty()
    assert index_by(
        "doc_id",
        token_alignment.group_tokens(documents(spark, [(1, None)])),
        "group_ends",
    ) == {1: []}


@pytest.mark.parametrize("partitions", [1, 5])
def test_invalid_token_values_do_not_affect_other_rows(spark, partitions):
    values = {0: None, 1: [-1.0], 2: [-1.0, -2.0, -4.0], 3: [None, -2.0, -4.0]}
    df = spark.createDataFrame(
        values.items(), "id int, scores array<double>"
    ).repartition(partitions, "id")
    df = df.selectExpr("*", "array(0, 0, 1) AS a_groups", "array(0, 1, 1) AS b_groups")
    projected_df = df.select(
        "id",
        token_alignment.project_token_values("scores").cast("string").alias("scores"),
    )
    assert index_by("id", projected_df, "scores") == {
        0: None,
        1: None,
        2: "[-3.0, -2.0, -2.0]",
        3: "[NaN, -2.0, -2.0]",
    }


def test_tied_pairs_are_all_marked_best(spark):
    aligned_df = spark.createDataFrame([([1, 2, 3],), ([1, 2],)], "pairs array<bigint>")
    assert index_by("b_id", token_alignment.count_pairs(aligned_df), "is_best") == {
        1: True,
        2: True,
        3: False,
    }


def test_handles_unalignable_texts_and_empty_input(spark):
    rows = collect_rows(
        token_alignment.score_links(
            token_alignment.align_tokens(documents(spark, enumerate([None, "", "a▁b"])))
        )
    )
    assert [[*row.values()][1:] for row in rows] == [[0, 0, 0, "", 0, 0, 0]] * 3
    assert token_alignment.score_links(
        token_alignment.align_tokens(documents(spark, []))
    ).isEmpty()
