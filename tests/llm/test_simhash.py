"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tallygate.llm import queries, simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, index_by, collect_rows, sorted_tuples


def naive_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def naive_similar_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_simhash_groups_query_matches_brute_force(spark, sample, texts):
    fingerprints = {doc_id: naive_fingerprint(text) for doc_id, text in texts.items()}
    component_ids = naive_connected_components(
        fingerprints, naive_similar_pairs(fingerprints, 4)
    )
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": component_ids[n],
        }
        for n in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, sample.dir), expected)


def test_edge_case_fingerprints_match_naive_implementation(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "ÀB cd EF gh ij", prose(1, 400_000)]))
    actual = index_by(
        "doc_id", simhash.fingerprint(documents(spark, texts.items())), "fingerprint"
    )
    assert {n: value % 2**64 for n, value in actual.items()} == {
        n: naive_fingerprint(text) for n, text in texts.items()
    }


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 2048), (4, 20), (3, 70), (7, 2048), (1, 5), (0, 5)]
)
def test_spanning_edges_preserve_connected_components_in_dense_clusters(
    spark, radius, tile_size
):
    rng, fingerprints = random.Random(radius), {0, -1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
            for _ in range(150)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(fingerprints_df, radius, tile_size).collect()
    expected = naive_similar_pairs({value: value for value in fingerprints}, radius)
    assert naive_connected_components(
        fingerprints, edges
    ) == naive_connected_components(fingerprints, expected)


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_table_masks_tolerate_four_bit_flips_at_any_corpus_size(count):
    masks = simhash._table_masks(count, 4, simhash.TILE_SIZE)
    rng = random.Random(0)
    assert (
        count >> min((mask % 2**64).bit_count() for mask in masks)
        <= 2 * simhash.TILE_SIZE
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_assigns_groups_to_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "one text"),
        (5, "one text"),
        (None, "ONE text"),
        (None, "alone"),
        (None, "alone"),
        (8, None),
        (9, " "),
    ]
    assert sorted_tuples(
        simhash.find_near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "component_id",
    ) == [
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("max_broadcast", [simhash.BROADCAST_IDS, 0])
def test_deduplication_keeps_one_document_per_group(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(simhash, "BROADCAST_IDS", max_broadcast)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    base_text = prose(1, 3000)
    rows = [
        (5, base_text),
        (5, base_text),
        (7, base_text + " more"),
        (None, base_text.upper()),
        (None, "alone"),
        (8, None),
        (9, " "),
    ]
    docs = documents(
        spark, rows + [(100 + n, "a very common text") for n in range(3000)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by("doc_id", deduplicated_df, "text") == {
        5: base_text,
        None: "alone",
        8: None,
        100: "a very common text",
    }
    assert collect_rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
