"""Test Merkle roots and proofs against an in-memory reference tree built level by level."""

import hashlib
import itertools

import numpy as np
import pytest

from tallygate.llm import merkle, queries
from tallygate.llm.corpus import read_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, collect_rows, sorted_tuples


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def naive_tree(hashes):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs = [[] for _ in hashes]
    for height in itertools.count():
        if len(hashes) == 1:
            return hashes[0], proofs
        sibling_groups = list(itertools.batched(hashes, 2))
        for leaf_index, proof in enumerate(proofs):
            siblings, position = (
                sibling_groups[leaf_index >> height + 1],
                (leaf_index >> height) % 2,
            )
            proof.append(
                {
                    "before": "".join(siblings[:position]),
                    "after": "".join(siblings[position + 1 :]),
                }
            )
        hashes = [digest(*siblings) for siblings in sibling_groups]


def naive_audit(rows, copies):
    pairs = sorted(
        zip(rows, copies),
        key=lambda pair: (
            pair[0]["doc_id"] is None,
            pair[0]["doc_id"],
            leaf_hash(pair[0]),
        ),
    )
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [[pair for pair in pairs if pair[0]["lang"] == lang] for lang in langs]
    trees = [naive_tree([leaf_hash(row) for row, _ in group]) for group in groups]
    root, subroot_proofs = naive_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for (row, copy), proof in zip(group, proofs):
            node = leaf_hash(copy)
            for step in proof + subroot_proof:
                node = digest(step["before"], node, step["after"])
            record = {
                "doc_id": row["doc_id"],
                "leaf": leaf_hash(row),
                "subroot": subroot,
                "root": root,
            }
            yield record | {
                "proof": proof + subroot_proof,
                "folded_root": node,
                "verified": node == root,
            }


def naive_verdicts(rows, copies):
    audit_rows = list(naive_audit(rows, copies))
    for row in audit_rows:
        row["proof_sha256"] = digest(
            *(step["before"] + step["after"] for step in row.pop("proof"))
        )
    return audit_rows


def with_corrupted_copies(docs):
    """Add a `copy` struct with some texts set to null; return the DataFrame, its collected rows and the copies."""
    copy_expr = "struct(doc_id, source, lang, n_chars, if(doc_id % 5 = 1, NULL, text) AS text) AS copy"
    rows = collect_rows(docs_with_copies := docs.selectExpr("*", copy_expr))
    return docs_with_copies, rows, [row["copy"] for row in rows]


@pytest.mark.parametrize("levels", range(1, 12))
def test_veb_index_matches_recursive_layout(levels):
    def build_layout(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        subtrees = (
            build_layout(
                depth + top_levels, (index << top_levels) + child, levels - top_levels
            )
            for child in range(2**top_levels)
        )
        return list(itertools.chain(build_layout(depth, index, top_levels), *subtrees))

    positions = {
        node: position for position, node in enumerate(build_layout(0, 0, levels))
    }
    for depth in range(levels):
        indexes = np.arange(2**depth)
        assert merkle.veb_index(levels, depth, indexes).tolist() == [
            positions[depth, index] for index in indexes
        ]


def test_verifies_sample_and_rejects_corrupted_copies(spark, sample):
    docs, rows, copies = with_corrupted_copies(read_documents(spark, sample.dir))
    assert_same_rows(queries.copy_verdicts(docs), naive_verdicts(rows, copies))


def test_verifies_edge_case_rows_across_multiple_block_tiers(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000), *map(str, range(60))]),
        (None, "no id"),
        (20, "tie"),
        (21, "7"),
    ]
    lang_expr = "if(doc_id < 8, array(NULL, '', 'é', '🙂', 'ｚ', 'Z', 'Z', NULL)[int(doc_id)], 'en') AS lang"
    conflicting_columns = [
        f"1 AS {name}"
        for name in ("leaf", "tree", "position", "claimed", "root", "part", "serial")
    ]
    docs, rows, copies = with_corrupted_copies(
        documents(spark, rows).selectExpr(
            "* EXCEPT (lang)", lang_expr, *conflicting_columns
        )
    )
    assert_same_rows(
        merkle.verify_copies(docs, block_height=2), list(naive_audit(rows, copies))
    )


def test_saved_manifest_returns_filtered_proofs_without_source_data(spark, out_dir):
    docs = documents(spark, enumerate("abcdefghijk"))
    merkle.build_manifest(docs, block_height=3).write(out_dir)
    rows = collect_rows(docs)
    expected = [row for row in naive_audit(rows, rows) if row["doc_id"] in (2, 10)]
    proofs = merkle.Manifest.read(spark, out_dir).proofs("kept.doc_id IN (2, 10)")
    assert_same_rows(proofs, expected, ignoring=("folded_root", "verified"))


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (row,) = collect_rows(merkle.build_manifest(documents(spark, [(1, "")])).proofs())
    assert (row["subroot"], row["root"], row["proof"]) == (
        row["leaf"],
        digest("1:1---0:"),
        [],
    )
    empty_manifest = merkle.build_manifest(documents(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()


def test_diff_manifests_reports_added_removed_and_changed_rows(spark):
    old_rows = [
        *((n, f"text {n}") for n in range(20)),
        *[(30, "repeated")] * 12,
        (None, None),
    ]
    new_rows = [
        *((n, "edited" if n == 5 else f"text {n}") for n in range(20)),
        *[(30, "repeated")] * 8,
        (None, ""),
    ]
    before, after = (
        merkle.build_manifest(documents(spark, rows), block_height=2)
        for rows in (old_rows, new_rows)
    )
    diff = merkle.diff_manifests(before, after).selectExpr("kept.doc_id", "change")
    assert sorted_tuples(diff) == [(5, -1), (5, 1), (30, -4), (None, -1), (None, 1)]
    assert merkle.diff_manifests(after, after).isEmpty()
    assert merkle.diff_manifests(
        merkle.build_manifest(documents(spark, [])), after
    ).groupBy().sum("change").first()[0] == len(new_rows)
