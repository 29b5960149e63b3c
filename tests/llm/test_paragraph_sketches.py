"""Test that sketch decoding recovers exactly the paragraphs that differ between two document versions."""

from collections import Counter

import pytest
import xxhash

from tallygate.llm import paragraph_sketches as sketches
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import collect_rows


def paragraph_digests(text):
    """Yield a digest for each (paragraph, occurrence index) pair, chaining XXH64 as Spark does."""
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        seed = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(paragraph.encode(), 42).to_bytes(8, "little"), 42
        )
        for occurrence in range(count):
            yield int.from_bytes(
                xxhash.xxh64_digest(occurrence.to_bytes(4, "little"), seed), signed=True
            )


def test_diffs_of_any_size_match_set_differences(spark):
    base_text = prose(1, 120)
    long_text = prose(2, 40_000, line_words=4)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (base_text, base_text),
        (base_text, base_text + "\nnew"),
        ("x\nx\nx\ny", "y\nx"),
        (long_text, long_text.replace("\n", "\nedit ", 2)),
        (long_text, prose(3, 2000)),
        *(
            (prose(seed, 12 * seed), prose(seed, 6 * seed) + "\n" + prose(99, 5 * seed))
            for seed in range(1, 60)
        ),
    ]
    indexed_pairs = [(None, n, *pair) for n, pair in enumerate(pairs)]
    versions_df = spark.createDataFrame(
        indexed_pairs, "doc_id long, kept int, text string, next string"
    )
    rows = collect_rows(
        sketches.compare_versions(versions_df, ["next"], keep=["doc_id", "kept"])
    )
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = (set(paragraph_digests(text)) for text in pairs[row["kept"]])
        assert (row["next"]["removed"], row["next"]["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row["next"]["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["next"]["fingerprint"]) == (old == new)
        assert (
            row["fingerprint"].count(",")
            < sketches.NUM_SUBTABLES * sketches.CELLS_PER_SUBTABLE
        )
    assert max(row["next"]["retries"] for row in rows) >= 4


def test_compares_stored_fingerprints_without_source_text(spark):
    base_text = prose(1, 2400)
    docs = documents(
        spark, enumerate([base_text, base_text + "\nnew", prose(2, 2400), None])
    )
    default_fps = dict(sketches.fingerprint(docs).collect())
    wide_fps = dict(sketches.fingerprint(docs, lane_cells=1024).collect())
    pairs = [
        (default_fps[0], default_fps[1]),
        (default_fps[0], default_fps[2]),
        (wide_fps[0], wide_fps[2]),
        (default_fps[0], wide_fps[0]),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (default_fps[3], default_fps[3])], "old string, new string"
    )
    diff_df = pairs_df.selectExpr(sketches.fingerprint_difference("old", "new"))
    similar, undecodable, retried, size_mismatch, empty = (
        row[0] for row in diff_df.collect()
    )
    assert (similar.removed, similar.added, similar.likeness) == (
        [],
        list(paragraph_digests("new")),
        200 / 201,
    )
    assert undecodable.likeness is None and size_mismatch is None
    assert (len(retried.removed), retried.likeness, empty.likeness) == (200, 0, 1)


def test_handles_duplicates_and_empty_input_without_python_udfs_or_shuffle(spark):
    first, second = sketches.fingerprint(
        documents(spark, [(1, "a"), (1, "a")])
    ).collect()
    assert (
        first == second and sketches.fingerprint(documents(spark, [])).collect() == []
    )
    versions_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(id) AS text", "'b' AS revised"
    )
    result = sketches.compare_versions(versions_df, ["revised"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
