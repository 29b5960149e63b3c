"""Test that winnowing removes exactly the same lines as a brute-force search over all runs of lines."""

import random

import pyarrow as pa
import pytest

from tallygate.llm import definitions, line_runs, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import assert_same_rows, collect_rows


def brute_force(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        non_blank, removed = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ], set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed.update(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        deduplicated_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield {"doc_id": doc_id, "text": deduplicated_text, "n_removed": len(removed)}


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 12), (5, 200)])
def test_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["", " ", "a", " a\r", "b", "c", "dddddd", "a much longer line"]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [
                "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))
                for _ in range(150)
            ]
        )
    )
    result = line_runs.remove_repeated_lines(
        documents(spark, rows), min_lines, min_chars
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_removed"),
        list(brute_force(rows, min_lines, min_chars)),
    )


def test_matches_brute_force_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("tallygate.llm.corpus.BROADCAST_IDS", 0)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [f"{prose(n + 10, 20)}\n{prose(n % 3, 50)}" for n in range(20)]
        )
    )
    result = line_runs.remove_repeated_lines(documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", "text", "n_removed"), list(brute_force(rows, 3, 200))
    )


def test_matches_reference_sql_on_sample(spark, sample, database):
    expected = pa.table(database.sql(definitions.DEDUPLICATED_LINES_SQL)).to_pylist()
    assert_same_rows(queries.deduplicated_lines(spark, sample.dir), expected)
    assert sum(row["n_removed"] for row in expected) > 0


def test_handles_duplicate_rows_null_ids_long_texts_and_empty_input(spark):
    long_text = prose(1, 60_000, line_words=3)
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "x\na\n\nb\nc"),
        (2, long_text),
        (2, "other"),
        (3, f"{long_text}\nend"),
    ]
    result = collect_rows(
        line_runs.remove_repeated_lines(
            documents(spark, rows), keep=["doc_id", "id", "removed"]
        )
    )
    expected = [*rows[:2], (None, "x"), *rows[3:5], (3, "end")]
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert [row["removed"] for row in result if row["doc_id"] is None] == [
        [{"start": 1, "end": 5}]
    ]
    assert {row["id"] for row in result} == {"clash"}
    assert line_runs.remove_repeated_lines(documents(spark, [])).isEmpty()


def test_min_documents_removes_boilerplate_but_keeps_braces(spark):
    rows = [(n, f"own {n}\n Subscribe!\r\n\nend {n}\n}}") for n in range(10)]
    # Repeated lines and duplicate rows do not inflate the document frequency, which stays at nine.
    rare_rows = [(n, f"Rarely said\nown {n}\nRarely said") for n in range(10, 19)] * 2
    result = line_runs.remove_repeated_lines(
        documents(spark, rows + rare_rows), min_documents=10
    )
    expected = [
        rows[0],
        *((n, f"own {n}\n\nend {n}\n}}") for n in range(1, 10)),
        *rare_rows,
    ]
    assert sorted(
        (row["doc_id"], row["text"]) for row in collect_rows(result)
    ) == sorted(expected)
