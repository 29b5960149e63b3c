"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), implemented in Spark SQL.

A window is the shortest run of lines from a given start that is long enough to remove. Its minimum line hash is
its fingerprint, so identical runs always have a fingerprint at the same position. Only fingerprints are shuffled.
Duplicate fingerprints are extended over neighbouring lines in both directions, and each extended run is joined to
its first occurrence. A run shared by millions of documents therefore costs one aggregation and no pairwise join.

Boilerplate can be shorter than any window, so it is optionally detected from each line's exact document frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.sql import evaluate_once, let, literal, to_named_columns
from tallygate.llm.corpus import (
    ROW_KEY_COLUMNS,
    attach_spans,
    with_row_key,
    exclude_columns,
)
from tallygate.operators.distributed.joins import broadcast_if_small, skew_join
from tallygate.sinks.folders import stored

# Shorter lines, such as a closing brace, are frequent in any large corpus without being boilerplate.
MIN_BOILERPLATE_CHARS = 10

_NEWLINE = literal("\n")
_TRIM_CHARS = literal(" \t\r")


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    keep: Sequence[str] = ("doc_id",),
    min_documents: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_chars` characters, keeping the first occurrence.

    If `min_documents` is set, a line of `MIN_BOILERPLATE_CHARS` or more in at least that many documents is also a run.

    Occurrences are ordered by document, then by line number in the input. Lines are trimmed and compared by
    128-bit hash. Blank lines are ignored when matching and removed only if they fall inside a duplicate run.

    Returns every row with its remaining `text`, original `n_lines`, `n_removed` and the `removed` runs as zero-based,
    end-exclusive line ranges. A null text stays null; null and empty texts have zero lines. Rows with the same ID
    and text are not treated as duplicates of each other, and null IDs sort last.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    keyed_docs = with_row_key(
        docs, exclude_columns(keep, "text", "n_lines", "n_removed", "removed")
    )
    fingerprints = stored(_winnow(keyed_docs, min_lines, min_chars))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = _extend_matches(
        skew_join(fingerprints, duplicate_fingerprints, "fingerprint", "left_semi"),
        min_lines,
        min_chars,
    )
    runs = stored(
        runs
        if min_documents is None
        else runs.unionByName(_find_frequent_lines(keyed_docs, min_documents))
    )

    sort_key = "struct(id, tie, start)"
    first_occurrences = runs.groupBy("hashes").agg(
        *to_named_columns(origin=f"min({sort_key})")
    )
    duplicate_runs = skew_join(runs, first_occurrences, "hashes").filter(
        f"{sort_key} > origin"
    )

    docs_with_spans = evaluate_once(
        attach_spans(keyed_docs, duplicate_runs), lines=f"split(text, {_NEWLINE})"
    )
    retained_slice = (
        "slice(lines, since + 1, coalesce(get(starts, i), size(lines)) - since)"
    )
    deduplicated_text = f"array_join(flatten(transform(concat(array(0), ends), (since, i) -> {retained_slice})), {_NEWLINE})"
    return docs_with_spans.selectExpr(
        "kept.*",
        f"if(size(starts) = 0, text, {deduplicated_text}) AS text",
        "bigint(if(text <> '', size(lines), 0)) AS n_lines",
        "aggregate(zip_with(starts, ends, (a, b) -> b - a), 0L, (total, n) -> total + n) AS n_removed",
        "zip_with(starts, ends, (a, b) -> struct(a AS start, b AS end)) AS removed",
    )


def _find_frequent_lines(keyed_docs: DataFrame, min_documents: int) -> DataFrame:
    """Return a single-line run for every occurrence of a line found in at least `min_documents` distinct documents."""
    numbered_lines = keyed_docs.selectExpr(
        *ROW_KEY_COLUMNS, f"posexplode(split(text, {_NEWLINE})) AS (start, line)"
    )
    trimmed_line = f"btrim(line, {_TRIM_CHARS})"
    candidate_lines = numbered_lines.filter(
        f"length({trimmed_line}) >= {MIN_BOILERPLATE_CHARS}"
    )
    hashed_lines = stored(
        candidate_lines.selectExpr(
            *ROW_KEY_COLUMNS,
            "start",
            f"array({', '.join(_line_hash_pair(trimmed_line))}) AS hash",
        )
    )
    doc_frequencies = hashed_lines.drop("start").distinct().groupBy("hash").count()
    frequent_hashes = broadcast_if_small(
        doc_frequencies.filter(f"count >= {min_documents:d}").select("hash")
    )
    return skew_join(hashed_lines, frequent_hashes, "hash", "left_semi").selectExpr(
        *ROW_KEY_COLUMNS, "hash AS hashes", "start", "start + 1 AS end"
    )


def _line_hash_pair(line: str) -> tuple[str, str]:
    return f"xxhash64({line})", f"xxhash64(1, {line})"


def _meets_min_length(run: str, min_lines: int, min_chars: int) -> str:
    return f"(size({run}) >= {min_lines} OR aggregate({run}, 0L, (total, line) -> total + line.chars) >= {min_chars})"


def _max_match_lines(min_lines: int) -> int:
    """Return the maximum length of an extended match, in lines. Longer runs are covered by overlapping matches."""
    return max(min_lines, 2)


def _winnow(keyed_docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per window minimum: its `fingerprint`, context lines (`around`) and index within them (`at`)."""
    trimmed_lines = (
        f"transform(split(text, {_NEWLINE}), line -> btrim(line, {_TRIM_CHARS}))"
    )
    line_struct = "struct(n AS number, {} AS hash, {} AS other_hash, length(line) AS chars)".format(
        *_line_hash_pair("line")
    )
    hashed_lines = f"transform({trimmed_lines}, (line, n) -> {line_struct})"
    docs_with_lines = evaluate_once(
        keyed_docs, lines=f"filter({hashed_lines}, line -> line.chars > 0)"
    )

    candidate_runs = f"transform(sequence(1, {min_lines}), n -> slice(lines, i + 1, n))"
    window_hashes = f"get(filter({candidate_runs}, run -> {_meets_min_length('run', min_lines, min_chars)}), 0).hash"
    min_hash_index = let(
        "hashes",
        window_hashes,
        "i + int(array_position(hashes, array_min(hashes))) - 1",
    )
    fingerprint_indices = f"array_distinct(array_compact(transform(lines, (line, i) -> {min_hash_index})))"
    context_offset = f"least(i, {_max_match_lines(min_lines) - 1})"
    context_lines = f"slice(lines, i - {context_offset} + 1, {context_offset} + {_max_match_lines(min_lines)})"
    fingerprint_struct = f"struct(lines[i].hash AS fingerprint, {context_offset} AS at, {context_lines} AS around)"
    return docs_with_lines.selectExpr(
        *ROW_KEY_COLUMNS,
        f"inline(transform({fingerprint_indices}, i -> {fingerprint_struct}))",
    )


def _extend_matches(
    fingerprints: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Extend each fingerprint to all runs of up to `_max_match_lines` that contain it and meet the minimum length."""
    run_lengths = f"sequence(back + 1, least({_max_match_lines(min_lines)}, size(around) - at + back))"
    runs = f"flatten(transform(sequence(0, at), back -> transform({run_lengths}, n -> slice(around, at - back + 1, n))))"
    hashes = "array(xxhash64(run.hash), xxhash64(run.other_hash)) AS hashes"
    return fingerprints.selectExpr(
        *ROW_KEY_COLUMNS,
        f"explode(filter({runs}, run -> {_meets_min_length('run', min_lines, min_chars)})) AS run",
    ).selectExpr(
        *ROW_KEY_COLUMNS,
        hashes,
        "run[0].number AS start",
        "element_at(run, -1).number + 1 AS end",
    )
