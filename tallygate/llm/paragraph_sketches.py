"""Document fingerprints that can be subtracted to find the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Every paragraph digest is
inserted into three cells, each of which stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two tables cancels their common digests. A pure cell (one with a single digest) can be decoded, and
removing that digest from its other cells may make them pure. If this peeling stalls, both sketches are rebuilt
with more cells.

Everything is a row-level Spark SQL expression, with no shuffle and no Python on the executors. Only non-empty cells
are stored, so a text of n paragraphs costs O(n log n) regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.sql import count_below, evaluate_once, let, literal
from tallygate.llm.corpus import exclude_columns

NUM_SUBTABLES = 3
CELLS_PER_SUBTABLE = 16
_GROWTH_BITS = 2
_MAX_RETRIES = 20
_MAX_PEEL_ROUNDS = 40
_EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def fingerprint(
    docs: DataFrame,
    lane_cells: int = CELLS_PER_SUBTABLE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each text's `fingerprint`: at most `NUM_SUBTABLES * lane_cells` cells, serialized as a string.

    Paragraphs are the non-empty lines. Order is ignored, and duplicates are counted separately. A null or empty
    text produces a fingerprint with no cells. Rows are processed independently, so ids may be null or duplicated.
    """
    cells = _build_sketch(paragraph_digests("text"), str(lane_cells))
    keep_cols = (f"`{name}`" for name in exclude_columns(keep, "fingerprint"))
    return docs.selectExpr(
        *keep_cols, f"{_serialize_sketch(cells, lane_cells)} AS fingerprint"
    )


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str],
    lane_cells: int = CELLS_PER_SUBTABLE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compare each row's `text` with its `versions` columns, using the same rules as `fingerprint`.

    Returns the text's `fingerprint` and one struct column named after each version. The struct holds that version's
    `fingerprint`, the digests `removed` from and `added` to the text, the number of decoding `retries`, and
    `likeness`: the Jaccard similarity of the paragraphs, or 1 if both texts are empty.
    """
    keep_cols = ", ".join(
        f"`{name}`" for name in exclude_columns(keep, "fingerprint", *versions)
    )
    text_cols = dict(enumerate(["text", *versions]))
    df = evaluate_once(
        docs.selectExpr(
            f"struct({keep_cols}) AS kept",
            *(f"`{name}` AS text_{i}" for i, name in text_cols.items()),
        ),
        **{f"digests_{i}": paragraph_digests(f"text_{i}") for i in text_cols},
    )
    df = evaluate_once(
        df,
        **{
            f"cells_{i}": _build_sketch(f"digests_{i}", str(lane_cells))
            for i in text_cols
        },
    )
    del text_cols[0]
    df = evaluate_once(
        df, **{f"change_{i}": _reconcile(i, lane_cells) for i in text_cols}
    )
    comparison_exprs = [
        f"""struct({_serialize_sketch(f"cells_{i}", lane_cells)} AS fingerprint, change_{i}.retries,
            {_diff_fields(f"change_{i}.peeled", "size(digests_0)")}) AS `{name}`"""
        for i, name in text_cols.items()
    ]
    return df.selectExpr(
        "kept.*",
        f"{_serialize_sketch('cells_0', lane_cells)} AS fingerprint",
        *comparison_exprs,
    )


def fingerprint_difference(old: str, new: str) -> str:
    """Build SQL for the `(removed, added, likeness)` struct of two stored fingerprints, without the source texts.

    The fields are null if the fingerprints have different sizes or differ in too many paragraphs to decode. In
    that case, use larger fingerprints of equal size.
    """
    old_width, new_width = (
        f"bigint(substring_index({sketch}, '/', 1))" for sketch in (old, new)
    )
    peeled = _peel(_subtract_sketches("old_cells", _parse_sketch(new)), old_width)
    n_paragraphs = (
        f"aggregate(old_cells, 0, (total, c) -> total + c.count) DIV {NUM_SUBTABLES}"
    )
    diff = let(
        "old_cells",
        _parse_sketch(old),
        let("outcome", peeled, f"struct({_diff_fields('outcome', n_paragraphs)})"),
    )
    return f"CASE WHEN {old_width} = {new_width} THEN {diff} END"


def paragraph_digests(text: str) -> str:
    """Build SQL for a text's digests: `xxhash64(xxhash64(paragraph), n)`, with n the zero-based occurrence index."""
    paragraphs = f"filter(split(coalesce({text}, ''), {literal(chr(10))}), paragraph -> paragraph <> '')"
    occurrence = f"if(get(hashes, i - 1) = h, i - {count_below('hashes', 'h')}, 0)"
    hashes = f"sort_array(transform({paragraphs}, paragraph -> xxhash64(paragraph)))"
    return let(
        "hashes", hashes, f"transform(hashes, (h, i) -> xxhash64(h, {occurrence}))"
    )


def _cell_struct(index: str, count: str, digest: str, checksum: str) -> str:
    return f"named_struct('place', {index}, 'count', {count}, 'digest', {digest}, 'checksum', {checksum})"


def _cell_entries(digests: str, count: int, width: str) -> str:
    """Build SQL that expands each digest into one cell entry per subtable."""
    indices = (
        f"pmod(xxhash64(d, {i}), {width}) * {NUM_SUBTABLES} + {i}"
        for i in range(NUM_SUBTABLES)
    )
    cells = ", ".join(
        _cell_struct(index, str(count), "d", "hash(d)") for index in indices
    )
    return f"flatten(transform({digests}, d -> array({cells})))"


def _aggregate_cells(entries: str) -> str:
    """Build SQL that merges entries by cell index and drops cells that cancel to zero."""
    group_starts = "filter(transform(entries, (e, i) -> i), i -> i = 0 OR entries[i].place <> entries[i - 1].place)"
    group_tail = "slice(entries, head + 2, coalesce(get(heads, n + 1), size(entries)) - head - 1)"
    merged = _cell_struct(
        "a.place", "a.count + b.count", "a.digest ^ b.digest", "a.checksum ^ b.checksum"
    )
    cells = f"transform(heads, (head, n) -> aggregate({group_tail}, entries[head], (a, b) -> {merged}))"
    non_empty = (
        f"filter({cells}, c -> c.digest <> 0 OR c.count <> 0 OR c.checksum <> 0)"
    )
    return let(
        "entries", f"sort_array({entries})", let("heads", group_starts, non_empty)
    )


def _build_sketch(digests: str, width: str) -> str:
    return _aggregate_cells(_cell_entries(digests, 1, width))


def _subtract_sketches(left: str, right: str) -> str:
    negated = f"transform({right}, c -> {_cell_struct('c.place', '-c.count', 'c.digest', 'c.checksum')})"
    return _aggregate_cells(f"concat({left}, {negated})")


def _peel(cells: str, width: str) -> str:
    """Build SQL that iteratively extracts digests from pure cells. Decoding succeeds if no `cells` remain."""

    def state_struct(cells: str, removed: str, added: str, done: str) -> str:
        return f"named_struct('cells', {cells}, 'removed', {removed}, 'added', {added}, 'done', {done})"

    def pure_digests(count: int) -> str:
        pure_cells = f"filter(peeling.cells, c -> c.count = {count} AND c.checksum = hash(c.digest))"
        return f"array_distinct(transform({pure_cells}, c -> c.digest))"

    residual = _aggregate_cells(
        f"concat(peeling.cells, {_cell_entries('lost', -1, width)}, {_cell_entries('won', 1, width)})"
    )
    next_state = state_struct(
        residual,
        "concat(peeling.removed, lost)",
        "concat(peeling.added, won)",
        "size(lost) + size(won) = 0",
    )
    step = f"if(peeling.done, peeling, {let('lost', pure_digests(1), let('won', pure_digests(-1), next_state))})"
    initial_state = state_struct(cells, _EMPTY_DIGESTS, _EMPTY_DIGESTS, "false")
    return f"aggregate(sequence(1, {_MAX_PEEL_ROUNDS}), {initial_state}, (peeling, pass) -> {step})"


def _reconcile(version: int, lane_cells: int) -> str:
    """Build SQL that decodes the difference of two fingerprints, retrying with larger sketches on failure."""
    first_attempt = _peel(
        _subtract_sketches("cells_0", f"cells_{version}"), str(lane_cells)
    )
    width = f"shiftleft({lane_cells}L, {_GROWTH_BITS} * retry)"
    resized = _aggregate_cells(
        f"concat({_cell_entries('digests_0', 1, width)}, {_cell_entries(f'digests_{version}', -1, width)})"
    )
    next_attempt = f"named_struct('retries', retry, 'peeled', {_peel(resized, width)})"
    return f"""aggregate(sequence(1, {_MAX_RETRIES}), named_struct('retries', 0, 'peeled', {first_attempt}),
        (attempt, retry) -> if(size(attempt.peeled.cells) = 0, attempt, {next_attempt}))"""


def _diff_fields(peeled: str, n_paragraphs: str) -> str:
    n_shared = f"{n_paragraphs} - size({peeled}.removed)"
    n_union = f"{n_paragraphs} + size({peeled}.added)"
    fields = {
        "removed": f"sort_array({peeled}.removed)",
        "added": f"sort_array({peeled}.added)",
        "likeness": f"coalesce(try_divide({n_shared}, {n_union}), 1D)",
    }
    return ", ".join(
        f"CASE WHEN size({peeled}.cells) = 0 THEN {value} END AS {name}"
        for name, value in fields.items()
    )


def _serialize_sketch(cells: str, lane_cells: int) -> str:
    cell = "concat_ws(':', string(c.place), string(c.count), string(c.digest), string(c.checksum))"
    return (
        f"concat('{lane_cells:d}/', array_join(transform({cells}, c -> {cell}), ','))"
    )


def _parse_sketch(serialized: str) -> str:
    cell = _cell_struct(
        "bigint(fields[0])", "int(fields[1])", "bigint(fields[2])", "int(fields[3])"
    )
    cells = f"array_remove(split(substring_index({serialized}, '/', -1), ','), '')"
    return f"transform(transform({cells}, c -> split(c, ':')), fields -> {cell})"
