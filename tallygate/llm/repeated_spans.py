"""Exact substring deduplication using a distributed sparse suffix array.

A window is any `min_bytes`-byte substring of a text. Its anchor (minimizer) is its shorter substring with the minimum
hash, so identical windows have the same anchor at the same offset, and about thirty adjacent windows share an anchor.

1. Shuffle the anchors without the text. Most occur only once, so their windows cannot be duplicates.
2. Extract an excerpt around each remaining anchor and group the excerpts by anchor. Within a task, `suffix_sort` sorts
   the suffixes starting at the anchor and the reversed prefixes ending there. Two windows are equal if and only if
   the longest common extensions in both directions cover them. All but the earliest are duplicates.
3. Salt anchors with too many excerpts for one task across several tasks. Each task emits the first occurrence of
   each window, keyed by a longer anchor, and step 2 is repeated on those windows only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.functions.sql import to_named_columns
from tallygate.llm import arrays
from tallygate.llm.corpus import (
    ROW_KEY_COLUMNS,
    attach_spans,
    with_row_key,
    map_batches,
    iter_text_chunks,
    exclude_columns,
)
from tallygate.llm.suffix_sort import HASH_BASE, powers, sort_suffixes
from tallygate.operators.distributed.joins import broadcast_if_small, skew_join
from tallygate.operators.distributed.sizing import shuffle_partitions
from tallygate.sinks.folders import stored

_MAX_ANCHOR_RANGE = 64
_ANCHOR_RANGE_DIVISOR = 8
_BLOCK_BYTES = 1 << 16
_BUCKET_TEXT_BYTES = 8 << 20
_SORT_ROWS = 1 << 14
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("text_hash", "<i8"), ("position", "<i4")]
)

# Each row contains a repeated span `start:end`, an excerpt with unresolved windows, or both. The excerpt's
# `bytes` start at document offset `origin`, and its anchor starts `pivot` bytes after that.
_FINDINGS_SCHEMA = "id bigint, tie bigint, start int, end int, anchor bigint, origin int, pivot int, bytes binary"
_EXCERPT_COLUMNS = (*ROW_KEY_COLUMNS, "anchor", "origin", "pivot", "bytes")


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    group_size: int = 2000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every `min_bytes`-byte window that also starts in an earlier document or earlier in the same one.

    Matches are computed on UTF-8 bytes, may overlap and never cross documents. Every input row is returned with
    `n_bytes`, the maximal `removed` spans (end exclusive) and the `remaining` bytes. A span boundary can split a
    character; use `make_valid_utf8(string(remaining))` to get valid text. `group_size` is the number of excerpts
    per anchor that are sorted together and does not affect the result.

    Null text is treated as empty. A row delivered twice does not count as a repeat of itself. Null ids sort last.
    """
    if min_bytes < 1 or group_size < 2:
        raise ValueError(
            "A window has at least one byte, and a group at least two excerpts."
        )
    keyed_docs = with_row_key(
        docs, exclude_columns(keep, "n_bytes", "removed", "remaining")
    )
    texts = keyed_docs.filter(f"octet_length(text) >= {min_bytes:d}")
    texts = texts.selectExpr(*ROW_KEY_COLUMNS, "text", "xxhash64(text) AS text_hash")

    # Search only the earliest copy of each text; later exact duplicates are removed in full.
    digests = texts.selectExpr(
        *ROW_KEY_COLUMNS,
        "text_hash",
        "octet_length(text) AS size",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = stored(digests)
    earliest = digests.groupBy("digest", "text_hash").agg(
        *to_named_columns(earliest="min(struct(id, tie))")
    )
    duplicates = skew_join(digests, earliest.drop("text_hash"), "digest").filter(
        "struct(id, tie) > earliest"
    )
    spans = [
        duplicates.selectExpr(*ROW_KEY_COLUMNS, "0 AS start", "size AS end").distinct()
    ]

    anchor_range = min(_MAX_ANCHOR_RANGE, max(1, 2 * min_bytes // 3))
    shared_anchors = _find_shared_anchors(
        texts,
        min_bytes,
        anchor_range,
        digests.selectExpr("coalesce(sum(size), 0)").first()[0],
    )
    anchor_positions = (
        earliest.select("earliest.*", "text_hash")
        .join(shared_anchors, "text_hash")
        .drop("text_hash")
    )
    findings = stored(
        _extract_excerpts(
            skew_join(texts.drop("text_hash"), anchor_positions, ROW_KEY_COLUMNS),
            min_bytes,
            anchor_range,
        )
    )
    excerpts = findings.filter("anchor IS NOT NULL").select(*_EXCERPT_COLUMNS)
    while True:
        spans.append(
            findings.filter("start IS NOT NULL").select(
                *ROW_KEY_COLUMNS, "start", "end"
            )
        )
        if excerpts.isEmpty():
            break
        findings = stored(_compare_excerpts(excerpts, min_bytes, group_size))
        anchor_range = max(1, anchor_range // _ANCHOR_RANGE_DIVISOR)
        excerpts = _extend_anchors(
            findings.filter("anchor IS NOT NULL"), min_bytes, anchor_range
        )

    return _remove_spans(
        attach_spans(keyed_docs, functools.reduce(DataFrame.union, spans))
    )


def _find_shared_anchors(
    texts: DataFrame, width: int, anchor_range: int, total_bytes: int
) -> DataFrame:
    """Return `(text_hash, positions)` with the positions in each text of anchors that also occur elsewhere.

    Anchors are shuffled as packed binary, using enough buckets to keep each one small. If an anchor repeats within a
    chunk, only one occurrence goes to its own bucket; all of them also go to a salted bucket to be matched there.
    """
    num_buckets = max(
        4 * shuffle_partitions(texts.sparkSession), total_bytes // _BUCKET_TEXT_BYTES
    )

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunk in iter_text_chunks(batches):
            data, offsets = arrays.to_byte_buffer(chunk)
            row_idx, _, _, positions, anchors = _select_anchors(
                data, offsets, width, anchor_range
            )
            columns = [
                anchors,
                batch["text_hash"].to_numpy()[row_idx],
                positions - offsets[row_idx],
            ]
            occurrences, group_offsets, is_shared = _group_by_anchor(
                np.rec.fromarrays(columns, dtype=_OCCURRENCE_DTYPE)
            )
            representatives = occurrences[group_offsets[:-1]]
            salted_keys = np.repeat(
                representatives["anchor"]
                ^ representatives["text_hash"].astype(np.uint64),
                np.diff(group_offsets),
            )
            bucket_ids = (
                arrays.splitmix64(
                    np.append(representatives["anchor"], salted_keys[is_shared])
                )
                % num_buckets
            ).astype(np.int64)
            order = np.argsort(bucket_ids, kind="stable")
            bounds = arrays.run_offsets(bucket_ids[order])
            yield [
                bucket_ids[order][bounds[:-1]],
                arrays.to_binary_array(
                    np.append(representatives, occurrences[is_shared])[order], bounds
                ),
            ]

    def filter_shared_anchors(bucket: pa.Table) -> pa.Table:
        occurrences, _, is_shared = _group_by_anchor(
            arrays.to_byte_buffer(bucket["sightings"].combine_chunks())[0].view(
                _OCCURRENCE_DTYPE
            )
        )
        return pa.table(
            {name: occurrences[name][is_shared] for name in ("text_hash", "position")}
        )

    # Sort to make chunking deterministic, so a retried task assigns its anchors to the same buckets.
    sorted_texts = texts.select("text_hash", "text").sortWithinPartitions("text_hash")
    bucketed = map_batches(
        sorted_texts, bucket_anchors, "bucket bigint, sightings binary"
    )
    shared_anchors = bucketed.groupBy("bucket").applyInArrow(
        filter_shared_anchors, "text_hash bigint, position int"
    )
    return shared_anchors.groupBy("text_hash").agg(
        *to_named_columns(positions="collect_set(position)")
    )


def _extract_excerpts(texts: DataFrame, width: int, anchor_range: int) -> DataFrame:
    """Return findings with the excerpts around each text's `positions`, resolving duplicates within a chunk locally."""

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunk in iter_text_chunks(batches):
            data, offsets = arrays.to_byte_buffer(chunk)
            row_idx, run_starts, window_counts, positions, anchors = _select_anchors(
                data, offsets, width, anchor_range
            )
            shared_positions, list_offsets = arrays.flatten_lists(batch["positions"])
            selected = np.flatnonzero(
                np.isin(
                    positions,
                    shared_positions
                    + offsets[arrays.offsets_to_row_indices(list_offsets)],
                    kind="table",
                )
            )
            selected = selected[np.argsort(anchors[selected], kind="stable")]
            for start in range(0, len(selected), _SORT_ROWS):
                indices = selected[start : start + _SORT_ROWS]
                sizes = window_counts[indices] + width - 1
                columns = [
                    *(batch[name].take(row_idx[indices]) for name in ROW_KEY_COLUMNS),
                    anchors[indices].view(np.int64),
                    run_starts[indices] - offsets[row_idx[indices]],
                    positions[indices] - run_starts[indices],
                    arrays.to_binary_array(
                        data[arrays.ranges(run_starts[indices], sizes)],
                        arrays.sizes_to_offsets(sizes),
                    ),
                ]
                excerpts = pa.record_batch(columns, names=_EXCERPT_COLUMNS)
                yield _resolve_duplicates(
                    excerpts,
                    arrays.run_offsets(anchors[indices]),
                    np.ones(len(indices), bool),
                    width,
                )

    return map_batches(texts, extract_partition, _FINDINGS_SCHEMA)


def _compare_excerpts(excerpts: DataFrame, width: int, group_size: int) -> DataFrame:
    """Compare excerpts that share an anchor and return the findings. Hot anchors are salted into several groups."""
    salt_counts = excerpts.groupBy("anchor").agg(
        *to_named_columns(parts=f"ceil(count(*) / {group_size:d})")
    )
    salted = skew_join(
        excerpts, broadcast_if_small(salt_counts.filter("parts > 1")), "anchor", "left"
    ).selectExpr(
        *_EXCERPT_COLUMNS,
        "coalesce(pmod(xxhash64(id, tie, origin), parts), -1) AS part",
    )

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, group_offsets in arrays.rebatch_by_group(batches, "anchor", "part"):
            yield _resolve_duplicates(
                batch, group_offsets, batch["part"].to_numpy() >= 0, width
            )

    partitioned = salted.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    return map_batches(partitioned, compare_partition, _FINDINGS_SCHEMA)


def _extend_anchors(excerpts: DataFrame, width: int, anchor_range: int) -> DataFrame:
    """Split excerpts into bands of `anchor_range` windows by distance from the anchor.

    The substring common to all windows in a band becomes its new anchor.
    """
    last_window_expr = f"length(bytes) - {width}"
    bands = excerpts.selectExpr(
        *_EXCERPT_COLUMNS,
        f"explode(sequence(int((pivot - ({last_window_expr})) DIV {anchor_range}), int(pivot DIV {anchor_range}))) AS band",
    ).selectExpr(
        "*",
        f"pivot - band * {anchor_range} AS core",
        f"greatest(pivot - (band + 1) * {anchor_range} + 1, 0) AS skipped",
    )
    return bands.selectExpr(
        *ROW_KEY_COLUMNS,
        f"xxhash64(substring(bytes, core + 1, {width - anchor_range + 1})) AS anchor",
        "origin + skipped AS origin",
        "core - skipped AS pivot",
        f"substring(bytes, skipped + 1, least(core, {last_window_expr}) - skipped + {width}) AS bytes",
    )


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Concatenate the bytes outside the spans. Casting between binary and string preserves the bytes."""
    binary_docs = docs_with_spans.selectExpr(
        "kept", "binary(coalesce(text, '')) AS bytes", "starts", "ends"
    )
    gap_expr = "string(substring(bytes, since + 1, coalesce(get(starts, i), length(bytes)) - since))"
    return binary_docs.selectExpr(
        "kept.*",
        "bigint(length(bytes)) AS n_bytes",
        "zip_with(starts, ends, (a, b) -> struct(a AS start, b AS end)) AS removed",
        f"binary(concat_ws('', transform(concat(array(0), ends), (since, i) -> {gap_expr}))) AS remaining",
    )


def _select_anchors(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_range: int
) -> list[np.ndarray]:
    """Return the row, start, window count, anchor position and anchor hash of each run of windows sharing an anchor.

    A window's anchor has the minimum hash among its first `anchor_range` substrings of `width - anchor_range + 1`
    bytes, with ties going to the leftmost. Every row must have at least `width` bytes.
    """
    anchor_size = width - anchor_range + 1
    span = _BLOCK_BYTES + width
    weights = powers(HASH_BASE, span)
    inverses = powers(pow(HASH_BASE, -1, 1 << 64), span) * np.uint64(HASH_BASE)
    positions = np.arange(span, dtype=np.uint64)
    position_mask = np.uint64((1 << span.bit_length()) - 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[1:] - width + 1] = True
    runs = []
    for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + span - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * weights[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]) * inverses[
            : len(prefix_sums) - anchor_size
        ]
        minima = hashes & ~position_mask | positions[: len(hashes)]
        covered = 1
        while covered < anchor_range:
            step = min(covered, anchor_range - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(
            np.append(True, minima[1:] != minima[:-1])
            | is_boundary[block_start : block_start + len(minima)]
        )
        anchor_pos = (minima[run_starts] & position_mask).astype(np.int64)
        runs.append(
            (
                block_start + run_starts,
                np.diff(run_starts, append=len(minima)),
                block_start + anchor_pos,
                hashes[anchor_pos],
            )
        )
    run_starts, *other_columns = map(np.concatenate, zip(*runs))
    row_idx = np.searchsorted(offsets, run_starts, "right") - 1
    in_bounds = run_starts + width <= offsets[row_idx + 1]
    return [column[in_bounds] for column in (row_idx, run_starts, *other_columns)]


def _group_by_anchor(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrences sorted by anchor, the group offsets, and a mask of those whose anchor occurs elsewhere."""
    occurrences = occurrences[np.argsort(occurrences["anchor"])]
    group_offsets = arrays.run_offsets(occurrences["anchor"])
    locations = occurrences["text_hash"] + occurrences["position"]
    is_shared = np.minimum.reduceat(
        locations, group_offsets[:-1]
    ) != np.maximum.reduceat(locations, group_offsets[:-1])
    return occurrences, group_offsets, np.repeat(is_shared, np.diff(group_offsets))


def _resolve_duplicates(
    excerpts: pa.RecordBatch,
    group_offsets: np.ndarray,
    is_partial: np.ndarray,
    width: int,
) -> list:
    """Return findings for grouped excerpts. In partial groups, windows with no earlier match remain unresolved."""
    data, offsets = arrays.to_byte_buffer(excerpts["bytes"])
    row_keys = [excerpts[name].to_numpy() for name in ROW_KEY_COLUMNS]
    origin, pivot = (
        excerpts[name].to_numpy().astype(np.int64) for name in ("origin", "pivot")
    )
    order = np.lexsort([origin + pivot, *row_keys[::-1]])
    rank = np.empty(len(excerpts), np.int64)
    rank[order] = arrays.offsets_to_row_indices(
        arrays.run_offsets(*(key[order] for key in (origin + pivot, *row_keys)))
    )
    is_duplicate, is_first_seen = _classify_windows(
        data, offsets, pivot, rank, group_offsets, width
    )

    # All windows in an excerpt overlap, so the first and last determine their union.
    has_duplicates = is_duplicate.any(axis=1)
    is_unresolved = is_first_seen.any(axis=1) & is_partial
    rows = order[(has_duplicates | is_unresolved)[order]]
    (first_duplicate, last_duplicate), (first_unresolved, last_unresolved) = (
        _first_and_last_true(is_duplicate[rows]),
        _first_and_last_true(is_first_seen[rows]),
    )
    has_duplicates, is_unresolved, origin = (
        has_duplicates[rows],
        is_unresolved[rows],
        origin[rows],
    )
    sizes = (last_unresolved - first_unresolved + width) * is_unresolved
    return [
        *(key[rows] for key in row_keys),
        pa.array(origin + first_duplicate, mask=~has_duplicates),
        pa.array(origin + last_duplicate + width, mask=~has_duplicates),
        pa.array(excerpts["anchor"].to_numpy()[rows], mask=~is_unresolved),
        pa.array(origin + first_unresolved, mask=~is_unresolved),
        pa.array(pivot[rows] - first_unresolved, mask=~is_unresolved),
        arrays.to_binary_array(
            data[arrays.ranges(offsets[rows] + first_unresolved, sizes)],
            arrays.sizes_to_offsets(sizes),
        ),
    ]


def _classify_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    pivot: np.ndarray,
    rank: np.ndarray,
    group_offsets: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (excerpt, window) masks: duplicates of an earlier-ranked window in the group, and first occurrences."""
    anchor_range = int(pivot.max()) + 1
    window_counts = np.diff(offsets) - width + 1
    sizes = np.diff(group_offsets)
    is_duplicate = np.zeros((len(rank), anchor_range), bool)
    is_first_seen = np.arange(anchor_range) < window_counts[:, None]
    candidates = np.flatnonzero(np.repeat(sizes > 1, sizes))
    group_offsets = arrays.sizes_to_offsets(sizes[sizes > 1])
    anchor_pos = (offsets[:-1] + pivot)[candidates]
    pivot = pivot[candidates]
    window_counts = window_counts[candidates]
    rank = rank[candidates]
    forward = sort_suffixes(
        _extract_suffixes(
            data, anchor_pos, offsets[candidates + 1] - anchor_pos, width
        ),
        group_offsets,
    )
    backward = sort_suffixes(
        _extract_suffixes(data[::-1], len(data) - anchor_pos, pivot, anchor_range),
        group_offsets,
    )

    def assign_prefix_ids(
        order: np.ndarray, lcp: np.ndarray, length: int
    ) -> np.ndarray:
        """Assign the same id to suffixes that share their first `length` bytes."""
        prefix_ids = np.empty(len(order), np.int64)
        prefix_ids[order] = np.cumsum(lcp < length)
        return prefix_ids

    rank_order = np.argsort(rank, kind="stable")
    for anchor_offset in range(anchor_range):
        rows = rank_order[
            ((pivot >= anchor_offset) & (pivot - anchor_offset < window_counts))[
                rank_order
            ]
        ]
        content_ids = (
            assign_prefix_ids(*backward, anchor_offset) * (len(candidates) + 1)
            + assign_prefix_ids(*forward, width - anchor_offset)
        )[rows]
        # Dictionary encoding assigns ids in order of first appearance, so each new id marks its earliest excerpt.
        content_ids = pa.array(content_ids).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
        window_idx = (candidates[rows], pivot[rows] - anchor_offset)
        is_duplicate[window_idx], is_first_seen[window_idx] = (
            rank[rows] > rank[rows[is_first]][content_ids],
            is_first,
        )
    return is_duplicate, is_first_seen


def _extract_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return `depth` bytes from each start offset, zero-padded beyond the corresponding length."""
    suffixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, depth)), depth
    )[starts]
    return suffixes * (np.arange(depth) < lengths[:, None])


def _first_and_last_true(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return mask.argmax(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)
