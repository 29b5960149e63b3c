"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Two fingerprints within the Hamming radius differ in at most that many blocks, so they share a bucket in at least
one table (Manku, Jain and Das Sarma, 2007) and no match is missed. Within a task, fingerprints are stored as
64 bit planes, so one machine word holds the same bit of 64 fingerprints. Carry-save adders compute 64 distances
in parallel, and a word is pruned as soon as all of them exceed the radius.

Fingerprints are deduplicated before comparison. Large buckets are split into tiles across tasks, and each task
emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallygate.functions.sql import to_named_columns
from tallygate.llm import arrays
from tallygate.llm.corpus import ROW_KEY_COLUMNS, with_row_key, map_batches, map_texts
from tallygate.operators.distributed.graphs import connected_components, merge_trees
from tallygate.operators.distributed.joins import (
    BROADCAST_IDS,
    broadcast_if_small,
    skew_join,
)
from tallygate.session import materialize

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 2048

_MAX_TABLES = 256
_BIT_PLANES_PER_STEP = 8
_WORDS_PER_PASS = 1 << 14
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_TILE_KEYS = ("mask", "bucket", "low", "high")


def fingerprint(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each text's 64-bit SimHash `fingerprint`: the bits set in more than half of its word shingle hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` is treated as a single shingle. Null text
    and text with no words have fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> list:
        hashes, offsets = arrays.shingle_hashes(pc.ascii_lower(texts), shingle_words)
        bin_offsets = arrays.offsets_to_row_indices(offsets) * 256
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in _bytes(hashes).T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_BITS for histogram in histograms]
        )
        return [
            np.packbits(
                2 * bit_counts > np.diff(offsets)[:, None], bitorder="little"
            ).view("<i8")
        ]

    return map_texts(docs, compute_simhash, "fingerprint bigint", keep)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, including duplicate rows.

    Fingerprints are connected if they differ in at most `radius` bits. `component_id` is the minimum id in the
    connected component and is null only if all its ids are null. Texts with no words are matched like any others.
    `tile_size` limits the number of fingerprints compared in one group and does not affect the result.
    """
    components = _with_components(
        materialize(fingerprint(docs, shingle_words)), radius, tile_size
    )
    component_ids = components.groupBy("component").agg(
        *to_named_columns(component_id="min(doc_id)")
    )
    return skew_join(components, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one copy of the earliest document in each `find_near_duplicate_groups` group, with all columns."""
    keyed_docs = with_row_key(docs, docs.columns)
    components = _with_components(
        materialize(fingerprint(keyed_docs, shingle_words, ROW_KEY_COLUMNS)),
        radius,
        tile_size,
    )
    doc_counts = components.groupBy("component", *ROW_KEY_COLUMNS).agg(
        *to_named_columns(deliveries="count(*)")
    )
    earliest = components.groupBy("component").agg(
        *to_named_columns(earliest="min(struct(id, tie))")
    )
    flagged = skew_join(doc_counts, earliest, "component").selectExpr(
        "*", "struct(id, tie) = earliest AS stays"
    )
    duplicate_keys = materialize(
        flagged.filter("NOT stays OR deliveries > 1").select(*ROW_KEY_COLUMNS, "stays")
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return skew_join(
            keyed_docs.drop("text"),
            broadcast_if_small(keys.drop("stays"), BROADCAST_IDS),
            ROW_KEY_COLUMNS,
            how,
        )

    redelivered = filter_by_keys(duplicate_keys.filter("stays"), "left_semi").groupBy(
        *ROW_KEY_COLUMNS
    )
    deduplicated = redelivered.agg(
        *to_named_columns(kept="min_by(kept, xxhash64(to_json(kept)))")
    )
    return (
        filter_by_keys(duplicate_keys, "left_anti")
        .unionByName(deduplicated)
        .select("kept.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all distinct `fingerprint` pairs within `radius`."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be between 0 and {BITS - 1}.")
    deduplicated = materialize(fingerprints.select("fingerprint").distinct())
    masks = ", ".join(
        f"{mask}L" for mask in _table_masks(deduplicated.count(), radius, tile_size)
    )
    tables = deduplicated.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    buckets = tables.selectExpr("*", "fingerprint & mask AS bucket")
    salt_counts = buckets.groupBy("mask", "bucket").agg(
        *to_named_columns(parts=f"int(ceil(count(*) / {tile_size:d}))")
    )
    salted = skew_join(
        buckets,
        broadcast_if_small(salt_counts.filter("parts > 1")),
        ["mask", "bucket"],
        "left",
    ).selectExpr(
        *buckets.columns,
        "pmod(hash(fingerprint), coalesce(parts, 1)) AS part",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS partner",
    )
    tiles = salted.selectExpr(
        *buckets.columns,
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
        "part",
    )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, group_offsets in arrays.rebatch_by_group(batches, *_TILE_KEYS):
            yield _build_spanning_forest(batch, group_offsets, radius)

    return map_batches(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "part"),
        build_tile_edges,
        "a bigint, b bigint",
    )


def _with_components(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Add a `component` column that identifies each connected component by one of its fingerprints."""
    labels = connected_components(
        find_spanning_edges(fingerprints, radius, tile_size).selectExpr(
            "0 AS scope", "a", "b"
        )
    )
    joined = skew_join(
        fingerprints, labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        joined.selectExpr(
            *fingerprints.columns, "coalesce(component, fingerprint) AS component"
        )
    )


def _table_masks(count: int, radius: int, tile_size: int) -> list[int]:
    """Return each table's bucket key bitmask. Larger inputs use more blocks so that a typical bucket fits in a tile."""
    num_blocks = radius + 1
    while (
        count >> BITS * (num_blocks - radius) // num_blocks > tile_size
        and math.comb(num_blocks + 1, radius) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(
    tiles: pa.RecordBatch, groups: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Return edges connecting each matched fingerprint in the tiles to the root of its tree."""
    signed, low, high, part = (
        tiles[name].to_numpy() for name in ("fingerprint", "low", "high", "part")
    )
    unsigned = signed.view(np.uint64)
    row_idx = np.arange(len(tiles))
    bits = np.unpackbits(
        _bytes(np.pad(unsigned, (0, -len(unsigned) % BITS))), axis=1, bitorder="little"
    )
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )

    # Compare each row with the later rows in its tile. If the tile pairs two parts, compare only across parts.
    part_offsets = arrays.run_offsets(arrays.offsets_to_row_indices(groups), part)
    starts = np.where(
        low == high, row_idx + 1, np.repeat(part_offsets[1:], np.diff(part_offsets))
    )
    ends = np.repeat(groups[1:], np.diff(groups))
    word_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)

    roots = row_idx.copy()
    for chunk in arrays.iter_chunk_slices(
        arrays.sizes_to_offsets(word_counts), _WORDS_PER_PASS
    ):
        query_idx = np.repeat(row_idx[chunk], word_counts[chunk])
        word_idx = arrays.ranges(starts[chunk] // BITS, word_counts[chunk])
        skip_low = np.maximum(starts[query_idx] - word_idx * BITS, 0).astype(np.uint64)
        skip_high = np.maximum((word_idx + 1) * BITS - ends[query_idx], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        matches, lane_masks = _match_within_radius(
            planes, unsigned[query_idx], word_idx, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(
            np.unpackbits(_bytes(lane_masks), axis=1, bitorder="little")
        )
        roots = merge_trees(
            roots,
            query_idx[matches[match_idx]],
            word_idx[matches[match_idx]] * BITS + lane_idx,
        )

    # Label each tree with its minimum fingerprint so that different tables emit mostly the same edges.
    min_fingerprints = signed.copy()
    np.minimum.at(min_fingerprints, roots, signed)
    has_edge = signed != min_fingerprints[roots]
    return [min_fingerprints[roots][has_edge], signed[has_edge]]


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    word: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the fingerprints selected by `lane_masks` in one word of the bit planes.

    Returns the indices of the (query, word) pairs with a match within `radius`, and their matching lane masks.
    """
    pair_idx = np.arange(len(queries))
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = (1 << radius.bit_length()) - 1 - radius
    counters = [
        np.full(len(pair_idx), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(radius.bit_length())
    ]
    for plane_batch in itertools.batched(range(BITS), _BIT_PLANES_PER_STEP):
        addends = [
            planes[plane][word] ^ -(queries >> plane & 1) for plane in plane_batch
        ]
        for bit, counter in enumerate(counters):
            carries = []
            for a, b in itertools.zip_longest(addends[::2], addends[1::2], fillvalue=0):
                partial_sum = a ^ b
                carries.append(a & b | partial_sum & counter)
                counter = counter ^ partial_sum
            counters[bit], addends = counter, carries
        lane_masks = lane_masks & ~np.bitwise_or.reduce(addends)
        active = np.flatnonzero(lane_masks)
        pair_idx, queries, word, lane_masks, *counters = (
            column[active]
            for column in (pair_idx, queries, word, lane_masks, *counters)
        )
    return pair_idx, lane_masks


def _bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)
