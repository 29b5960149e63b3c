"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full windows and one remainder. Pieces of equal length are interchangeable, so planning
only needs the length histogram, which has at most `capacity` entries for any corpus. Starting from the longest
remaining piece, a bitset subset-sum finds the multiset of lengths that best fills the window, and that pattern is
repeated while enough pieces remain. Spark then indexes the pieces of each length and joins them to their placements.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tallygate.functions.sql import literal, to_named_columns
from tallygate.llm import arrays, vocabularies
from tallygate.llm.corpus import CHUNK_BYTES, map_batches, iter_text_chunks
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.sinks.folders import stored

CAPACITY = 1024
_PIECES_PER_BUCKET = 256


class Placement(NamedTuple):
    """Assignment of `count` pieces of size `length`, indexed from `first`, to consecutive sequences from `sequence_id`.

    For each piece, the first `skip` token ids are skipped and the next `take` are written at `offset`.
    """

    length: int
    first: int
    count: int
    skip: int
    take: int
    sequence_id: int
    offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_slack: float = 0.01,
    tokenizer: str = vocabularies.BYTE_BPE_FILE,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, and `ids` as little-endian bytes (two per id if the vocabulary fits, otherwise four). If
    the best fit leaves more than the fraction `max_slack` of a sequence empty, another piece is split to fill it.
    With `max_slack=1`, a document that fits in one sequence is never split.

    Every row is packed and terminated with `eos_id`, including duplicates and rows with a null id or null or empty
    text. The result is independent of input partitioning.
    """
    spark = docs.sparkSession
    pieces = stored(_split_documents(docs, capacity, tokenizer, eos_id))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(
        list(plan_sequences(histogram, capacity, int(max_slack * capacity))), np.int64
    )
    columns = plan.reshape(-1, len(Placement._fields)).T
    placements = spark.createDataFrame(pa.table(list(columns), names=Placement._fields))
    joined = _index_pieces(pieces, histogram).join(broadcast(placements), "length")
    bytes_per_id = "(octet_length(ids) DIV length)"
    return joined.filter("number >= first AND number < first + count").selectExpr(
        "doc_id",
        "start + skip AS start",
        "take AS length",
        "doc_tokens",
        "sequence_id + number - first AS sequence_id",
        "offset",
        f"substring(ids, int(skip * {bytes_per_id}) + 1, int(take * {bytes_per_id})) AS ids",
    )


def widen_token_ids(pieces: DataFrame) -> DataFrame:
    """Convert the `ids` column returned by `pack_documents` to four bytes per token id."""

    def widen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            for chunk in arrays.iter_chunk_slices(
                arrays.to_byte_buffer(batch["ids"])[1], CHUNK_BYTES
            ):
                rows = batch[chunk]
                widened = arrays.to_binary_array(
                    _ids(rows).astype("<u4"),
                    arrays.sizes_to_offsets(rows["length"].to_numpy()),
                )
                yield [
                    widened if name == "ids" else rows[name]
                    for name in rows.schema.names
                ]

    return map_batches(pieces, widen_batches, pieces.schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Returns `sequence_id`, `ids`, and the piece `lengths` for attention masks. A sequence is padded to `capacity`
    unless its length is a power of two, which is treated as a separate batch shape.
    """

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, group_offsets in arrays.rebatch_by_group(batches, "sequence_id"):
            n_tokens = np.add.reduceat(rows["length"].to_numpy(), group_offsets[:-1])
            offsets = arrays.sizes_to_offsets(
                np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
            )
            ids = np.insert(
                _ids(rows),
                np.repeat(np.cumsum(n_tokens), np.diff(offsets) - n_tokens),
                pad_id,
            )
            lengths = arrays.to_list_array(rows["length"], group_offsets)
            yield [
                rows["sequence_id"].take(group_offsets[:-1]),
                arrays.to_list_array(ids, offsets),
                lengths,
            ]

    sorted_pieces = pieces.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    schema = "sequence_id bigint, ids array<int>, lengths array<int>"
    return map_batches(
        sorted_pieces.select("sequence_id", "length", "ids"), concat_pieces, schema
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_gap: int
) -> Iterator[Placement]:
    """Yield placements for all pieces in the length histogram. Only the last sequence's gap may exceed `max_gap`."""
    pool, sequence_id = _PiecePool(histogram), 0
    while pool.counts:
        longest = max(pool.counts)
        pattern = solve_subset_sum(
            {**pool.counts, longest: pool.counts[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        parts = [
            (length, length) for length in sorted(pattern.elements(), reverse=True)
        ]
        if (gap := capacity - sum(pattern.elements())) > max_gap:
            if available := [
                length
                for length, count in pool.counts.items()
                if count > pattern[length]
            ]:
                parts.append((max(available), gap))
                pattern[max(available)] += 1
        repeats = min(pool.counts[length] // count for length, count in pattern.items())
        offset = 0
        for length, take in parts:
            yield from pool.draw(length, take, repeats, sequence_id, offset)
            offset += take
        sequence_id += repeats


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths from `counts` with the largest sum not exceeding `max_sum`.

    Bit s of `reachable` is set if some subset sums to s. Long pieces are tried first, and backtracking selects a
    length only if the sum is unreachable without it, which saves short pieces for filling small gaps.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length in sorted(
        (length for length in counts if length <= max_sum), reverse=True
    ):
        if reachable >> max_sum:
            break
        steps.append((length, reachable))
        for _ in range(min(counts[length], max_sum // length)):
            reachable |= reachable << length & mask
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


class _PiecePool:
    """Pieces with unassigned tokens, stored as `(length, first, count)` ranges keyed by remaining length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self._lots = defaultdict(
            deque,
            {
                length: deque([(length, 0, count)])
                for length, count in histogram.items()
            },
        )

    def draw(
        self, remaining: int, take: int, n_pieces: int, sequence_id: int, offset: int
    ) -> Iterator[Placement]:
        """Assign `take` tokens from each of `n_pieces` pieces with `remaining` tokens, and requeue any remainders."""
        self.counts[remaining] -= n_pieces
        if not self.counts[remaining]:
            del self.counts[remaining]
        while n_pieces:
            length, first, count = self._lots[remaining].popleft()
            used = min(count, n_pieces)
            if used < count:
                self._lots[remaining].appendleft((length, first + used, count - used))
            if take < remaining:
                self._lots[remaining - take].append((length, first, used))
                self.counts[remaining - take] = (
                    self.counts.get(remaining - take, 0) + used
                )
            yield Placement(
                length, first, used, length - remaining, take, sequence_id, offset
            )
            n_pieces = n_pieces - used
            sequence_id = sequence_id + used


def _split_documents(
    docs: DataFrame, capacity: int, tokenizer: str, eos_id: int
) -> DataFrame:
    """Tokenize and split each document into full windows and a remainder. `order` is a hash for shuffling pieces."""
    get_tokenizer = vocabularies.share(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, texts in iter_text_chunks(batches, vocabularies.ENCODING_CHUNK_BYTES):
            ids, offsets = vocabularies.append_eos_token(
                *get_tokenizer().encode(texts), eos_id
            )
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(rows)), n_pieces)
            start = arrays.ranges(0 * n_pieces, n_pieces) * capacity
            bounds = np.append(offsets[row] + start, len(ids))
            yield [
                rows["doc_id"].take(row),
                start,
                np.diff(bounds),
                n_tokens[row],
                arrays.to_binary_array(ids, bounds),
            ]

    texts = docs.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    piece_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    pieces = map_batches(
        texts, tokenize_and_split, StructType([texts.schema["doc_id"], *piece_fields])
    )
    return pieces.selectExpr("*", "xxhash64(doc_id, start, doc_tokens, ids) AS order")


def _index_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based index `number` within each length. Frequent lengths are split into buckets to avoid skew."""
    n_buckets = [
        histogram.get(length, 0) // _PIECES_PER_BUCKET + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    bucketed = pieces.selectExpr(
        "*", f"pmod(order, {literal(n_buckets)}[int(length)]) AS lane"
    )
    sizes = bucketed.groupBy("length", "lane").agg(*to_named_columns(size="count(*)"))
    offsets = with_running_aggregates(
        sizes, ["length"], ["lane"], before=Earlier("sum", "size")
    ).drop("size")
    row_number = (
        "row_number() OVER (PARTITION BY length, lane ORDER BY order, doc_id, start)"
    )
    index_expr = f"coalesce(before, 0) + {row_number} - 1 AS number"
    return bucketed.join(offsets, ["length", "lane"]).selectExpr(
        *pieces.columns, index_expr
    )


def _ids(pieces: pa.RecordBatch) -> np.ndarray:
    data, _ = arrays.to_byte_buffer(pieces["ids"])
    return data.view(f"<u{len(data) // pieces['length'].to_numpy().sum()}")
