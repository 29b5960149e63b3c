"""Write and read token shards in pre-shuffled training order.

Documents are tokenized into a single stream, which is split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot (its position in training order) without a lookup table or a global sort.
Each slot range is one partition, written as one file of fixed-size records, so a trainer can read sequentially and
resume from any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallygate.functions.sql import literal, to_named_columns
from tallygate.llm import arrays, vocabularies
from tallygate.llm.corpus import (
    CHUNK_BYTES,
    ROW_KEY_COLUMNS,
    with_row_key,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from tallygate.sinks.files import resolve_file_system
from tallygate.sinks.folders import Folder, stored

MANIFEST_FILE = "manifest.json"

# Documents are ordered in the stream by a keyed hash, whose leading bits split them into evenly sized buckets.
_STREAM_SORT_KEYS = ("draw", *ROW_KEY_COLUMNS)
_BUCKET_BITS = 12
_PARTITION_MISMATCH_MESSAGE = (
    "The documents changed their partitions between counting and encoding."
)


class Permutation:
    """A keyed bijection of `range(size)`.

    A Feistel network permutes a domain rounded up to the next even power of two. Out-of-range values are permuted again
    until they are in range (cycle walking; Black and Rogaway, 2002), which takes at most four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Map sequence ids to slots."""
        return self._walk(values, self._keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Map slots back to sequence ids."""
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values, pending, mask = (
            values.astype(np.uint64),
            np.arange(len(values)),
            (1 << self._half) - 1,
        )
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ arrays.splitmix64(right ^ key) & mask
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


class ShardLayout(NamedTuple):
    """Metadata needed to read the shards. Each record contains only `sequence_length` ids of NumPy dtype `id_type`."""

    tokens: int
    id_type: str
    sequence_length: int
    sequences_per_shard: int
    key: str
    end_id: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def shard_name(shard: int) -> str:
    """Return the file name of the shard that starts at slot `shard * sequences_per_shard`."""
    return f"shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    out_dir: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    tokenizer: str = vocabularies.BYTE_BPE_FILE,
    end_id: int = 50256,
) -> ShardLayout:
    """Tokenize `docs` and write the shards to `out_dir`, using `key` as the shuffle seed.

    Every row, including duplicates and null texts, contributes its token ids followed by `end_id`. Only the stream's
    last sequence is padded, also with `end_id`. Documents are ordered by a hash of key, id and text, so the same rows
    and key produce identical bytes regardless of input order or partitioning. Empty input produces only a manifest.

    The texts are read twice, once to count tokens and once to encode, so tokens reach disk only in the shuffle and in
    the shards. If the partitioning changes between passes, as it does after a sort, this is detected before any shard
    is written and the write is retried from a stored copy of the input. Each shard is written atomically and the
    manifest is written last. A directory without a manifest is incomplete and can be rewritten; one with a manifest
    raises `FileExistsError`.
    """
    spark = docs.sparkSession
    folder = Folder(spark, out_dir)
    if folder.holds(MANIFEST_FILE):
        raise FileExistsError(f"{folder.uri} already holds finished shards.")
    vocabulary = vocabularies.share(spark, tokenizer)
    texts = with_row_key(docs).selectExpr(
        f"xxhash64({literal(key)}, id, tie) AS draw", *ROW_KEY_COLUMNS, "text"
    )

    def write(source: DataFrame) -> ShardLayout:
        offsets_uri = f"{Folder.scratch(spark).uri}/places"
        total_tokens = _write_document_offsets(source, vocabulary, offsets_uri)
        layout = ShardLayout(
            total_tokens,
            vocabulary().id_type.str,
            sequence_length,
            sequences_per_shard,
            key,
            end_id,
        )
        if layout.tokens:
            _write_shard_files(
                _assign_slots(source, vocabulary, offsets_uri, layout),
                folder.uri,
                layout,
            )
        return layout

    try:
        layout = write(texts)
    except PythonException as error:
        if _PARTITION_MISMATCH_MESSAGE not in str(error):
            raise
        layout = write(stored(texts))
    folder.write_text(MANIFEST_FILE, json.dumps(layout._asdict()))
    return layout


def read_shards(spark: SparkSession, shard_dir: str, first_slot: int = 0) -> DataFrame:
    """Read the stored sequences in training order, starting at `first_slot`.

    Columns: `slot`, `shard`, `byte_offset` within the shard file, `sequence_id` (position in the unshuffled stream),
    `n_tokens` (excluding padding), and `ids` (the record's raw bytes).
    """
    folder = Folder(spark, shard_dir)
    layout = ShardLayout(**json.loads(folder.read_text(MANIFEST_FILE)))
    uri = folder.uri

    def read_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in itertools.chain.from_iterable(
            batch["id"].tolist() for batch in batches
        ):
            yield from _read_shard(uri, layout, shard, first_slot)

    return map_batches(
        spark.range(
            min(first_slot // layout.sequences_per_shard, layout.shards), layout.shards
        ),
        read_slots,
        "slot bigint, shard bigint, byte_offset bigint, sequence_id bigint, n_tokens bigint, ids binary",
    )


def _write_document_offsets(
    texts: DataFrame,
    vocabulary: Callable[[], vocabularies.Vocabulary],
    offsets_uri: str,
) -> int:
    """Write each document's start offset in the token stream and return the total token count.

    The table is partitioned by input partition id, so each encoding task reads its own offsets directly and the
    texts do not need to be shuffled for a join.
    """

    def count_tokens(chunk: pa.Array) -> list:
        return [vocabulary().count(chunk) + 1]

    token_counts = map_texts(
        texts,
        count_tokens,
        "tokens bigint",
        _STREAM_SORT_KEYS,
        vocabularies.ENCODING_CHUNK_BYTES,
    )
    bucket_expr = f"shiftright(draw, {64 - _BUCKET_BITS})"
    doc_sizes = stored(
        token_counts.selectExpr(
            "*", "spark_partition_id() AS part", f"{bucket_expr} AS lane"
        )
    )
    bucket_sizes = (
        doc_sizes.groupBy("lane")
        .agg(*to_named_columns(tokens="sum(tokens)"))
        .toArrow()
        .sort_by("lane")
    )
    bucket_offsets = arrays.sizes_to_offsets(bucket_sizes["tokens"].to_numpy())
    bucket_starts = texts.sparkSession.createDataFrame(
        pa.table({"lane": bucket_sizes["lane"], "lane_start": bucket_offsets[:-1]})
    )
    running_total_expr = f"sum(tokens) OVER (PARTITION BY lane ORDER BY {', '.join(_STREAM_SORT_KEYS)}, part ROWS UNBOUNDED PRECEDING)"
    doc_offsets = doc_sizes.join(broadcast(bucket_starts), "lane").selectExpr(
        "part", "draw", "tokens", f"lane_start + {running_total_expr} - tokens AS start"
    )
    doc_offsets.repartition("part").write.parquet(offsets_uri, partitionBy="part")
    return int(bucket_offsets[-1])


def _assign_slots(
    texts: DataFrame,
    vocabulary: Callable[[], vocabularies.Vocabulary],
    offsets_uri: str,
    layout: ShardLayout,
) -> DataFrame:
    """Return the token stream as `(slot, offset, ids)` rows, splitting documents at sequence boundaries."""
    seq_len = layout.sequence_length

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        permutation = Permutation(layout.sequences, layout.key)
        unclaimed_offsets = _read_partition_offsets(offsets_uri)
        for rows, chunk in iter_text_chunks(batches, vocabularies.ENCODING_CHUNK_BYTES):
            ids, offsets = vocabularies.append_eos_token(
                *vocabulary().encode(chunk), layout.end_id
            )
            token_counts = np.diff(offsets)
            doc_starts = _claim_offsets(
                unclaimed_offsets, rows["draw"].tolist(), token_counts.tolist()
            )
            segment_counts = (
                (doc_starts + token_counts - 1) // seq_len - doc_starts // seq_len + 1
            )
            row_indices = np.repeat(np.arange(len(rows)), segment_counts)
            sequence_ids = arrays.ranges(doc_starts // seq_len, segment_counts)
            stream_positions = np.maximum(
                sequence_ids * seq_len, doc_starts[row_indices]
            )
            segment_offsets = np.append(
                offsets[row_indices] + stream_positions - doc_starts[row_indices],
                len(ids),
            )
            yield [
                permutation.forward(sequence_ids),
                stream_positions % seq_len,
                arrays.to_binary_array(ids, segment_offsets),
            ]
            if layout.tokens % seq_len and layout.tokens in doc_starts + token_counts:
                padded_slot = permutation.forward(np.array([layout.sequences - 1]))
                padding = np.full(-layout.tokens % seq_len, layout.end_id, ids.dtype)
                yield [padded_slot, [layout.tokens % seq_len], [padding.tobytes()]]

    sanitized_texts = texts.selectExpr("draw", "make_valid_utf8(text) AS text")
    return map_batches(
        sanitized_texts, assign_slots, "slot bigint, offset int, ids binary"
    )


def _read_partition_offsets(offsets_uri: str) -> dict[tuple[int, int], list[int]]:
    """Read this partition's document start offsets, keyed by sort hash and token count. Duplicate rows share a key."""
    fs, folder = resolve_file_system(offsets_uri)
    partition_dir = f"{folder}/part={TaskContext.get().partitionId()}"
    doc_offsets = defaultdict(list)
    for file in fs.get_file_info(FileSelector(partition_dir, allow_not_found=True)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=fs) as reader:
                table = reader.read(use_threads=False)
            for sort_hash, token_count, start in zip(
                *(
                    table[name].to_numpy().tolist()
                    for name in ("draw", "tokens", "start")
                )
            ):
                doc_offsets[sort_hash, token_count].append(start)
    return doc_offsets


def _claim_offsets(
    unclaimed_offsets: dict[tuple[int, int], list[int]],
    sort_hashes: list[int],
    token_counts: list[int],
) -> np.ndarray:
    """Pop one start offset from `unclaimed_offsets` for each document."""
    try:
        return np.array(
            [
                unclaimed_offsets[doc_key].pop()
                for doc_key in zip(sort_hashes, token_counts)
            ],
            np.int64,
        )
    except LookupError:
        raise RuntimeError(_PARTITION_MISMATCH_MESSAGE) from None


def _write_shard_files(segments: DataFrame, uri: str, layout: ShardLayout) -> None:
    """Write one shard per task. Slots are contiguous, so partition boundaries are known without sampling."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, folder = resolve_file_system(uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            size = sum(
                file.write(arrays.to_byte_buffer(batch["ids"])[0]) for batch in batches
            )
        fs.move(temp_path, f"{folder}/{shard_name(TaskContext.get().partitionId())}")
        yield [[size]]

    partitioned = segments.repartitionById(
        layout.shards, expr(f"int(slot DIV {layout.sequences_per_shard:d})")
    )
    shard_sizes = map_batches(
        partitioned.sortWithinPartitions("slot", "offset").select("ids"),
        write_shard,
        "size bigint",
    )
    if (
        bytes_written := shard_sizes.selectExpr("sum(size)").first()[0]
    ) != layout.sequences * layout.stride:
        raise RuntimeError(f"{bytes_written} bytes were written for {layout}.")


def _read_shard(
    uri: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[list]:
    fs, folder = resolve_file_system(uri)
    permutation = Permutation(layout.sequences, layout.key)
    batch_size = max(1, CHUNK_BYTES // layout.stride)
    shard_start = shard * layout.sequences_per_shard
    shard_end = min(shard_start + layout.sequences_per_shard, layout.sequences)
    with fs.open_input_file(f"{folder}/{shard_name(shard)}") as file:
        if file.size() != (shard_end - shard_start) * layout.stride:
            raise OSError(
                f"{shard_name(shard)} does not have the size that the manifest implies."
            )
        for batch_start in range(max(shard_start, first_slot), shard_end, batch_size):
            slots = np.arange(batch_start, min(batch_start + batch_size, shard_end))
            byte_offsets, sequence_ids = (
                slots - shard_start
            ) * layout.stride, permutation.backward(slots)
            records = np.frombuffer(
                file.read_at(len(slots) * layout.stride, byte_offsets[0]), np.uint8
            )
            token_counts = np.minimum(
                layout.tokens - sequence_ids * layout.sequence_length,
                layout.sequence_length,
            )
            ids = arrays.to_binary_array(
                records, np.arange(len(slots) + 1) * layout.stride
            )
            yield [
                slots,
                np.full(len(slots), shard),
                byte_offsets,
                sequence_ids,
                token_counts,
                ids,
            ]
