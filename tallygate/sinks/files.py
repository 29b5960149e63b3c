"""Write files that need exact names, such as an upload or a run's CSV. Spark's writers generate their own names.

Writes are idempotent and atomic: a retried task writes the same bytes to the same path, and no partial file appears.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECEIPTS_PER_BATCH = 256
_CHUNK_BYTES = 4 << 20


class StorageError(RuntimeError):
    """Raised when a storage read fails. This does not imply the file is invalid, so the task must be retried."""


class StoredFile(AbstractContextManager):
    """Random-access reader for a file too large to fit in a row. Iteration yields the remaining bytes in chunks."""

    def __init__(self, source: str):
        fs, path = resolve_file_system(source)
        self._source = source
        self._stream = fs.open_input_file(path)
        self.seek, self.seekable, self.tell = (
            self._stream.seek,
            self._stream.seekable,
            self._stream.tell,
        )

    def read(self, size: int = -1) -> bytes:
        """Read up to `size` bytes, or all remaining bytes if `size` is negative."""
        try:
            return self._stream.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(f"Could not read {self._source}") from error

    def __iter__(self) -> Iterator[bytes]:
        while chunk := self.read(_CHUNK_BYTES):
            yield chunk

    def __exit__(self, *_) -> None:
        self._stream.close()


def store_files(chunks_df: DataFrame, root: str) -> DataFrame:
    """Lazily write the `content` of consecutive rows with the same `path` to that file under `root`.

    If a file's only row specifies a `source`, it is streamed from that location instead, with no size limit.
    Returns one row per file: its first row without `content`, plus the `size_bytes` and `sha256` of the written data.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for write_results in itertools.batched(
            _write(root, batches), _RECEIPTS_PER_BATCH
        ):
            metadata_rows, sizes, digests = zip(*write_results)
            result_batch = pa.concat_batches(metadata_rows).append_column(
                "size_bytes", pa.array(sizes)
            )
            yield result_batch.append_column("sha256", pa.array(digests))

    return chunks_df.mapInArrow(
        write_partition,
        chunks_df.selectExpr(
            "* EXCEPT (content)", "0L AS size_bytes", "'' AS sha256"
        ).schema,
    )


def resolve_file_system(root: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, int, str]]:
    fs, base_dir = resolve_file_system(root)
    attempt_id = uuid.uuid4().hex
    for path, chunks in itertools.groupby(_iter_file_chunks(batches), itemgetter(0)):
        parent_dir = posixpath.dirname(f"{base_dir}/{path}")
        digest = hashlib.sha256()
        metadata_rows = []
        fs.create_dir(parent_dir)
        with fs.open_output_stream(
            f"{parent_dir}/.{attempt_id}", compression=None
        ) as stream:
            for _, row, data in chunks:
                metadata_rows = metadata_rows or [row]
                stream.write(data)
                digest.update(data)
            size = stream.tell()
        fs.move(f"{parent_dir}/.{attempt_id}", f"{base_dir}/{path}")
        yield metadata_rows[0], size, digest.hexdigest()


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch, pa.Buffer | bytes]]:
    """Yield (path, first row, concatenated content) per run of same-path rows in a batch, then any `source` chunks."""
    for batch in filter(len, batches):
        content = batch["content"].cast(pa.large_binary())
        metadata = batch.drop_columns("content")
        _, offsets, data = content.buffers()
        offsets = np.frombuffer(offsets, np.int64)[content.offset :].tolist()
        path_runs = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            path_runs.values.to_pylist(),
            itertools.pairwise([0, *path_runs.run_ends.to_pylist()]),
        ):
            row = metadata[start : start + 1]
            yield path, row, (data or b"")[offsets[start] : offsets[end]]
            if "source" in row.column_names and (source := row["source"][0].as_py()):
                with StoredFile(source) as source_file:
                    yield from ((path, row, chunk) for chunk in source_file)
