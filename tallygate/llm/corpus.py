"""The corpus tables, the identity of a document and batched passes over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygate.functions.sql import to_named_columns
from tallygate.llm import arrays
from tallygate.operators.distributed.joins import BROADCAST_IDS, skew_join
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.session import materialize
from tallygate.sources.tables import table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# A task works on this much text at a time, which bounds its memory whatever the size of Spark's batches.
CHUNK_BYTES = 2 << 20

# The two numbers that tell documents apart and put them in order.
ROW_KEY_COLUMNS = ("id", "tie")
_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table, with a share for every core."""
    schema = ", ".join(f"{name} {kind}" for name, kind in DOCUMENTS_SCHEMA.items())
    return ensure_parallelism(
        spark.read.schema(schema).parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `labels` table, which covers some of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `pages` table of raw web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def with_row_key(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each row as `IDENTITY`, its `text` and a struct `kept`, in which no name can clash with a working column."""
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {_MAX_ID}) AS id",
        "xxhash64(coalesce(text, ''), doc_id IS NULL) AS tie",
        "string(text) AS text",
        f"struct({', '.join(f'`{name}`' for name in keep)}) AS kept",
    )


def exclude_columns(names: Sequence[str], *replaced: str) -> list[str]:
    """The column names that are not about to be `replaced`."""
    return [name for name in names if name.lower() not in replaced]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of a task in bounded chunks, each with its `text` column, in which nulls are empty."""
    for batch in filter(len, batches):
        texts = batch["text"].fill_null("")
        for rows in arrays.iter_chunk_slices(
            arrays.to_byte_buffer(texts)[1], chunk_bytes
        ):
            yield batch[rows], texts[rows].cast(pa.string())


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for `work` that yields plain columns, which are converted to the types of `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def convert(column: Sequence, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(map(convert, columns, fields)), schema=fields)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame,
    measure: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The columns in `keep` and those that `measure` derives from the texts. Broken UTF-8 is read as U+FFFD."""
    added = StructType.fromDDL(schema)
    kept = exclude_columns(keep, *added.names)
    source = docs.selectExpr(
        *(f"`{name}`" for name in exclude_columns(kept, "text")),
        "make_valid_utf8(text) AS text",
    )

    def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, texts in iter_text_chunks(batches, chunk_bytes):
            yield [*(rows[name] for name in kept), *measure(texts)]

    return map_batches(
        source,
        measure_texts,
        StructType([*(source.schema[name] for name in kept), *added]),
    )


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add to `identified` documents the union of their `(id, tie, start, end)` spans, as `starts` and `ends`.

    Both arrays ascend and describe maximal runs with exclusive ends. The runs are counted, and broadcast
    only if they are few.
    """
    bounds = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        *to_named_columns(
            starts="sort_array(collect_list(start))",
            ends="sort_array(collect_list(end))",
        )
    )
    runs = materialize(
        bounds.selectExpr(
            *ROW_KEY_COLUMNS,
            "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS starts",
            "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop) AS ends",
        )
    )
    few = runs.selectExpr("coalesce(sum(size(starts)), 0)").first()[0] <= BROADCAST_IDS
    return skew_join(
        docs, runs.hint("broadcast" if few else "merge"), ROW_KEY_COLUMNS, "left"
    ).selectExpr(
        *docs.columns,
        "coalesce(starts, array()) AS starts",
        "coalesce(ends, array()) AS ends",
    )
