"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return the `documents` schema:
extra columns are dropped, and `n_chars` is recomputed when a stage modifies the text. Null ids, languages and
sources pass through, null text is treated as empty but stays null, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.llm import (
    line_runs,
    packing,
    secret_labels,
    secret_scan,
    simhash,
    toxicity,
)
from tallygate.llm.corpus import DOCUMENTS_SCHEMA, read_documents
from tallygate.llm.queries import learn_corpus_lexicon, summarize_pieces
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.sinks.folders import stored

COLUMNS = list(DOCUMENTS_SCHEMA)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using the lexicon learned from the labels in `sf_dir`."""
    scored_df = toxicity.score(
        ensure_parallelism(docs), learn_corpus_lexicon(spark, sf_dir), keep=COLUMNS
    )
    return scored_df.filter("score < 0.5").select(COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Rows are retained even if all their text is removed."""
    return _recompute_n_chars(
        line_runs.remove_repeated_lines(ensure_parallelism(docs), keep=COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(ensure_parallelism(docs.select(COLUMNS)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped."""
    docs = ensure_parallelism(docs)
    detector = secret_scan.train_detector(secret_labels.label_findings(docs))
    return _recompute_n_chars(secret_scan.redact(docs, detector, keep=COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return a summary of the packed pieces."""
    return summarize_pieces(packing.pack_documents(ensure_parallelism(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        *(
            "bigint(length(text)) AS n_chars" if name == "n_chars" else name
            for name in COLUMNS
        )
    )
