"""Queries that run each operator with default settings on the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.llm import (
    fertility,
    line_runs,
    merkle,
    packing,
    piece_lattice,
    repeated_spans,
    secret_labels,
    secret_scan,
    simhash,
    token_alignment,
    toxicity,
    training_shards,
    url_templates,
)
from tallygate.llm.corpus import read_documents, read_labels, read_pages
from tallygate.llm.learning import HOLDOUT_CONDITION
from tallygate.llm.url_templates import SiteRule
from tallygate.sinks.folders import Folder

# Manual allow/block rules for the sites in the sample data. These override the learned templates.
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = piece_lattice.encode(read_documents(spark, data_dir))
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "lossless"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the `held_out` labels."""
    return toxicity.score(
        read_documents(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(terms) AS n_terms",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility metrics and quality filter result."""
    return fertility.evaluate_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *fertility.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *fertility.RULES,
        "array_join(out_of_band, ',') AS out_of_band",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document by removing runs of lines that appear earlier in the corpus."""
    return line_runs.remove_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "text", "n_lines", "n_removed", "bigint(size(removed)) AS n_runs"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards in training order, then read them back as one row per sequence."""
    out_dir = out_dir or Folder.scratch(spark).uri
    training_shards.write_shards(read_documents(spark, data_dir), out_dir)
    return training_shards.read_shards(spark, out_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes and return per-document counts and a hash of the remaining text."""
    return repeated_spans.remove_repeated_spans(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    return summarize_pieces(packing.pack_documents(read_documents(spark, data_dir)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as `kind:start:end`, with counts and a hash of rule-based findings."""

    def format_findings(findings: str) -> str:
        return f"array_join(transform({findings}, f -> concat_ws(':', f.kind, string(f.start), string(f.end))), ',')"

    docs = read_documents(spark, data_dir)
    rule_findings = format_findings("filter(findings, f -> f.kind <> 'model')")
    return secret_scan.scan_secrets(
        docs, secret_scan.train_detector(secret_labels.label_findings(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.RULES
        ),
        f"sha2({rule_findings}, 256) AS base_sha256",
        f"{format_findings('findings')} AS spans",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens and score the alignment links by frequency."""
    aligned = token_alignment.align_tokens(read_documents(spark, data_dir))
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    return token_alignment.score_links(
        aligned.selectExpr("* EXCEPT (groups)", digest_expr)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the site rules, falling back to the labels of pages with the same path template."""
    pages = read_pages(spark, data_dir)
    tree = url_templates.learn_templates(
        url_templates.label_by_document(pages, read_labels(spark, data_dir))
    )
    return url_templates.classify_urls(pages, tree, SITE_RULES)


def copy_verdicts(docs: DataFrame) -> DataFrame:
    """Verify each document's `copy` against the manifest of the originals, and include a hash of the Merkle proof."""
    sibling_hashes = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return merkle.verify_copies(docs).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({sibling_hashes}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labels in `data_dir`, excluding the holdout set."""
    train_labels = read_labels(spark, data_dir).filter(f"NOT ({HOLDOUT_CONDITION})")
    return toxicity.learn_lexicon(
        read_documents(spark, data_dir), train_labels, prior=toxicity.PRIOR_WEIGHTS
    )


def summarize_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32, computed over the ids as 32-bit integers."""
    return packing.widen_token_ids(pieces).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
