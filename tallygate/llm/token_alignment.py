"""Align two tokenizations of the same text for cross-vocabulary distillation.

An alignment group ends wherever both tokenizations have a token boundary at the same byte offset. Groups are found by
pointer jumping: each token points to the last token it overlaps in the other tokenization, and pointers are doubled
until they all reach the final token of their group. Within a group, each token from one tokenizer is *linked* to each
token from the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tallygate.functions.sql import to_named_columns
from tallygate.llm import arrays, vocabularies
from tallygate.llm.corpus import map_texts, exclude_columns
from tallygate.operators.distributed.joins import BROADCAST_IDS, skew_join
from tallygate.sinks.folders import stored

# A pair of ids is packed into one integer: the first id shifted left by this many bits, plus the second.
ID_BITS = 20

_ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, links array<bigint>"
_TOKEN_GROUPS_SCHEMA = "a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, group_ends array<int>"
_SCORE_EXPRESSIONS = {
    "n_links": "links",
    "n_best": "if(is_best, links, 0)",
    "count_sum": "links * documents",
}
# Separators in `groups`: between ids, between tokenizers, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, per-text offsets into them, and each token's group id."""

    ids: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray


class _Tokenizer:
    """A vocabulary with lookup tables that each task builds lazily."""

    def __init__(self, spark: SparkSession, name: str):
        tokenizer_cls = (
            vocabularies.ByteLevelBpeTokenizer
            if name.endswith(".json")
            else vocabularies.SentencePieceTokenizer
        )
        self._vocabulary = vocabularies.share(spark, name, tokenizer_cls)

    @cached_property
    def spellings(self) -> pa.Array:
        token_bytes = pa.array(self._vocabulary().spellings(), pa.binary())
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(
                f"A vocabulary may have {1 << ID_BITS} ids, not {len(token_bytes)}."
            )
        return token_bytes

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of every id as a decimal string, followed by each separator."""
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(len(self.spellings))
                for sep in _SEPARATORS
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Return each text's token ids and whether they decode back to the text with a prefix space."""
        ids, offsets = self._vocabulary().encode(texts)
        data, starts = arrays.to_byte_buffer(self.spellings.take(ids))
        expected = vocabularies.add_prefix_space(texts).cast(pa.binary())
        return arrays.to_list_array(ids.astype(np.int64), offsets), pc.equal(
            arrays.to_binary_array(data, starts[offsets]), expected
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(
            pc.binary_length(self.spellings).to_numpy()[ids], dtype=np.int64
        )


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str = vocabularies.BYTE_BPE_FILE,
    tokenizer_b: str = vocabularies.SENTENCEPIECE_FILE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and align the tokens without a shuffle.

    Returns `n_a`, `n_b`, `n_groups`, `groups` (ids formatted as `a1,a2|b1;a3|b2,b3`), `pairs` (distinct linked id
    pairs in ascending order) and `links` (the link count per pair). Special token strings are treated as plain text.
    Texts that are null, empty, or do not round-trip byte for byte through both tokenizers produce no tokens.
    """
    tokenizers = [
        _Tokenizer(docs.sparkSession, name) for name in (tokenizer_a, tokenizer_b)
    ]

    def align_texts(texts: pa.Array) -> list:
        a_batch, b_batch, text_group_offsets = _encode_and_group(tokenizers, texts)
        sizes = map(np.diff, (a_batch.offsets, b_batch.offsets, text_group_offsets))
        id_strings = max(
            tokenizers, key=lambda tokenizer: len(tokenizer.spellings)
        ).numerals
        return [
            *sizes,
            _format_groups(a_batch, b_batch, id_strings),
            *_count_links(a_batch, b_batch, text_group_offsets),
        ]

    return map_texts(docs, align_texts, _ALIGNMENT_SCHEMA, keep)


def group_tokens(
    docs: DataFrame,
    tokenizer_a: str = vocabularies.BYTE_BPE_FILE,
    tokenizer_b: str = vocabularies.SENTENCEPIECE_FILE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the same alignment as `align_tokens`, as arrays that training code can index, without a shuffle.

    `a_ids` and `b_ids` are the token ids, and `a_groups` and `b_groups` hold each token's zero-based group index within
    its text. `group_ends` holds each group's end offset in the text's UTF-8 bytes. A text without tokens gets empty
    arrays. Rows are processed independently, so document ids may be null or duplicated.
    """
    tokenizers = [
        _Tokenizer(docs.sparkSession, name) for name in (tokenizer_a, tokenizer_b)
    ]

    def group_texts(texts: pa.Array) -> list:
        a_batch, b_batch, text_group_offsets = _encode_and_group(tokenizers, texts)
        boundaries = np.append(0, tokenizers[0].ends(a_batch.ids))[
            arrays.run_offsets(a_batch.groups)
        ]
        # Subtract 1 for the prefix space, which is not part of the original text.
        group_ends = (
            boundaries[1:]
            - boundaries[
                text_group_offsets[arrays.offsets_to_row_indices(text_group_offsets)]
            ]
            - 1
        )
        ids = [
            arrays.to_list_array(batch.ids, batch.offsets)
            for batch in (a_batch, b_batch)
        ]
        groups = [
            arrays.to_list_array(
                batch.groups
                - text_group_offsets[arrays.offsets_to_row_indices(batch.offsets)],
                batch.offsets,
            )
            for batch in (a_batch, b_batch)
        ]
        return [*ids, *groups, arrays.to_list_array(group_ends, text_group_offsets)]

    return map_texts(docs, group_texts, _TOKEN_GROUPS_SCHEMA, keep)


def project_token_values(
    values_col: str,
    source_groups_col: str = "a_groups",
    target_groups_col: str = "b_groups",
) -> Column:
    """Project per-token values, such as teacher log-probabilities, onto the other tokenizer's tokens.

    Each group's sum is split evenly across its target tokens, preserving group and text totals. A null value yields
    NaN for its group. The result is null if any input array is null or there is not exactly one value per source token.
    """

    @arrow_udf("array<double>")
    def project_values(
        values: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        is_valid = pc.and_(
            pc.equal(values.value_lengths(), sources.value_lengths()),
            targets.is_valid(),
        ).fill_null(False)
        values, sources, targets = (
            rows.filter(is_valid) for rows in (values, sources, targets)
        )
        # A text has no more groups than tokens, so adding its token offset makes group ids unique across the batch.
        starts = arrays.sizes_to_offsets(sources.value_lengths().to_numpy())
        source_groups, target_groups = (
            starts[rows.value_parent_indices().to_numpy()] + rows.flatten().to_numpy()
            for rows in (sources, targets)
        )
        target_values = (
            np.bincount(source_groups, values.flatten().to_numpy(zero_copy_only=False))[
                target_groups
            ]
            / np.bincount(target_groups)[target_groups]
        )
        projected = arrays.to_list_array(
            target_values, arrays.sizes_to_offsets(targets.value_lengths().to_numpy())
        )
        is_valid = is_valid.to_numpy(zero_copy_only=False)
        return projected.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return project_values(
        col(values_col).cast("array<double>"), source_groups_col, target_groups_col
    )


def assign_group_ids(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's zero-based group id, given the token end offsets of two tokenizations of the same bytes."""
    n_a = len(a_ends)
    last_overlap = np.searchsorted(b_ends, a_ends)
    is_terminal = b_ends[last_overlap] == a_ends
    a_successor = np.where(is_terminal, np.arange(n_a), n_a + last_overlap)
    successor = np.concatenate([a_successor, np.searchsorted(a_ends, b_ends)])
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    group_ids = np.cumsum(is_terminal)[successor] - 1
    return group_ids[:n_a], group_ids[n_a:]


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked `pair` with its `a_id`, `b_id`, document frequency (`documents`) and `is_best` flag.

    `is_best` marks all pairs tied for the highest count of an `a_id`; these map one vocabulary onto the other.
    Every input row counts as a document, including duplicates.
    """
    counts = (
        aligned.selectExpr("explode(pairs) AS pair")
        .groupBy("pair")
        .agg(*to_named_columns(documents="count(*)"))
    )
    unpacked = counts.selectExpr(
        "*", f"shiftright(pair, {ID_BITS}) AS a_id", f"pair % {1 << ID_BITS} AS b_id"
    )
    # Each window partition has at most one row per id of the other vocabulary, regardless of corpus size.
    return unpacked.selectExpr(
        "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
    )


def score_links(aligned: DataFrame, max_broadcast: int = BROADCAST_IDS) -> DataFrame:
    """Replace `pairs` and `links` with per-row link scores.

    `n_links` counts all links, `n_best` counts the links of best pairs, and `count_sum` sums the pair's document
    frequency over all links.

    Pairs that account for more than 1 / `max_broadcast` of the total count are broadcast; there are at most
    `max_broadcast` of them. Only the links of the remaining pairs are shuffled, so the join has no hot keys.
    """
    passthrough_cols = [
        f"`{name}`"
        for name in exclude_columns(
            aligned.columns, "pairs", "links", *_SCORE_EXPRESSIONS
        )
    ]
    passthrough_expr = f"struct({', '.join(passthrough_cols)}) AS kept"
    rows = stored(
        aligned.selectExpr(
            "monotonically_increasing_id() AS serial",
            passthrough_expr,
            "pairs",
            "links",
        )
    )
    counts = stored(count_pairs(rows).select("pair", "documents", "is_best"))
    total = counts.selectExpr("coalesce(sum(documents), 0)").first()[0]
    is_hot = f"documents > {total // max_broadcast}"
    hot_pairs = counts.filter(is_hot).hint("broadcast")

    links = rows.selectExpr("*", "posexplode(pairs) AS (place, pair)")
    links = links.selectExpr("serial", "pair", "links[place] AS links")
    rare_links = skew_join(
        links.join(hot_pairs, "pair", "left_anti"),
        counts.filter(f"NOT {is_hot}"),
        "pair",
    )
    aggregations = to_named_columns(
        **{name: f"sum({expr})" for name, expr in _SCORE_EXPRESSIONS.items()}
    )
    scores = (
        links.join(hot_pairs, "pair")
        .unionByName(rare_links)
        .groupBy("serial")
        .agg(*aggregations)
    )
    scored = rows.select("serial", "kept").join(scores, "serial", "left")
    return scored.selectExpr(
        "kept.*", *(f"coalesce({name}, 0) AS {name}" for name in _SCORE_EXPRESSIONS)
    )


def _encode_and_group(
    tokenizers: Sequence[_Tokenizer], texts: pa.Array
) -> tuple[_TokenizedBatch, _TokenizedBatch, np.ndarray]:
    """Return both tokenizations of a batch of texts and the per-text offsets into the alignment groups."""
    encoded, round_trips = zip(*(tokenizer.encode(texts) for tokenizer in tokenizers))
    is_valid = pc.and_(*round_trips).to_numpy(zero_copy_only=False)
    ids = [rows.filter(is_valid).flatten().to_numpy() for rows in encoded]
    offsets = [
        arrays.sizes_to_offsets(rows.value_lengths().to_numpy() * is_valid)
        for rows in encoded
    ]
    groups = assign_group_ids(
        *(tokenizer.ends(token_ids) for tokenizer, token_ids in zip(tokenizers, ids))
    )
    a_batch, b_batch = map(_TokenizedBatch, ids, offsets, groups)
    return (
        a_batch,
        b_batch,
        np.searchsorted(arrays.run_offsets(a_batch.groups), a_batch.offsets),
    )


def _format_groups(
    a: _TokenizedBatch, b: _TokenizedBatch, id_strings: pa.Array
) -> pa.Array:
    """Format each text's alignment groups as a delimited string of token ids."""
    a_group_offsets = arrays.run_offsets(a.groups)
    b_group_offsets = arrays.run_offsets(b.groups)
    ids, sep_indices = np.zeros((2, len(a.ids) + len(b.ids)), np.int64)
    ids[np.arange(len(a.ids)) + b_group_offsets[a.groups]] = a.ids
    ids[np.arange(len(b.ids)) + a_group_offsets[b.groups + 1]] = b.ids
    text_offsets = a.offsets + b.offsets
    ends_by_sep = {
        "|": a_group_offsets[1:] + b_group_offsets[:-1],
        ";": a_group_offsets[1:] + b_group_offsets[1:],
        "": text_offsets[text_offsets > 0],
    }
    for sep, ends in ends_by_sep.items():
        sep_indices[ends - 1] = _SEPARATORS.index(sep)
    data, starts = arrays.to_byte_buffer(
        id_strings.take(ids * len(_SEPARATORS) + sep_indices)
    )
    return arrays.to_binary_array(data, starts[text_offsets]).view(pa.string())


def _count_links(
    a: _TokenizedBatch, b: _TokenizedBatch, text_group_offsets: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's distinct pairs and link counts, multiplying per-group token counts to avoid enumerating links."""
    id_mask = (1 << ID_BITS) - 1
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(batch.groups << ID_BITS | batch.ids, return_counts=True)
        for batch in (a, b)
    )
    group_ids = a_keys >> ID_BITS
    b_group_offsets = arrays.run_offsets(b_keys >> ID_BITS)
    sizes = np.diff(b_group_offsets)[group_ids]
    b_indices = arrays.ranges(b_group_offsets[group_ids], sizes)
    text_and_id = (
        arrays.offsets_to_row_indices(text_group_offsets)[group_ids] << ID_BITS
        | a_keys & id_mask
    )
    keys = np.repeat(text_and_id << ID_BITS, sizes) | b_keys[b_indices] & id_mask
    order = np.argsort(keys)
    run_offsets = arrays.run_offsets(keys[order])
    link_counts = np.diff(
        arrays.sizes_to_offsets(
            (np.repeat(a_counts, sizes) * b_counts[b_indices])[order]
        )[run_offsets]
    )
    text_indices, pairs = np.divmod(keys[order[run_offsets[:-1]]], 1 << 2 * ID_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(text_group_offsets)))
    return arrays.to_list_array(pairs, offsets), arrays.to_list_array(
        link_counts, offsets
    )
