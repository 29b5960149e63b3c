"""Text quality filters based on tokenizer fertility: how efficiently public tokenizers encode a text.

Unlike junk text, prose has few tokens per character, almost no byte fallbacks and high token entropy.
Normal values vary by language and script, so each gets its own accepted range (band) for every metric.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.functions.sql import matching_labels, literal, to_named_columns, switch
from tallygate.llm import arrays, vocabularies
from tallygate.llm.corpus import map_texts
from tallygate.operators.distributed.joins import broadcast_if_small, skew_join
from tallygate.session import materialize
from tallygate.sinks.folders import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
VOCABULARIES = (vocabularies.SENTENCEPIECE_FILE, vocabularies.BYTE_BPE_FILE)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# UTF-8 lead bytes of the letters in each script.
SCRIPTS = {
    "none": [],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "brahmic": [0xE0],
    "han": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
    "other": [0xD4, 0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1],
}
_CHARACTER_STARTS = [*range(0x80), *range(0xC0, 0x100)]
_WHITE_SPACE = list(b" \t\n\v\f\r")
_ENTROPY_WINDOW = 64
# Weight of the script-level prior, as a pseudo-count of texts. Languages differ far more in median than in spread,
# and a median can be estimated from a few texts, whereas a spread needs many.
_MEDIAN_PRIOR_TEXTS, _SPREAD_PRIOR_TEXTS = 5, 50


class Band(NamedTuple):
    """Inclusive range of accepted values for a metric."""

    low: float
    high: float


class BandRule(NamedTuple):
    """Parameters for learning a metric's band.

    A learned band extends `below` and `above` interquartile ranges (IQRs) beyond the quartiles, with the IQR floored
    at `min_spread`. A script's prior band is clamped to its entry in `by_script`, falling back to `otherwise`.
    """

    below: float
    above: float
    min_spread: float
    by_script: Mapping[str, Band]
    otherwise: Band


RULES = {
    "chars_per_token": BandRule(
        3, 6, 0.1, {"latin": Band(1.6, 7), "cyrillic": Band(1.1, 6)}, Band(0.3, 6)
    ),
    "fallback_share": BandRule(
        100, 6, 0.01, {"latin": Band(0, 0.25), "cyrillic": Band(0, 0.4)}, Band(0, 0.95)
    ),
    "token_entropy": BandRule(4, 100, 0.015, {}, Band(0.6, 1)),
}


def evaluate_quality(
    docs: DataFrame,
    tokenizers: Sequence[str] = VOCABULARIES,
    rules: Mapping[str, BandRule] = RULES,
) -> DataFrame:
    """Return the columns from `measure` plus `base_failed`, the `out_of_band` metric names and the `kept` flag.

    A text fails the base rules if it has fewer than `MIN_WORDS` words or is mostly repetition; null and empty texts
    fail. Bands are learned per `lang` and script from the remaining distinct texts, the same way at any sample size.
    A null or missing `lang` is treated as a separate language. Every row is evaluated, regardless of its ID.
    """
    lang_expr = "coalesce(lang, '')" if "lang" in docs.columns else "''"
    input_df = docs.selectExpr(
        "doc_id", "text", f"{lang_expr} AS lang", "xxhash64(text) AS text_hash"
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    metrics_df = stored(
        measure(input_df, tokenizers, ["doc_id", "lang", "text_hash"]).selectExpr(
            "*", base_failed_expr
        )
    )
    training_df = (
        metrics_df.filter("NOT base_failed")
        .select("lang", "script", "text_hash", *rules)
        .distinct()
    )
    bands = broadcast_if_small(
        learn_bands(training_df, rules, metrics_df.select("lang", "script"))
    )
    out_of_band = matching_labels(
        {
            name: f"{name} NOT BETWEEN bands.{name}.low AND bands.{name}.high"
            for name in rules
        }
    )
    return (
        skew_join(metrics_df, bands, ["lang", "script"], "left")
        .selectExpr(
            *metrics_df.drop("text_hash").columns, f"{out_of_band} AS out_of_band"
        )
        .selectExpr("*", "NOT base_failed AND size(out_of_band) = 0 AS kept")
    )


def measure(
    docs: DataFrame,
    tokenizers: Sequence[str] = VOCABULARIES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each text's `COUNT_COLUMNS`, its dominant `script`, and three metrics averaged over `tokenizers`.

    `chars_per_token` counts code points. `fallback_share` is the fraction of tokens that are raw bytes or partial
    characters, excluding byte-encoded whitespace. `token_entropy` is computed over 64-token windows and normalized
    by its maximum possible value, which makes it independent of text length. An empty text gets zeros.
    """
    vocabulary_loaders = [
        vocabularies.share(docs.sparkSession, name) for name in tokenizers
    ]

    def measure_texts(texts: pa.Array) -> list:
        text_bytes = texts.cast(pa.binary()).tolist()
        histogram = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in text_bytes
            ]
        )

        def count_bytes(byte_values: Sequence[int]) -> np.ndarray:
            return histogram[:, list(byte_values)].sum(axis=1)

        words = arrays.words(texts)
        char_counts = count_bytes(_CHARACTER_STARTS)
        nonblank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in text_bytes
        )
        return [
            words.value_lengths(),
            char_counts - count_bytes(_WHITE_SPACE),
            count_bytes(SYMBOLS),
            [len(lines) - len(set(lines)) for lines in nonblank_lines],
            _count_repeated_words(words),
            pa.array(list(SCRIPTS)).take(
                np.argmax(
                    [count_bytes(lead_bytes) for lead_bytes in SCRIPTS.values()], axis=0
                )
            ),
            *np.mean(
                [
                    _compute_fertility(loader(), texts, char_counts)
                    for loader in vocabulary_loaders
                ],
                axis=0,
            ),
        ]

    columns = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} double" for name in RULES),
    ]
    return map_texts(
        docs,
        measure_texts,
        ", ".join(columns),
        keep,
        vocabularies.ENCODING_CHUNK_BYTES // 2,
    )


def learn_bands(
    training_df: DataFrame, rules: Mapping[str, BandRule], groups: DataFrame
) -> DataFrame:
    """Return `(lang, script, bands)` for each of `groups`, where `bands` maps each metric to its `low` and `high`.

    Each language starts from a prior band around the quartiles of all `training_df` texts in its script. Each bound
    is then shifted as far as the language's own median requires. Median-to-quartile distances are shrunk towards the
    script's typical values according to the language's sample size. An isolated text is therefore evaluated against
    its script's prior, while an atypical language needs only a few texts to get a band as tight as the others.

    Quartiles come from a histogram with bin width 0.001, so a language of any size reduces to a few thousand rows.
    """
    script_keys = ["script", "measure"]
    lang_keys = ["lang", "script", "measure"]
    unpivoted_df = training_df.unpivot(
        ["lang", "script"], list(rules), "measure", "value"
    )
    binned_df = unpivoted_df.selectExpr(
        *lang_keys, "floor(value * 1000) / 1000 AS value"
    )
    histogram = materialize(binned_df.groupBy(binned_df.columns).count())
    lang_stats = _compute_quartiles(histogram, lang_keys).selectExpr(
        "* EXCEPT (q1, q2, q3)", "q2 - q1 AS down", "q3 - q2 AS up"
    )
    script_stats = _compute_quartiles(
        histogram.groupBy(*script_keys, "value").agg(
            *to_named_columns(count="sum(count)")
        ),
        script_keys,
    )
    script_spreads = lang_stats.groupBy(script_keys).agg(
        *to_named_columns(
            usual_down="percentile(down, 0.5, texts)",
            usual_up="percentile(up, 0.5, texts)",
        )
    )
    priors = script_stats.select(*script_keys, "q1", "q3").join(
        script_spreads, script_keys
    )
    group_metrics = groups.distinct().selectExpr(
        "*", f"explode(array({', '.join(map(literal, rules))})) AS measure"
    )

    def shrinkage_sql(side: str) -> str:
        weight = f"texts / (texts + {_SPREAD_PRIOR_TEXTS})"
        return f"round(coalesce(usual_{side} + {weight} * ({side} - usual_{side}), usual_{side}, 0), 9) AS {side}"

    group_stats = skew_join(group_metrics, lang_stats, lang_keys, "left").join(
        priors.hint("broadcast"), script_keys, "left"
    )
    group_stats = group_stats.selectExpr(
        "* EXCEPT (down, up)", shrinkage_sql("down"), shrinkage_sql("up")
    )
    band_expr = switch(
        "measure", {name: _band_bounds_sql(rule) for name, rule in rules.items()}
    )
    return group_stats.groupBy("lang", "script").agg(
        *to_named_columns(
            bands=f"map_from_entries(collect_list((measure, {band_expr})))"
        )
    )


def _compute_quartiles(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's text count, quartiles and median bounds given the prior's pseudo-count (null if unbounded)."""
    partition_by = ", ".join(keys)
    cumulative_df = histogram.selectExpr(
        "*",
        f"sum(count) OVER (PARTITION BY {partition_by} ORDER BY value) AS so_far",
        f"sum(count) OVER (PARTITION BY {partition_by}) AS texts",
    )
    median_rank = f"(texts + {_MEDIAN_PRIOR_TEXTS}) / 2"
    return cumulative_df.groupBy(*keys, "texts").agg(
        *to_named_columns(
            **{
                f"q{n}": f"min(value) FILTER (WHERE 4 * so_far >= {n} * texts)"
                for n in (1, 2, 3)
            }
        ),
        *to_named_columns(
            min_median=f"max(value) FILTER (WHERE texts - so_far + count >= {median_rank})",
            max_median=f"min(value) FILTER (WHERE so_far >= {median_rank})",
        ),
    )


def _band_bounds_sql(rule: BandRule) -> str:
    """Build SQL for a metric's band: the script's prior bounds, clamped to the range the language's median allows."""

    def configured_bound_sql(bound: str) -> str:
        by_script = {
            script: f"{getattr(band, bound)}D"
            for script, band in rule.by_script.items()
        }
        return switch("script", by_script, f"{getattr(rule.otherwise, bound)}D")

    def clamp_sql(prior: str, offset: str) -> str:
        return f"least(greatest({prior}, min_median {offset}), max_median {offset})"

    lower_margin, upper_margin = (
        f"{factor} * greatest(down + up, {rule.min_spread})"
        for factor in (rule.below, rule.above)
    )
    low = clamp_sql(
        f"greatest(q1 - {lower_margin}, {configured_bound_sql('low')})",
        f"- down - {lower_margin}",
    )
    high = clamp_sql(
        f"least(q3 + {upper_margin}, {configured_bound_sql('high')})",
        f"+ up + {upper_margin}",
    )
    return f"struct({low} AS low, {high} AS high)"


def _count_repeated_words(words: pa.ListArray) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    encoded = words.values.dictionary_encode()
    row_indices = arrays.offsets_to_row_indices(words.offsets.to_numpy())
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigram_ids = (
        pa.array(word_ids[starts] * vocab_size + word_ids[starts + 1])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    trigram_ids = (
        pa.array(
            (bigram_ids * vocab_size + word_ids[starts + 2]) * len(words)
            + row_indices[starts]
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return np.bincount(row_indices[is_repeated], minlength=len(words))


def _compute_fertility(
    vocabulary: vocabularies.Vocabulary, texts: pa.Array, char_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute `chars_per_token`, `fallback_share` and `token_entropy` for one vocabulary."""
    token_ids, offsets = vocabulary.encode(texts)
    token_counts = np.diff(offsets)
    fallback_counts = np.diff(
        np.searchsorted(np.flatnonzero(vocabulary.is_fallback[token_ids]), offsets)
    )

    # Shift each text's last window back so it is full. Texts shorter than one window are padded with distinct values.
    window_counts = -(-token_counts // _ENTROPY_WINDOW)
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    positions = np.arange(_ENTROPY_WINDOW, dtype=np.int32)
    window_sizes = np.minimum(token_counts, _ENTROPY_WINDOW)[row_indices]
    starts = offsets[row_indices] + np.minimum(
        arrays.ranges(0 * window_counts, window_counts) * _ENTROPY_WINDOW,
        token_counts[row_indices] - window_sizes,
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(token_ids, (0, _ENTROPY_WINDOW)), _ENTROPY_WINDOW
    )[starts]
    windows = np.sort(
        np.where(positions < window_sizes[:, None], windows, ~positions), axis=1
    )
    is_new_token = np.diff(windows, axis=1, prepend=windows[:, :1]) != 0
    occurrence_indices = positions - np.maximum.accumulate(
        positions * is_new_token, axis=1
    )
    redundancy = np.diff((positions + 1) * np.log2(positions + 1), prepend=0)[
        occurrence_indices
    ].sum(axis=1)
    entropy = 1 - redundancy / (window_sizes * np.log2(np.maximum(window_sizes, 2)))
    mean_entropy = np.bincount(row_indices, entropy, len(texts)) / np.maximum(
        window_counts, 1
    )
    return [
        char_counts / np.maximum(token_counts, 1),
        fallback_counts / np.maximum(token_counts, 1),
        mean_entropy.clip(0, 1),
    ]
