"""Toxicity scoring with a weighted lexicon.

Texts are normalized by mapping homoglyphs and leetspeak to the letters they imitate. A single Aho-Corasick pass
finds all terms and exception phrases, and terms inside an exception are ignored. Each term contributes its weight
times the square root of its per-word frequency, so scores reflect the density of toxic terms rather than text length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallygate.functions.sql import to_named_columns
from tallygate.llm import arrays
from tallygate.llm.corpus import map_batches, map_texts, iter_text_chunks
from tallygate.llm.learning import Adam, sample, sigmoid
from tallygate.session import materialize

# Cyrillic and Greek letters, digits and symbols, keyed by the Latin letter they imitate.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "іιı1!",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}
# Common English insults, profanity and threats. A term that ends in `*` is a stem.
INSULTS = (
    "arsehole*",
    "asshole*",
    "bastard*",
    "bitch*",
    "braindead",
    "brainless",
    "buffoon*",
    "bullshit*",
    "clown",
    "clowns",
    "coward*",
    "cretin*",
    "degenerates",
    "despicable",
    "dickhead*",
    "dimwit*",
    "dipshit*",
    "disgusting",
    "douchebag*",
    "drop dead",
    "dumb",
    "dumbass*",
    "dumbest",
    "filth*",
    "fool",
    "fools",
    "freak",
    "freaks",
    "fuck*",
    "garbage",
    "go to hell",
    "halfwit*",
    "hate you",
    "idiot*",
    "ignoramus*",
    "imbecile*",
    "jackass*",
    "jerk",
    "jerks",
    "kill you",
    "kill yourself",
    "loser",
    "losers",
    "lowlife*",
    "moron*",
    "motherfuck*",
    "nitwit*",
    "numbskull*",
    "pathetic",
    "piece of shit",
    "piss off",
    "scum",
    "scumbag*",
    "shithead*",
    "shut up",
    "stupid*",
    "trash",
    "ugly",
    "vermin",
    "wanker*",
    "worthless",
)
# With the default bias, two different insults in a hundred words make a text toxic, but one does not.
PRIOR_WEIGHTS = dict.fromkeys(INSULTS, 25.0)
# Harmless phrases that contain an insult.
_WASTE_PHRASE_TEMPLATES = (
    "{} bag*",
    "{} bin*",
    "{} can*",
    "{} collect*",
    "{} disposal",
    "{} dump*",
    "{} pickup",
    "{} truck*",
    "collect {}",
    "collects {}",
    "household {}",
    "empty the {}",
    "take out the {}",
)
EXCEPTIONS = (
    "clown fish",
    "circus clown",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    *(
        phrase.format(word)
        for word in ("garbage", "trash")
        for phrase in _WASTE_PHRASE_TEMPLATES
    ),
)

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_ONLY_BEFORE_LETTERS = [
    ord(glyph) for glyph in _HOMOGLYPH_TO_LETTER if not glyph.isalnum()
]
_SPACE, _DROPPED = ord(" "), 0

_SMOOTHING_WORDS = 20
_STEM_LENGTHS = (3, 4, 5, 7)
_SHINGLE_WORDS = 5
_MIN_LIFT = 3
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_LASSO, _RIDGE = 0.04, 0.0004
_FIT_STEPS = 400


class Lexicon(NamedTuple):
    """Log-odds weights by word or phrase. A term that ends in `*` is a stem, and `bias` is the intercept."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS


def score(
    docs: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each text's toxicity `score`, between 0 and 1, and its matched `terms`.

    Null or empty texts have no matches and are scored from the bias alone. Rows are processed independently, without
    a shuffle, so document ids may be null or duplicated.
    """
    terms = list(lexicon.weights)
    weights = np.array(list(lexicon.weights.values()), float)

    def score_texts(texts: pa.Array) -> list:
        term_ids, strengths, offsets = _match_terms(
            normalize_texts(texts), terms, lexicon.exceptions
        )
        totals = np.bincount(
            arrays.offsets_to_row_indices(offsets),
            weights[term_ids] * strengths,
            len(texts),
        )
        return [
            sigmoid(lexicon.bias + totals),
            arrays.to_list_array(pa.array(terms, pa.string()).take(term_ids), offsets),
        ]

    return map_texts(docs, score_texts, "score double, terms array<string>", keep)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labels_per_class: int = 20_000,
    exceptions: Sequence[str] = EXCEPTIONS,
    prior: Mapping[str, float] | None = None,
) -> Lexicon:
    """Learn a lexicon from `labels` with `doc_id` and `toxic` (0 or 1).

    Up to `max_labels_per_class` labels per class are sampled by id hash, and near-duplicate texts are deduplicated.
    Spark counts every word and stem in the sample and selects those strongly associated with toxic texts. Their
    weights are fitted by non-negative logistic regression on the matches.
    Terms in `prior`, such as `PRIOR_WEIGHTS`, are regularized toward their prior weights, so a small label set need
    not cover every insult, while a large one can zero out a word that is harmless in this corpus.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    examples, the lexicon falls back to the prior; with no prior, it flags nothing.
    """
    examples = _build_training_examples(docs, labels, max_labels_per_class)
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    prior = dict(prior or {})
    terms = (
        _merge_terms(list(prior), _select_toxic_terms(examples, n_toxic, n_clean))
        if n_toxic and n_clean
        else []
    )
    if not terms:
        return Lexicon(prior, exceptions=exceptions)

    def match_texts(normalized: pa.Array) -> list:
        term_ids, strengths, offsets = _match_terms(normalized, terms, exceptions)
        return [
            arrays.to_list_array(term_ids, offsets),
            arrays.to_list_array(strengths, offsets),
        ]

    matches = map_texts(
        examples,
        match_texts,
        "found array<int>, strengths array<float>",
        ["sketch", "toxic"],
    )
    matches = matches.toArrow().sort_by(
        [("sketch", "ascending"), ("toxic", "ascending")]
    )
    weights, bias = _fit_logistic_regression(
        matches, np.array([prior.get(term, 0) for term in terms], float)
    )
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace homoglyphs, strip accents and invisible characters, and surround words with spaces."""
    padded = [f" {unicodedata.normalize('NFKD', text)} " for text in texts.tolist()]
    code_points, offsets = arrays.code_points("".join(padded)), arrays.sizes_to_offsets(
        list(map(len, padded))
    )
    lookup = np.bincount(code_points).astype("<u4")
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        _normalize_character(chr(code_point)) for code_point in distinct_code_points
    ]
    normalized = lookup[code_points]

    # A run of symbols is part of a word only if a letter follows it, as in "$cum" but not in "scum!".
    symbol_indices = np.flatnonzero(
        np.isin(code_points, _ONLY_BEFORE_LETTERS, kind="sort")
    )
    run_offsets = arrays.run_offsets(symbol_indices - np.arange(len(symbol_indices)))
    normalized[
        symbol_indices[
            np.repeat(
                normalized[symbol_indices[run_offsets[1:] - 1] + 1] <= _SPACE,
                np.diff(run_offsets),
            )
        ]
    ] = _SPACE

    offsets -= np.searchsorted(np.flatnonzero(normalized == _DROPPED), offsets)
    normalized = normalized[normalized != _DROPPED]
    is_extra_space = np.append(
        False, (normalized[1:] == _SPACE) & (normalized[:-1] == _SPACE)
    )
    is_extra_space[offsets[:-1]] = False
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    joined = normalized[~is_extra_space].tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start:end] for start, end in zip(offsets[:-1], offsets[1:])],
        pa.string(),
    )


def _normalize_character(character: str) -> int:
    """Return the normalized code point. Maps "l" to "i" because the digit 1 can stand for either."""
    letter = _HOMOGLYPH_TO_LETTER.get(character) or _HOMOGLYPH_TO_LETTER.get(
        character.lower(), character.lower()[0]
    )
    category = unicodedata.category(letter)
    if category == "Cf" or 0x300 <= ord(letter) <= 0x36F:
        return _DROPPED
    return ord(letter.replace("l", "i")) if category[0] in "LMN" else _SPACE


def _build_patterns(phrases: Sequence[str]) -> list[str]:
    """Build search patterns for normalized text. Stems omit the trailing word boundary."""
    normalized = (
        normalize_texts(pa.array(phrases, pa.string())).tolist() if phrases else []
    )
    return [
        pattern[:-1] if phrase.endswith("*") else pattern
        for phrase, pattern in zip(phrases, normalized)
    ]


def _merge_terms(terms: list[str], new_terms: Sequence[str]) -> list[str]:
    """Return `terms` followed by the `new_terms` that do not duplicate one of them after normalization."""
    existing_patterns = set(_build_patterns(terms))
    return terms + [
        term
        for term, pattern in zip(new_terms, _build_patterns(new_terms))
        if pattern not in existing_patterns
    ]


def _match_terms(
    normalized: pa.Array, terms: Sequence[str], exceptions: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the ids of the terms matched in each text, their length-normalized strengths, and per-text offsets."""
    if not terms:
        return (
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(len(normalized) + 1, np.int64),
        )
    phrases = [*terms, *exceptions]
    automaton = ahocorasick.Automaton()
    for phrase_id, (phrase, pattern) in enumerate(
        zip(phrases, _build_patterns(phrases))
    ):
        if not pattern.strip():
            raise ValueError(f"The lexicon entry {phrase!r} has no letters.")
        automaton.add_word(pattern, (phrase_id, len(pattern), len(pattern.strip())))
    automaton.make_automaton()

    matches = automaton.iter("".join(normalized.tolist()))
    hits = [
        (phrase_id, end_index - pattern_length + 2, match_length)
        for end_index, (phrase_id, pattern_length, match_length) in matches
    ]
    phrase, start, match_length = np.array(hits, np.int64).reshape(-1, 3).T
    order = np.lexsort([-phrase, start])
    phrase, start, end = phrase[order], start[order], (start + match_length)[order]
    outside_exception = end > np.maximum.accumulate(
        np.where(phrase >= len(terms), end, 0)
    )

    text_starts = arrays.sizes_to_offsets(pc.utf8_length(normalized).to_numpy())
    text_indices = np.searchsorted(text_starts, start[outside_exception], "right") - 1
    pairs, term_counts = np.unique(
        text_indices * len(terms) + phrase[outside_exception], return_counts=True
    )
    text_indices, term_ids = np.divmod(pairs, len(terms))
    word_counts = pc.count_substring(normalized, " ").to_numpy() - 1
    return (
        term_ids,
        np.sqrt(term_counts / (word_counts[text_indices] + _SMOOTHING_WORDS)),
        np.searchsorted(text_indices, np.arange(len(normalized) + 1)),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels_per_class: int
) -> DataFrame:
    """Sample and normalize labelled texts, deduplicating each class by minimum shingle hash (MinHash)."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = materialize(doc_labels.agg(*to_named_columns(toxic="max(toxic) = 1")))
    sampled_labels = sample(doc_labels.filter("toxic"), max_labels_per_class).union(
        sample(doc_labels.filter("NOT toxic"), max_labels_per_class)
    )

    def normalize_and_minhash(texts: pa.Array) -> list:
        normalized = normalize_texts(texts)
        hashes, offsets = arrays.shingle_hashes(normalized, _SHINGLE_WORDS)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, arrays.offsets_to_row_indices(offsets), hashes.view(np.int64)
        )
        return [normalized, min_hashes]

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        *to_named_columns(text="min(text)")
    )
    normalized_docs = map_texts(
        unique_docs, normalize_and_minhash, "text string, sketch bigint", ["toxic"]
    )
    return materialize(
        normalized_docs.groupBy("sketch", "toxic").agg(
            *to_named_columns(text="min(text)")
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the total and toxic document frequency of every word and stem in each chunk."""
    for rows, normalized in iter_text_chunks(batches):
        words = arrays.words(normalized)
        encoded = words.values.dictionary_encode()
        text_indices = arrays.offsets_to_row_indices(words.offsets.to_numpy())
        is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
        word_ids = encoded.indices.to_numpy()
        word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
        for stem_length in (0, *_STEM_LENGTHS):
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(encoded.dictionary, 0, stem_length), "*", ""
            )
            terms = (stems if stem_length else encoded.dictionary).dictionary_encode()
            n_terms = len(terms.dictionary)
            pairs = np.sort(
                (text_indices * n_terms + terms.indices.to_numpy()[word_ids])[
                    word_lengths >= stem_length
                ]
            )
            pair_text_indices, term_ids = np.divmod(
                pairs[arrays.run_offsets(pairs)[:-1]], n_terms
            )
            doc_freq = np.bincount(term_ids, minlength=n_terms)
            toxic_doc_freq = np.bincount(
                term_ids[is_toxic[pair_text_indices]], minlength=n_terms
            )
            yield [
                terms.dictionary.filter(doc_freq > 0),
                doc_freq[doc_freq > 0],
                toxic_doc_freq[doc_freq > 0],
            ]


def _select_toxic_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Select terms overrepresented in toxic texts, ranked by log-likelihood ratio against the base rate."""
    toxic_rate = n_toxic / (n_toxic + n_clean)
    counts = map_batches(
        examples, _count_terms, "term string, texts int, toxic int"
    ).groupBy("term")
    counts = counts.agg(
        *to_named_columns(
            texts="sum(texts)", toxic="sum(toxic)", clean="sum(texts - toxic)"
        )
    )
    llr_expr = f"toxic * ln(toxic / texts / {toxic_rate}D) + coalesce(clean * ln(clean / texts / {1 - toxic_rate}D), 0)"
    candidates = counts.filter(
        f"toxic * {n_clean} >= {_MIN_LIFT} * clean * {n_toxic}"
    ).selectExpr("term", f"{llr_expr} AS evidence")
    rows = candidates.filter(f"evidence >= {_MIN_LOG_LIKELIHOOD_RATIO}").collect()
    return [row.term for row in sorted(rows, key=lambda row: (-row.evidence, row.term))]


def _fit_logistic_regression(
    matches: pa.Table, prior: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression of `toxic` on term strengths, with an elastic net centered on `prior`."""
    term_ids, offsets = arrays.flatten_lists(matches["found"].combine_chunks())
    strengths, _ = arrays.flatten_lists(matches["strengths"].combine_chunks())
    text_indices = arrays.offsets_to_row_indices(offsets)
    is_toxic = matches["toxic"].to_numpy()
    weights, bias = prior.copy(), np.zeros(1)
    optimizer = Adam([weights, bias], rate=0.5)
    for _ in range(_FIT_STEPS):
        error = (
            sigmoid(
                bias
                + np.bincount(
                    text_indices, weights[term_ids] * strengths, len(is_toxic)
                )
            )
            - is_toxic
        )
        penalty_grad = _LASSO * np.where(
            prior > 0, np.sign(weights - prior), 1
        ) + _RIDGE * (weights - prior)
        optimizer.step(
            [
                np.bincount(term_ids, error[text_indices] * strengths, len(prior))
                + penalty_grad,
                error.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
        # Cap the bias so a text with no matches is never scored as toxic, regardless of class balance.
        np.minimum(bias, -1, out=bias)
    return weights, float(bias[0])
