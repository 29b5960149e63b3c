"""Test text normalisation, exception phrases, length normalisation and held-out accuracy. The insults are synthetic."""

import itertools
import math
import random
import re
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest

from tallygate.llm import queries, toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import Dataset, index_by, collect_rows

LEXICON = toxicity.Lexicon(
    {"idiot*": 30, "loser": 30, "scum": 30, "trash": 30, "shut up": 20}
)


def test_normalize_texts():
    texts = [
        "You 1d10t!",
        "ІDΙОТ",
        "ｉｄｉｏｔ",
        "id​iot",
        "$cum$$$ 5cum",
        "",
        "a--b\n\nc",
    ]
    expected = [
        " you idiot ",
        " idiot ",
        " idiot ",
        " idiot ",
        " scum scum ",
        " ",
        " a b c ",
    ]
    assert toxicity.normalize_texts(pa.array(texts)).tolist() == expected


def test_matching_handles_obfuscation_word_boundaries_and_exceptions(spark):
    expected = {
        "what a l0$3r": ["loser"],
        "1oser!!": ["loser"],
        "іdіоtѕ, SHUT\nup": ["idiot*", "shut up"],
        "come closer, scumble": [],
        "the trash can holds pond scum": [],
        "an idiot-proof trash bag": [],
        "the trash can is for trash like you": ["trash"],
        "please shut": [],
        "up we go": [],
    }
    docs = documents(spark, enumerate(expected), partitions=1).sortWithinPartitions(
        "doc_id"
    )
    assert (
        index_by("text", toxicity.score(docs, LEXICON, keep=["text", "score"]), "terms")
        == expected
    )


def test_scores_match_formula_for_every_row(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "loser loser scum", "word " * 500_000 + "loser"])
    ) | {None: "loser"}
    scores = collect_rows(
        toxicity.score(documents(spark, [*texts.items()] * 2), LEXICON)
    )
    assert len(scores) == 2 * len(texts)
    for row in scores:
        words = (texts[row["doc_id"]] or "").split()
        logit = -4 + sum(
            30 * math.sqrt(words.count(term) / (len(words) + 20))
            for term in ("loser", "scum")
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-logit)))
    assert toxicity.score(documents(spark, []), LEXICON).collect() == []


def test_flags_accented_insults_but_not_benign_usage(spark):
    texts = [
        "you stúpíd ídíot, páthetic lóser",
        "The garbage truck collects trash on Monday.",
    ]
    scores_df = toxicity.score(
        documents(spark, enumerate(texts)), toxicity.Lexicon(toxicity.PRIOR_WEIGHTS)
    )
    assert index_by(
        "doc_id", scores_df.selectExpr("doc_id", "score >= 0.5 AS toxic"), "toxic"
    ) == {0: True, 1: False}


def test_detected_terms_match_naive_regex_search(spark):
    def find_expected_terms(text):
        normalized = re.sub(
            "[\u0300-\u036f\u200b]", "", unicodedata.normalize("NFKD", text)
        ).lower()
        normalized = " ".join(
            re.findall(r"\w+", normalized.translate(str.maketrans("0135іо", "oiesio")))
        )

        def find_spans(phrase):
            return [
                match.span()
                for match in re.finditer(
                    rf"\b{phrase}\b".replace(r"*\b", ""), normalized
                )
            ]

        exception_spans = [
            span for phrase in LEXICON.exceptions for span in find_spans(phrase)
        ]
        return [
            term
            for term in LEXICON.weights
            if any(
                all(start < a or b < end for a, b in exception_spans)
                for start, end in find_spans(term)
            )
        ]

    rng = random.Random(0)
    words = "1d10ts ídíot іdіоt pro\u200bof lo53r closer SCUM pond trash cans truck shut up the empty".split()
    texts = [
        rng.choice([" ", "-", ", \n"]).join(rng.choices(words, k=6)) for _ in range(500)
    ]
    actual = index_by(
        "doc_id", toxicity.score(documents(spark, enumerate(texts)), LEXICON), "terms"
    )
    assert actual == dict(enumerate(map(find_expected_terms, texts)))


def test_held_out_accuracy(spark, sample):
    """Evaluate on the largest sample, since the others have too few toxic held-out documents."""
    large_sample = Dataset(Path(sample.dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in large_sample.rows("labels")}
    held_out_df = queries.toxicity_scores(spark, large_sample.dir).filter("held_out")
    rows = [row for row in collect_rows(held_out_df) if row["doc_id"] in labels]
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if labels[row["doc_id"]] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) > 0 and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    rows = [(n, prose(n, 40) + " zzyzx" * (n < 20)) for n in range(200)]
    rows += [(1000 + n, f"{prose(0, 300)} zzyzx copy{n}") for n in range(100)]
    labels = [(doc_id, int("zzyzx" in text)) for doc_id, text in rows] + [
        (None, 1),
        (50, None),
    ]
    docs = documents(spark, [*rows, (50, None)])
    lexicon = toxicity.learn_lexicon(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(lexicon.weights) == {"zzyzx", "zzyzx*", "zzyz*", "zzy*"}


def test_no_documents_are_flagged_without_labels(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    lexicon = toxicity.learn_lexicon(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.score(docs, lexicon).filter("score < 0.5").count() == len(
        EDGE_CASE_TEXTS
    )


def test_labels_update_prior_and_preserve_unseen_term_weights(spark):
    rows = [
        (n, prose(n, 40) + (" l0ser zzyzx" if n < 20 else " garbage" * 9 * (n % 2)))
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(200)], "doc_id long, toxic int"
    )
    docs = documents(spark, rows)
    prior_lexicon = toxicity.learn_lexicon(
        docs, labels_df.limit(0), prior=toxicity.PRIOR_WEIGHTS
    )
    assert prior_lexicon.weights == toxicity.PRIOR_WEIGHTS
    assert (
        toxicity.score(docs, prior_lexicon)
        .filter("doc_id >= 20 AND score >= 0.5")
        .count()
        == 90
    )

    lexicon = toxicity.learn_lexicon(docs, labels_df, prior=toxicity.PRIOR_WEIGHTS)
    assert index_by(
        "doc_id", toxicity.score(docs, lexicon).filter("score >= 0.5")
    ).keys() == set(range(20))
    assert lexicon.weights["nitwit*"] == toxicity.PRIOR_WEIGHTS["nitwit*"]
    assert "loser" in lexicon.weights and "ioser" not in lexicon.weights


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    insults = [
        "".join(letters) + "zzyzx"
        for letters in itertools.product("bgjkpqvx", repeat=3)
    ]
    rows = [
        (n, f"{prose(n, 4)} {word}")
        for n, word in enumerate(insults * 4 + ["plain"] * 8000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int("zzyzx" in text)) for n, text in rows], "doc_id long, toxic int"
    )
    assert toxicity.learn_lexicon(
        documents(spark, rows), labels_df
    ).weights.keys() >= set(insults)
