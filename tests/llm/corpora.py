"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = "id tie kept score fingerprint ids start end length removed findings count order lines part starts".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two  words ",
    "\tTabs\vand\fform\r\nfeeds \n",
    "naïve café — «quoted»  text  　 x ▁ ▁y",
    "漢字と仮名 한국어 русский текст ελληνικά العربية",
    "emoji 🙂🙃 and \U0001d400stral letters \x00 \x1c",
    "it's they'll 1234567 3.14 <|endoftext|> <s> " + " " * 40 + "end",
    "a" * 700,
    "ab " * 300,
]


def prose(seed, num_words, line_words=12):
    """Generate lines of random pseudo-words, with almost no overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from `(doc_id, text)` pairs.

    Adds null `lang`, `source` and `n_chars` columns, plus a column for each of `CONFLICTING_COLUMN_NAMES`.
    """
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    null_columns = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    conflicting_columns = [f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *null_columns, *conflicting_columns)
        .repartition(partitions)
    )
