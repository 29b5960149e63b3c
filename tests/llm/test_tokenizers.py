"""Test that per-word encoding and the piece lattice produce the same token IDs as the reference tokenizers."""

import itertools
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import piece_lattice, queries, vocabularies
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import index_by, collect_rows

SENTENCEPIECE_MODEL = Path(
    vocabularies.resolve_tokenizer_path(vocabularies.SENTENCEPIECE_FILE)
).read_bytes()
BPE_MODEL = Path(
    vocabularies.resolve_tokenizer_path(vocabularies.BYTE_BPE_FILE)
).read_bytes()
CHARACTERS = st.sampled_from(
    "   \n\tthereaing's1.=é▁\xa0\u3000\x85漢🙂"
) | st.characters(codec="utf-8")
TOKENIZER_CLASSES = [
    vocabularies.ByteLevelBPE,
    vocabularies.SentencePieceTokenizer,
    piece_lattice.PieceLattice,
]


@pytest.fixture(scope="module", params=TOKENIZER_CLASSES)
def encoders(request):
    """Return the tokenizer under test and the reference encode function it must match."""
    if request.param is vocabularies.ByteLevelBPE:
        reference = tokenizers.Tokenizer.from_buffer(BPE_MODEL)
        return (
            request.param(BPE_MODEL),
            lambda text: reference.encode(text, add_special_tokens=False).ids,
        )
    return (
        request.param(SENTENCEPIECE_MODEL),
        sentencepiece.SentencePieceProcessor(model_proto=SENTENCEPIECE_MODEL).encode,
    )


def assert_same_encoding(tokenizer, reference_encode, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )
    assert tokenizer.count(pa.array(texts)).tolist() == np.diff(offsets).tolist()


def test_sample_and_edge_case_texts(encoders, texts):
    assert_same_encoding(*encoders, [*texts.values()][:300] + EDGE_CASE_TEXTS[1:])
    assert_same_encoding(*encoders, [""])


@settings(deadline=None, max_examples=60, derandomize=True)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_random_texts(encoders, generated_texts):
    assert_same_encoding(*encoders, generated_texts)


def test_short_combinations_of_words_punctuation_and_whitespace(encoders):
    parts = ("it", "'s", "A", "1", ".", ",", " ", "\n", "\r", "»", "\u3000")
    assert_same_encoding(
        *encoders,
        ["".join(combination) for combination in itertools.product(parts, repeat=4)],
    )


def test_word_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 500)
    for seed in (1, 2, 1):
        assert_same_encoding(*encoders, [prose(seed, 300)])


def test_unigram_model_selects_highest_scoring_path():
    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    # Build a minimal model protobuf with the unknown token, scored pieces and an identity normaliser.
    scores = {"▁": -3.1, "a": -2.3, "b": -2.9, "c": -4.7}
    scores |= {"ab": -3.3, "▁a": -3.7, "bc": -3.05, "abc": -9.1, "▁ab": -6.9}
    pieces = [encode_field(0x0A, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(0x0A, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    model = b"".join(encode_field(0x0A, piece) for piece in pieces) + encode_field(
        0x1A, encode_field(0x0A, b"identity")
    )
    texts = ["abc", "ab abc  cab ", "aabcbc xyz axb", "", " "]
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert_same_encoding(piece_lattice.PieceLattice(model), reference.encode, texts)


def test_encoding_and_decoding_on_spark(spark):
    reference = sentencepiece.SentencePieceProcessor(model_proto=SENTENCEPIECE_MODEL)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose(1, 80_000)])) | {None: "no id"}
    encoded_df = piece_lattice.encode(
        documents(spark, [*texts.items(), (4, "one")])
    ).cache()
    assert encoded_df.count() == len(texts) + 1
    for row in collect_rows(encoded_df):
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text) and row["lossless"] == (
            "▁" not in text
        )
    decoded = index_by("doc_id", piece_lattice.decode(encoded_df.distinct()), "text")
    assert decoded == {
        doc_id: (text or "").replace("▁", " ") for doc_id, text in texts.items()
    }
    assert (
        piece_lattice.decode(piece_lattice.encode(documents(spark, []))).collect() == []
    )


def test_long_unbroken_words(encoders):
    assert_same_encoding(
        *encoders, ["a" * 20_001, "there" * 4000, "".join(prose(1, 4000).split())]
    )


def test_sentence_piece_ids_query_matches_reference_tokenizer(spark, sample, texts):
    reference = sentencepiece.SentencePieceProcessor(model_proto=SENTENCEPIECE_MODEL)
    actual = index_by("doc_id", queries.sentence_piece_ids(spark, sample.dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        ids = reference.encode(text := texts[doc_id] or "")
        assert (row["ids"], row["n_tokens"], row["lossless"]) == (
            ids,
            len(ids),
            reference.decode(ids) == text,
        )


def test_decodes_null_special_and_invalid_ids(spark):
    id_lists = [
        None,
        [],
        [1, 264, 2],
        [264, 0],
        [264, None],
        [264, 99_999],
        [264, 3 + 0xC3],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    decoded_df = piece_lattice.decode(encoded_df.coalesce(1))
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "a",
        "a ⁇ ",
        "a ⁇ ",
        "a ⁇ ",
        "a�",
    ]
