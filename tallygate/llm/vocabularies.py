"""Pretrained tokenizers for Spark tasks. Each worker loads a tokenizer once and caches the ids of frequent words."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tallygate.llm import arrays

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Larger chunks have a higher share of repeated words, which are encoded only once.
ENCODING_CHUNK_BYTES = 6 << 20
_REMEMBERED_BYTES = 10 << 20

# The byte-level BPE pre-tokenization pattern, and the bytes that its vocabulary files store without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A space or newline followed by visible characters from Latin to Cyrillic; further newlines may not come last.
_PLAIN_WORD = r"^[ \n][\n!-~¡-ӿ]*[!-~¡-ӿ]$"
_PLAIN_WORD_BYTES = 100


class Vocabulary:
    """Base tokenizer that encodes texts word by word. This is exact because no token spans a word boundary."""

    def __init__(self, size: int, fallback_ids: Sequence[int]):
        self.id_type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.is_fallback = np.isin(np.arange(size), fallback_ids)
        self._words = pa.array([], pa.string())
        self._ids = self.as_lists([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offset of each text."""
        ids, word_indices, text_offsets = self._look_up(texts)
        values, offsets = arrays.flatten_lists(ids.take(word_indices))
        return values, offsets[text_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        ids, word_indices, text_offsets = self._look_up(texts)
        return np.diff(
            arrays.sizes_to_offsets(ids.value_lengths().take(word_indices).to_numpy())[
                text_offsets
            ]
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Preprocess texts before they are split into words."""
        return texts

    def word_borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in UTF-8 `data`, including its end, that no token can span."""
        return _whitespace_start_mask(data, data == 0x20)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words include their leading whitespace."""
        raise NotImplementedError

    def spellings(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        raise NotImplementedError

    def as_lists(self, ids: list[list[int]]) -> pa.ListArray:
        """Convert Python lists of token ids to an Arrow list array with this vocabulary's id type."""
        values = np.fromiter(itertools.chain.from_iterable(ids), self.id_type)
        return arrays.to_list_array(
            values, arrays.sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return the token ids of the distinct words, each word's dictionary index, and each text's offset in words."""
        data, offsets = arrays.to_byte_buffer(self.prepare(texts))
        is_boundary = self.word_borders(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = (
            arrays.to_binary_array(data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        while self._words.nbytes > _REMEMBERED_BYTES:
            oldest_entries = slice(len(self._words) * 3 // 4)
            self._words, self._ids = (
                self._words[oldest_entries],
                self._ids[oldest_entries],
            )
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(uncached_words := dict_encoded.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._ids = pa.concat_arrays([self._ids, self.encode_words(uncached_words)])
            self._words = pa.concat_arrays([self._words, uncached_words])
        return (
            self._ids.take(cache_indices),
            dict_encoded.indices,
            np.searchsorted(word_offsets, offsets),
        )


class ByteLevelBPE(Vocabulary):
    """A byte-level BPE model in `tokenizers` format. Produces the same ids as that library, adding no special tokens.

    Short plain words are encoded by `tiktoken` with the same merge ranks, which is several times faster.
    """

    def __init__(self, model: bytes):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(model)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not getattr(pre_tokenizer, "use_regex", False)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "Expected a byte-level BPE tokenizer without normaliser or prefix space."
            )
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        partial_utf8_ids = [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
        super().__init__(tokenizer.get_vocab_size(), partial_utf8_ids)

    def word_borders(self, data: np.ndarray) -> np.ndarray:
        """Also split before newlines and trailing periods or commas, as the split pattern does, for more cache hits."""
        is_boundary = _whitespace_start_mask(data, (data == 0x20) | (data == 0x0A))
        punct_indices = (
            np.flatnonzero(
                is_boundary[2:] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
            )
            + 1
        )
        is_boundary[
            punct_indices[
                (data[punct_indices - 1] >= ord("a"))
                & (data[punct_indices - 1] <= ord("z"))
            ]
        ] = True
        return is_boundary

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        is_short = pc.less_equal(pc.binary_length(words), _PLAIN_WORD_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD))
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_bytes, word_offsets = arrays.to_byte_buffer(words.filter(is_plain))
        ids = self._merger.encode_to_numpy(
            plain_bytes.tobytes().decode(), disallowed_special=()
        )
        id_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        other_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_plain).tolist()
        ]
        all_ids = pa.concat_arrays(
            [
                arrays.to_list_array(ids.astype(self.id_type), id_offsets),
                self.as_lists(other_ids),
            ]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def spellings(self) -> list[bytes]:
        decode = self._merger.decode_single_token_bytes
        return [
            decode(token_id) if size else b""
            for token_id, size in enumerate(self._token_bytes)
        ]


class ByteLevelBpeTokenizer(ByteLevelBPE):
    """Byte-level BPE that, like SentencePiece, adds a prefix space and treats special tokens as plain text."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self._tokenizer.encode_special_tokens = True

    def prepare(self, texts: pa.Array) -> pa.Array:
        return add_prefix_space(texts)


class SentencePieceTokenizer(Vocabulary):
    """A SentencePiece model with the default settings of splitting on whitespace and adding a prefix space."""

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.pieces = processor.id_to_piece(list(range(len(processor))))
        if processor.normalize("a") != "▁a" or any(
            "▁" in piece.lstrip("▁") for piece in self.pieces
        ):
            raise ValueError(
                "Expected a SentencePiece model with a dummy prefix and no piece that spans words."
            )
        self.final_space = processor.normalize("a ").removeprefix("▁a")
        self.byte_ids = [
            token_id
            for token_id in range(len(processor))
            if processor.is_byte(token_id)
        ]
        super().__init__(
            len(processor),
            [processor.unk_id(), *self.byte_ids[:0x09], *self.byte_ids[0x0E:]],
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return add_prefix_space(texts)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        unprefixed_words = [word[1:] for word in words.tolist()]
        space_ids = [self.processor.piece_to_id(piece) for piece in self.final_space]
        encoded = self.processor.encode(unprefixed_words, num_threads=1)
        return self.as_lists(
            [ids if word else space_ids for word, ids in zip(unprefixed_words, encoded)]
        )

    def spellings(self) -> list[bytes]:
        token_bytes = [piece.replace("▁", " ").encode() for piece in self.pieces]
        for token_id in self.byte_ids:
            token_bytes[token_id] = bytes.fromhex(
                self.pieces[token_id].removeprefix("<0x").removesuffix(">")
            )
        return token_bytes


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file from a path on the submitting machine or a file name in `$TOKENIZER_DIR`."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def share(
    spark: SparkSession, name: str, kind: type[Vocabulary] | None = None
) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's cached tokenizer."""
    kind = kind or (ByteLevelBPE if name.endswith(".json") else SentencePieceTokenizer)
    broadcast = spark.sparkContext.broadcast(
        {"model": Path(resolve_tokenizer_path(name)).read_bytes()}
    )

    def get_vocabulary() -> Vocabulary:
        if "vocabulary" not in broadcast.value:
            broadcast.value["vocabulary"] = kind(broadcast.value["model"])
        return broadcast.value["vocabulary"]

    return get_vocabulary


def append_eos_token(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each encoded text and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _whitespace_start_mask(data: np.ndarray, is_whitespace: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in `data`, including its end, where whitespace follows a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > 0x20)
    # These are the UTF-8 lead bytes of the other Unicode spaces and of SentencePiece's whitespace marker.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary
