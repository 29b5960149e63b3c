"""SentencePiece encoding via suffix-array matching, and the corresponding decoder.

Each task concatenates the uncached words in a batch and builds their suffix array. Two binary searches per
vocabulary piece give the range of all its occurrences. These matches are the edges of a lattice; they are sorted by
position and relaxed from left to right, vectorized across all words.

For a unigram model, relaxation keeps the edge with the best total score (Viterbi). A BPE model has no such
objective, but a segmentation is its encoding if and only if every adjacent pair of pieces is compatible, meaning
that encoding the pair on its own yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). Relaxation therefore keeps the one edge compatible with the edge selected at its start. In both
cases the ids match the `sentencepiece` library, which is only used here to load the model and normalize characters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.llm import arrays, vocabularies
from tallygate.llm.corpus import CHUNK_BYTES, map_batches, map_texts, exclude_columns

_LATTICE_CHARS = 1 << 18
_PAIR_CACHE_SLOTS = 2_097_143

# SentencePiece's penalty for an unknown character (subtracted from the lowest piece score) and its surface form.
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "


def encode(
    docs: DataFrame,
    model: str = vocabularies.SENTENCEPIECE_FILE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text as piece `ids` and flag whether it round-trips through decoding (`lossless`).

    A null or empty text has no ids and is lossless. Rows are processed independently, without a shuffle, so
    document ids may be null or duplicated. Models with user-defined symbols are not supported.
    """
    get_lattice = vocabularies.share(docs.sparkSession, model, PieceLattice)

    def encode_texts(texts: pa.Array) -> list:
        ids, offsets = get_lattice().encode(texts)
        decoded_texts = get_lattice().decode(ids, offsets)
        return [
            arrays.to_list_array(ids, offsets),
            [decoded == text for decoded, text in zip(decoded_texts, texts.tolist())],
        ]

    return map_texts(
        docs,
        encode_texts,
        "ids array<int>, lossless boolean",
        keep,
        vocabularies.ENCODING_CHUNK_BYTES,
    )


def decode(
    df: DataFrame,
    model: str = vocabularies.SENTENCEPIECE_FILE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `ids` into `text`.

    Null lists and control ids produce no text, null or out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    get_lattice = vocabularies.share(df.sparkSession, model, PieceLattice)
    keep_cols = [f"`{name}`" for name in exclude_columns(keep, "text")]

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(
                batch.columns[-1].offsets.to_numpy(), CHUNK_BYTES
            ):
                *passthrough, ids = batch[chunk].columns
                offsets = arrays.sizes_to_offsets(ids.value_lengths().to_numpy())
                yield [
                    *passthrough,
                    get_lattice().decode(
                        ids.flatten().fill_null(-1).to_numpy(), offsets
                    ),
                ]

    schema = df.selectExpr(*keep_cols, "string(NULL) AS text").schema
    return map_batches(
        df.selectExpr(*keep_cols, "coalesce(ids, array())"), decode_ids, schema
    )


class PieceLattice(vocabularies.SentencePieceTokenizer):
    """A SentencePiece tokenizer that segments words using a lattice of suffix-array matches."""

    def __init__(self, model: bytes):
        super().__init__(model)
        processor = self.processor
        self._unknown = processor.unk_id()
        self._scores = np.array(processor.get_score(list(range(len(processor)))))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(self.pieces)
            if not any(check(i) for check in reserved_checks)
        }
        self._scores[self._unknown] = (
            self._scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )
        self._merges = None if self._is_unigram() else _MergeOrder(vocab, self._scores)
        self._sought = np.array(
            self._merges.reachable if self._merges else list(vocab.values())
        )
        patterns = np.array([self.pieces[piece_id] for piece_id in self._sought])
        self._spellings = patterns.view("<u4").reshape(len(patterns), -1)
        self._lengths = np.ones(len(processor), np.int32)
        self._lengths[self._sought] = np.char.str_len(patterns)
        self._surfaces = pa.array(
            [self._surface(piece_id) for piece_id in range(len(processor))]
        )
        self._opens_word = np.array([piece.startswith("▁") for piece in self.pieces])

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        stripped = [word[1:] for word in words.tolist()]
        normalized = [
            form if word else self.final_space
            for word, form in zip(stripped, self.processor.normalize(stripped))
        ]
        batches = arrays.iter_chunk_slices(
            arrays.sizes_to_offsets(list(map(len, normalized))), _LATTICE_CHARS
        )
        return pa.concat_arrays([self._segment(normalized[batch]) for batch in batches])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids, stripping the leading space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self._unknown)
        data, byte_offsets = arrays.to_byte_buffer(self._surfaces.take(ids))
        begin = byte_offsets[offsets[:-1]]
        end = byte_offsets[offsets[1:]]
        non_empty = begin < end
        begin[non_empty] += self._opens_word[
            ids[np.searchsorted(byte_offsets, begin[non_empty], "right") - 1]
        ]
        return [
            str(data[a:b], "utf-8", "replace")
            for a, b in zip(begin.tolist(), end.tolist())
        ]

    def _segment(self, words: list[str]) -> pa.ListArray:
        code_points = arrays.code_points("".join(words))
        word_starts = arrays.sizes_to_offsets(list(map(len, words)))
        starts, pieces = self._edges(code_points, word_starts)
        ends = starts + self._lengths[pieces]
        # No edge crosses a cut point, so the spans between cut points are independent.
        size = len(code_points) + 1
        is_cut = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size)
                - np.bincount(ends, minlength=size)
            )
            == 0
        )
        last_piece = self._relax(starts, ends, pieces, is_cut)

        on_path = is_cut.copy()
        cursor = np.flatnonzero(is_cut)[1:]
        while len(cursor):
            cursor = cursor - self._lengths[last_piece[cursor]]
            on_path[cursor] = True
            cursor = cursor[~is_cut[cursor]]
        bounds = np.flatnonzero(on_path)
        ids, id_offsets = self._spell_unknown(
            last_piece[bounds[1:]], code_points[bounds[:-1]]
        )
        return arrays.to_list_array(
            ids.astype(self.id_type), id_offsets[np.searchsorted(bounds, word_starts)]
        )

    def _edges(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of each match within a word. Out-of-vocabulary characters match as unknown."""
        suffixes, first, count = _find_occurrences(
            code_points, self._spellings, self._lengths[self._sought]
        )
        starts = suffixes[arrays.ranges(first, count)]
        pieces = np.repeat(self._sought, count)
        lengths = self._lengths[pieces]
        in_word = (
            starts + lengths <= np.repeat(word_starts[1:], np.diff(word_starts))[starts]
        )
        unknown = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=len(code_points)) == 0
        )
        return np.append(starts[in_word], unknown), np.append(
            pieces[in_word], np.full(len(unknown), self._unknown)
        )

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_cut: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece on the best path to each position. All spans advance one character per step."""
        span_start = np.maximum.accumulate(np.where(is_cut, np.arange(len(is_cut)), 0))
        position = ends - span_start[starts]
        order = np.argsort(
            position.astype(np.min_scalar_type(position.max(initial=0))), kind="stable"
        )
        last_piece = np.zeros(len(is_cut), np.int64)
        best_score = np.full(len(is_cut), -np.inf)
        for begin, stop in itertools.pairwise(arrays.run_offsets(position[order])):
            start, end, piece = (
                column[order[begin:stop]] for column in (starts, ends, pieces)
            )
            if self._merges:
                selected = is_cut[start]
                interior = np.flatnonzero(~selected)
                selected[interior] = self._merges.stay_apart(
                    last_piece[start[interior]], piece[interior]
                )
            else:
                path_score = (
                    np.where(is_cut[start], 0, best_score[start]) + self._scores[piece]
                )
                np.maximum.at(best_score, end, path_score)
                selected = path_score == best_score[end]
            last_piece[end[selected]] = piece[selected]
        return last_piece

    def _spell_unknown(
        self, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, or collapse each run to one id. Return the ids and offsets."""
        is_unknown = ids == self._unknown
        sizes = np.ones(len(ids), np.int64)
        if not self.byte_ids:
            sizes[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            return np.repeat(ids, sizes), arrays.sizes_to_offsets(sizes)
        sizes[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(ids, sizes)
        utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = np.take(
            self.byte_ids, np.frombuffer(utf8_bytes, np.uint8)
        )
        return ids, arrays.sizes_to_offsets(sizes)

    def _surface(self, piece_id: int) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(self.pieces[piece_id][3:5])
        if piece_id == self._unknown:
            return _UNKNOWN_SURFACE.encode()
        return (
            b""
            if self.processor.is_control(piece_id)
            else self.pieces[piece_id].replace("▁", " ").encode()
        )

    def _is_unigram(self) -> bool:
        """Probe for n-best encoding, which only unigram models support. The library does not expose the model type."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True


class _MergeOrder:
    """BPE merge history for each piece: the score of every merge and the first and last symbols before that merge."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = vocab_size = len(scores)
        shape = (vocab_size, max(map(len, ids)))
        self._score = np.full(shape, -np.inf)
        self._head, self._tail = np.zeros((2, *shape), np.int64)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        self.reachable = [
            piece_id
            for piece, piece_id in ids.items()
            if self._record(piece, ids, piece_scores)
        ]
        merge_scores = {
            ids[piece[:split]] * vocab_size + ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        } | {vocab_size * vocab_size: -np.inf}
        self._joins, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )
        self._verdicts = np.full(_PAIR_CACHE_SLOTS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each concatenated pair encodes back to the same two pieces. Recent results are cached."""
        pairs = left * self._size + right
        entries = self._verdicts[pairs % _PAIR_CACHE_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            self._verdicts[keys % _PAIR_CACHE_SLOTS] = computed = (
                keys << 1 | self._replay(*np.divmod(keys, self._size))
            )
            entries[misses] = computed[inverse]
        return entries & 1 == 1

    def _record(
        self, piece: str, ids: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record the merges for `piece` (highest score first, then leftmost) and return whether they produce it."""
        symbols, piece_id = list(piece), ids[piece]
        if not all(symbol in ids for symbol in symbols):
            return False
        for step in itertools.count():
            self._head[piece_id, step], self._tail[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                piece_scores.get(a + b, -np.inf) for a, b in itertools.pairwise(symbols)
            ]
            if (score := max(pair_scores, default=-np.inf)) == -np.inf:
                return len(symbols) == 1
            self._score[piece_id, step], i = score, pair_scores.index(score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave the merges of both pieces and return True where no cross-boundary merge takes priority."""
        score = self._score.ravel()
        head = self._head.ravel()
        tail = self._tail.ravel()
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._score.shape[1]
        right = right * self._score.shape[1]
        while len(pending):
            boundary_pair = tail[left] * self._size + head[right]
            index = np.searchsorted(self._joins, boundary_pair)
            boundary_score = np.where(
                self._joins[index] == boundary_pair, self._join_scores[index], -np.inf
            )
            merged = (boundary_score > score[left]) & (boundary_score >= score[right])
            compatible[pending[merged]] = False
            active = ~merged & (np.maximum(score[left], score[right]) > -np.inf)
            left_first = score[left] >= score[right]
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return compatible


def _find_occurrences(
    code_points: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the suffix array of `code_points`, plus each pattern's first matching index in it and match count.

    Suffixes are sorted only up to the longest pattern length, using keys that pack several characters per integer.
    """
    alphabet = np.unique(code_points)
    char_ranks = np.zeros(max(code_points.max(initial=0), patterns.max()) + 1, np.int64)
    char_ranks[alphabet] = np.arange(1, len(alphabet) + 1)
    depth = patterns.shape[1]
    bits = max(1, len(alphabet).bit_length())
    text = np.append(char_ranks[code_points], np.zeros(depth, np.int64))
    patterns = np.where(np.arange(depth) < lengths[:, None], char_ranks[patterns], 0)
    levels = list(itertools.batched(range(depth), 62 // bits))
    keys = [
        sum(text[i : i + len(code_points)] << bits * (level[-1] - i) for i in level)
        for level in levels
    ]
    suffixes = np.lexsort(keys[::-1])

    low = np.zeros(len(patterns), np.int64)
    high = np.where(np.count_nonzero(patterns, axis=1) == lengths, len(code_points), 0)
    for level, key in zip(levels, keys):
        active = np.flatnonzero((lengths > level[0]) & (low < high))
        lower_key = sum(patterns[active, i] << bits * (level[-1] - i) for i in level)
        upper_key = lower_key + (
            1 << bits * np.maximum(level[-1] + 1 - lengths[active].astype(np.int64), 0)
        )
        sorted_keys = key[suffixes]
        low[active], high[active] = [
            _bisect(sorted_keys, bound, low[active], high[active])
            for bound in (lower_key, upper_key)
        ]
    return suffixes, low, high - low


def _bisect(
    sorted_keys: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each value's leftmost insertion point within its own `low:high` range (a vectorized `bisect_left`)."""
    for step in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = np.minimum(low + (1 << step), high)
        low = np.where(sorted_keys[probe - 1] < values, probe, low)
    return low
