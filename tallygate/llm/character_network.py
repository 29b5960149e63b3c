"""A small character-level CNN that classifies strings as secrets or non-secrets."""

from __future__ import annotations

import itertools
import math
import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallygate.llm import arrays
from tallygate.llm.learning import Adam, sigmoid

# Input window widths in characters: left context, candidate value and right context.
BEFORE, VALUE, AFTER = 20, 40, 8

_ZONES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, BEFORE + VALUE + AFTER),
)
_SYMBOLS = 128
_EMBEDDING = 8
_KERNEL = 4
_FILTERS = 24
_HIDDEN = 16
_TRAINING_BATCH, _SCORING_BATCH = 64, 1024


class RecallWarning(UserWarning):
    """Issued when a detector's recall on the validation set is below the requested minimum."""


class SecretCandidate(NamedTuple):
    """A potential secret with its left and right context."""

    before: str
    value: str
    after: str


class CharacterCNN:
    """A CNN with character embeddings, one convolutional layer, piecewise pooling and two dense layers.

    Each feature map is max-pooled over the left context, value and right context, and mean-pooled over the value.
    """

    def __init__(self, rng: np.random.Generator):
        def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
            return [
                rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]

        layers = [
            *init_layer(_KERNEL * _EMBEDDING, _FILTERS),
            *init_layer(4 * _FILTERS, _HIDDEN),
            *init_layer(_HIDDEN, 1),
        ]
        embedding = rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING))
        # Give characters of the same class similar initial embeddings, so a few thousand examples are enough.
        embedding[:, :3] += [
            [c.islower(), c.isupper(), c.isdigit()] for c in map(chr, range(_SYMBOLS))
        ]
        self.parameters = [values.astype(np.float32) for values in (embedding, *layers)]

    def logits(self, candidates: Sequence[SecretCandidate]) -> np.ndarray:
        """Return uncalibrated log-odds per candidate. Long values get the maximum across all their windows."""
        logits = np.full(len(candidates), -np.inf)
        for batch in itertools.batched(iter_input_windows(candidates), _SCORING_BATCH):
            candidate_idx, windows = zip(*batch)
            np.maximum.at(
                logits, list(candidate_idx), self.forward(encode_windows(windows))[0]
            )
        return logits

    def fit(
        self,
        candidates: Sequence[SecretCandidate],
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train by minimizing log loss. Each window inherits its candidate's label."""
        candidate_idx, windows = zip(*iter_input_windows(candidates))
        inputs = encode_windows(windows)
        targets = labels[list(candidate_idx)].astype(np.float32)
        optimizer = Adam(self.parameters, rate=0.01)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(inputs)), -(-len(inputs) // _TRAINING_BATCH)
            ):
                optimizer.step(self.gradients(inputs[batch], targets[batch]))

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the logit of each window, followed by the activations needed by `gradients`."""
        embedding, kernel, kernel_bias, dense, dense_bias, output, output_bias = (
            self.parameters
        )
        padded = np.pad(inputs, ((0, 0), ((_KERNEL - 1) // 2, _KERNEL // 2)))
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1)
        patches = embedding.take(ngrams, axis=0).reshape(inputs.size, -1)
        conv = np.maximum(patches @ kernel + kernel_bias, 0).reshape(*inputs.shape, -1)
        value_mask = (inputs[:, _ZONES[1], None] > 0).astype(conv.dtype)
        mean_weights = value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        pooled = np.hstack(
            [
                *(conv[:, zone].max(axis=1) for zone in _ZONES),
                (conv[:, _ZONES[1]] * mean_weights).sum(axis=1),
            ]
        )
        hidden = np.maximum(pooled @ dense + dense_bias, 0)
        return (
            (hidden @ output + output_bias)[:, 0],
            ngrams,
            patches,
            conv,
            mean_weights,
            pooled,
            hidden,
        )

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss for each parameter using backpropagation."""
        _, kernel, _, dense, _, output, _ = self.parameters
        logits, ngrams, patches, conv, mean_weights, pooled, hidden = self.forward(
            inputs
        )
        d_logits = (sigmoid(logits) - targets)[:, None] / len(inputs)
        d_hidden = d_logits @ output.T * (hidden > 0)
        *d_maxes, d_mean = np.split((d_hidden @ dense.T)[:, None], 4, axis=2)
        d_conv = np.zeros_like(conv)
        for zone, d_max in zip(_ZONES, d_maxes):
            np.put_along_axis(
                d_conv[:, zone],
                conv[:, zone].argmax(axis=1, keepdims=True),
                d_max,
                axis=1,
            )
        d_conv[:, _ZONES[1]] += d_mean * mean_weights
        d_conv = (d_conv * (conv > 0)).reshape(inputs.size, -1)
        d_patches = (d_conv @ kernel.T).reshape(-1, _EMBEDDING)
        char_ids = ngrams.ravel()
        return [
            np.column_stack(
                [np.bincount(char_ids, column, _SYMBOLS) for column in d_patches.T]
            ),
            *(patches.T @ d_conv, d_conv.sum(axis=0)),
            *(pooled.T @ d_hidden, d_hidden.sum(axis=0)),
            *(hidden.T @ d_logits, d_logits.sum(axis=0)),
        ]


class SecretDetector(NamedTuple):
    """A trained network with its calibration parameters, decision threshold and validation metrics."""

    network: CharacterCNN
    scale: float
    shift: float
    threshold: float
    recall: float
    precision: float

    def probabilities(self, candidates: Sequence[SecretCandidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(self.scale * self.network.logits(candidates) + self.shift)


def fit_detector(
    candidates: Sequence[SecretCandidate],
    labels: np.ndarray,
    min_recall: float,
    epochs: int = 4,
    seed: int = 0,
    seen: np.ndarray | None = None,
) -> SecretDetector:
    """Train on a stratified 75% split, then calibrate and select the threshold on the remaining 25%.

    The threshold is 0.5, lowered as needed to reach `min_recall`. The `seen` mask marks the candidates a scan
    would find; secrets outside it are false negatives at any threshold and count against recall.
    A `RecallWarning` is issued if they make `min_recall` unreachable.
    """
    rng = np.random.default_rng(seed)
    class_indices = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (False, True)
    ]
    if min(map(len, class_indices)) < 2:
        raise ValueError(
            "Training needs at least two secrets and two harmless findings."
        )
    val_idx = np.concatenate([indices[::4] for indices in class_indices])
    train_idx = np.setdiff1d(np.arange(len(labels)), val_idx)
    network = CharacterCNN(rng)
    network.fit([candidates[i] for i in train_idx], labels[train_idx], epochs, rng)

    logits = network.logits([candidates[i] for i in val_idx])
    is_secret = labels[val_idx]
    scale, shift = _fit_platt_scaling(logits, is_secret)
    probabilities = sigmoid(scale * logits + shift)
    is_scored = np.ones(len(val_idx), bool) if seen is None else seen[val_idx]
    top_probs = np.sort(probabilities[is_secret & is_scored])[::-1][
        : math.ceil(min_recall * (is_secret.sum() - 1)) + 1
    ]
    threshold = float(top_probs.min(initial=0.5))
    is_flagged = is_scored & (probabilities >= threshold)
    if (recall := float(is_flagged[is_secret].mean())) < min_recall:
        warnings.warn(
            f"No threshold finds {min_recall:.0%} of the secrets; the best finds {recall:.1%}",
            RecallWarning,
        )
    return SecretDetector(
        network, scale, shift, threshold, recall, float(is_secret[is_flagged].mean())
    )


def iter_input_windows(
    candidates: Sequence[SecretCandidate],
) -> Iterator[tuple[int, str]]:
    """Yield `(candidate index, window)` pairs whose fixed-length windows together cover each candidate's value."""
    for i, (before, value, after) in enumerate(candidates):
        padded = (
            before[-BEFORE:].rjust(BEFORE, "\0")
            + value.ljust(VALUE, "\0")
            + after[:AFTER].ljust(AFTER, "\0")
        )
        last_start = max(len(value) - VALUE, 0)
        for start in (*range(0, last_start, VALUE), last_start):
            yield i, padded[start : start + BEFORE + VALUE + AFTER]


def encode_windows(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as rows of ASCII codes, mapping all non-ASCII characters to the last code."""
    return (
        np.minimum(arrays.code_points("".join(windows)), _SYMBOLS - 1)
        .astype(np.intp)
        .reshape(len(windows), -1)
    )


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray
) -> tuple[float, float]:
    """Fit `sigmoid(scale * logit + shift)` to smoothed labels (Platt, 1999)."""
    targets = np.where(
        is_secret,
        (is_secret.sum() + 1) / (is_secret.sum() + 2),
        1 / ((~is_secret).sum() + 2),
    )
    params = np.array([1.0, 0.0])
    optimizer = Adam([params], rate=0.02)
    for _ in range(300):
        error = sigmoid(params[0] * logits + params[1]) - targets
        optimizer.step([np.array([error @ logits, error.sum()])])
    return float(params[0]), float(params[1])
