"""Shared training utilities for the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

# Hold out 20% of the documents for evaluation. Their labels must never be used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by lowest hash, so the result is independent of partitioning.

    Each task pre-filters its rows by a hash threshold, so the number of candidates does not grow with the task count.
    """
    fraction = 4 * max_rows / max(df.count(), 1)
    candidates = df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(*), 1) AS _lot"
    ).filter(f"_lot <= {fraction * 2**63}D")
    return candidates.distinct().orderBy("_lot").limit(max_rows).drop("_lot")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to every parameter."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
