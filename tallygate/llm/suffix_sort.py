"""Merge sort for suffixes, using polynomial hashes for comparisons.

Given precomputed prefix hashes, a binary search finds the longest common prefix (LCP) of two suffixes and the next
byte determines their order, so each comparison takes logarithmic time. The final order is verified against the raw
bytes and the sort is retried with another base after a hash collision, so the result is always exact.

The first attempt hashes modulo 2**64, which is free through integer overflow. Some long strings collide modulo 2**64
for every base, so all retries use a prime modulus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np

from tallygate.llm import arrays

HASH_BASE = 0x9E3779B97F4A7C15

_BASES = range(HASH_BASE, HASH_BASE + 64, 2)
# Small enough for the sum of 2**24 residues to fit into 64 bits.
_PRIME = 2**40 - 87


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group defined by `group_offsets`.

    Returns the suffix array and the LCP array, which holds the length of each entry's common prefix with the
    previous entry, or -1 for the first entry in a group.
    """
    non_first_indices = np.setdiff1d(
        np.arange(len(suffixes)), group_offsets, assume_unique=True
    )
    for attempt, base in enumerate(bases or _BASES):
        hashed = _HashedSuffixes(
            suffixes,
            (_mod_prime_hashes if attempt else _wrapping_hashes)(suffixes, base),
        )
        order = hashed.merge_sort(group_offsets)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = hashed.common_extension(previous, current)
        if hashed.confirms(previous, current, lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_indices] = lcp
            return order, lcp_array
    raise ArithmeticError("The hashes collided under every base.")


def powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def _wrapping_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    terms = suffixes * powers(base, suffixes.shape[1])
    return np.cumsum(terms, axis=1, out=terms)


def _mod_prime_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    weights = itertools.accumulate(
        [base % _PRIME] * suffixes.shape[1],
        lambda power, factor: power * factor % _PRIME,
    )
    return (
        np.cumsum(suffixes * np.fromiter(weights, np.uint64) % _PRIME, axis=1) % _PRIME
    )


class _HashedSuffixes:
    """Fixed-length suffixes and their prefix hashes. Methods are vectorized over pairs of suffixes."""

    def __init__(self, suffixes: np.ndarray, hashes: np.ndarray):
        self._bytes = suffixes
        self._depth = suffixes.shape[1]
        self._hashes = hashes.ravel()

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes of suffixes `a` and `b`, based on their hashes."""
        hashes, depth = self._hashes, self._depth
        a, b = a * depth - 1, b * depth - 1
        lcp = np.full(len(a), depth)
        unequal = np.flatnonzero(hashes[a + depth] != hashes[b + depth])
        a = a[unequal]
        b = b[unequal]
        length = np.zeros(len(unequal), np.int64)
        for step in reversed(range((depth - 1).bit_length())):
            candidate = np.minimum(length + (1 << step), depth)
            length = np.where(
                hashes[a + candidate] == hashes[b + candidate], candidate, length
            )
        lcp[unequal] = length
        return lcp

    def merge_sort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Run a bottom-up merge sort on all groups at once and return the sorted indices."""
        order = np.arange(len(self._bytes))
        index_in_group = order - np.repeat(group_offsets[:-1], np.diff(group_offsets))
        group_end = np.repeat(group_offsets[1:], np.diff(group_offsets))
        for level in range(int(index_in_group.max(initial=0)).bit_length()):
            width = 1 << level
            middle = np.flatnonzero(index_in_group % (2 * width) == width)
            middle = middle[~self._in_order(order[middle - 1], order[middle])]
            self._merge(
                order, middle, width, np.minimum(group_end[middle] - middle, width)
            )
        return order

    def confirms(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair shares exactly `lcp` leading bytes and is in sorted order."""
        differs = self._bytes[a] != self._bytes[b]
        actual_lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), self._depth)
        return bool((actual_lcp == lcp).all() and self._decides(a, b, lcp).all())

    def _merge(
        self, order: np.ndarray, middle: np.ndarray, width: int, right_sizes: np.ndarray
    ) -> None:
        """Merge runs in place: position right-run entries by binary search, then fill the gaps from the left run."""
        right_indices = arrays.ranges(middle, right_sizes)
        left_end = np.repeat(middle, right_sizes)
        right_entries = order[right_indices]
        insert_at = left_end - width
        for step in reversed(range(width.bit_length())):
            candidate = np.minimum(insert_at + (1 << step), left_end)
            insert_at = np.where(
                self._in_order(order[candidate - 1], right_entries),
                candidate,
                insert_at,
            )
        left_entries = order[arrays.ranges(middle - width, np.full(len(middle), width))]
        order[arrays.ranges(middle - width, width + right_sizes)] = -1
        # Hash collisions can make insertion points decrease; the running max keeps `order` a permutation until verified.
        order[np.maximum.accumulate(insert_at) + right_indices - left_end] = (
            right_entries
        )
        order[order < 0] = left_entries

    def _in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._decides(a, b, self.common_extension(a, b))

    def _decides(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        byte_index = np.minimum(lcp, self._depth - 1)
        return self._bytes[a, byte_index] <= self._bytes[b, byte_index]
