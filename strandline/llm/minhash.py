"""Shingle sets, MinHash signatures, and similarity clustering over bounded groups of either."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import expand_ranges, start_offsets
from strandline.llm.batches import mix64, sorted_distinct, split_words

SIGNATURE_DTYPE = np.dtype(np.uint16)
# False-negative probability of signature verification for a pair exactly at the similarity threshold.
_VERIFICATION_RISK = 1e-8
_KEY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches texts whose word shingles have a Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no band with probability (1 - s^rows)^bands: by default 3 in a million
    at 0.8, and 7 in a billion at 0.85. Lower thresholds need fewer rows or more bands.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_words` is one shingle."""
        words = split_words(texts, fold_case=True)
        width = self.shingle_words
        n_words = np.diff(words.bounds)
        starts = start_offsets(n_words + width)
        padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
        padded[expand_ranges(starts, n_words)] = words.hashes()[words.codes]
        shingles = mix64(padded)
        for offset in range(1, width):
            shingles = mix64(shingles[:-1] + padded[offset:])
        stops = starts + np.maximum(n_words - width + 1, n_words > 0)
        return [
            sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)
        ]

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd multipliers and offsets for the universal multiply-add hash family on 32-bit keys."""
        coefficients = mix64(
            np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64)
        )
        multipliers, offsets = coefficients.astype(np.uint32).reshape(2, -1, 1)
        return multipliers | 1, offsets

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature: the low bits of the set's minimum under each hash function."""
        multipliers, offsets = self._hash_functions
        keys = shingles.astype(np.uint32)
        minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            minima = np.minimum(
                minima,
                (multipliers * keys[start : start + _KEY_BATCH_SIZE] + offsets).min(
                    axis=1
                ),
            )
        return minima.astype(SIGNATURE_DTYPE).tobytes()

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of equal signature values that a matching pair has with near certainty."""
        n = self.bands * self.rows
        threshold = self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= _VERIFICATION_RISK for probability in binomial_cdf)

    def roots_by_signature(self, signatures: pa.Array) -> np.ndarray:
        """Return each signature's component root, connecting pairs with at least `least_agreement` equal values."""
        minima = np.frombuffer(
            b"".join(signatures.to_pylist()), SIGNATURE_DTYPE
        ).reshape(len(signatures), -1)
        return _find_component_roots(
            len(minima),
            lambda node, candidates: (minima[candidates] == minima[node]).sum(1)
            >= self.least_agreement,
        )

    def roots_by_set(self, sets: pa.ListArray) -> np.ndarray:
        """Return each set's component root by exact Jaccard similarity. The bitsets hold only shared shingles."""
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        codes = sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
        columns = start_offsets(is_shared)[codes[shared_mask]]
        bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            rows * bitsets.shape[1] + columns // 64,
            1 << (columns % 64).astype(np.uint64),
        )

        def is_similar(node: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[node]).sum(
                1, dtype=np.int64
            )
            return 100 * intersection >= self.min_percent * (
                sizes[candidates] + sizes[node] - intersection
            )

        return _find_component_roots(len(sets), is_similar)


def _find_component_roots(
    n: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each node's connected component. Visited nodes are not retested."""
    roots = np.arange(n)
    unvisited = np.arange(n)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_adjacent(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots
