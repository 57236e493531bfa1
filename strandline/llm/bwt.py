"""Build Burrows-Wheeler transforms (BWTs) of text shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014): pass h holds the interleave of the shards' suffixes sorted by
their first h bytes, and one backward step in each BWT extends it to h + 1 bytes. As in Beller et al.
(2013), only blocks split by the previous pass are processed again, so each boundary between two suffixes
is found once, in the pass whose number equals their longest common prefix (LCP) length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from strandline.kernels.arrays import expand_ranges, start_offsets
from strandline.llm.batches import sizes_to_bounds, run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 1 << 21
_BIT = 1 << np.arange(64, dtype=np.uint64)
_BITS_BELOW = _BIT - 1


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a cyclic text, sorted on at least `depth` bytes using generalised prefix doubling."""
    if not 0 < len(text) <= MAX_SHARD_BYTES:
        raise ValueError(
            f"a shard must have 1 to {MAX_SHARD_BYTES} bytes, not {len(text)}"
        )
    position_bits = max(len(text) - 1, 255).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    # Prose has few distinct byte pairs, so pair ranks fit a longer prefix into the first key than raw bytes would.
    pairs = text.astype(np.int64) << 8 | np.roll(text, -1)
    pair_ranks = start_offsets(np.bincount(pairs) > 0).astype(np.uint64)
    ranks = pair_ranks[pairs]
    rank_bits = max(int(pair_ranks[-1]), 255).bit_length()
    prefix_length = 2
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        keys = np.sort(keys << position_bits | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        rank_bits = position_bits
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_starts(keys >> position_bits), dtype=np.uint64) - 1


class BurrowsWheelerTransform:
    """The BWT of one cyclic shard, stored both run-length encoded and as one bitmap per byte value."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = sort_suffixes(text, depth)
        bwt = text[self.suffixes - 1].astype(np.int64)
        is_run_start = run_starts(bwt)
        self._run_bytes = bwt[is_run_start]
        self._runs_before = sizes_to_bounds(is_run_start)
        rows = np.arange(len(text))
        self._words = len(text) // 64 + 1
        self._bitmaps = np.zeros(256 * self._words, np.uint64)
        np.add.at(self._bitmaps, bwt * self._words + (rows >> 6), _BIT[rows & 63])
        self._bits_before = start_offsets(
            np.bitwise_count(self._bitmaps).astype(np.int64)
        )

    def extensions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return left extensions, encoded as 256 * i + byte for each byte preceding a suffix in rows low[i]:high[i]."""
        blocks = np.flatnonzero(high > low)
        first_run = self._runs_before[low[blocks] + 1] - 1
        n_runs = self._runs_before[high[blocks]] - first_run
        return (
            np.repeat(blocks << 8, n_runs)
            | self._run_bytes[expand_ranges(first_run, n_runs)]
        )

    def step_back(self, byte: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Map the boundaries before `rows` to their positions after prepending `byte` to the suffixes (LF mapping)."""
        word_indices = byte * self._words + (rows >> 6)
        return self._bits_before[word_indices] + np.bitwise_count(
            self._bitmaps[word_indices] & _BITS_BELOW[rows & 63]
        )


class MergedIntervals(NamedTuple):
    """Intervals of merged suffixes that share their first `depth` bytes.

    Interval i holds rows interleave[s, i]:interleave[s, i + 1] of each shard s, and shares a prefix of
    common_prefixes[i] bytes with the previous interval.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedIntervals:
    """Interleave the shards' suffixes without comparing or sorting the suffixes themselves."""
    high = np.array([[len(shard.suffixes)] for shard in shards])
    low, total = np.zeros_like(high), high.sum()
    interleave = np.zeros((len(shards), total + 1), np.int32)
    lcp = np.full(total + 1, depth, np.int32)
    interleave[:, -1:], lcp[[0, total]] = high, 0

    def step_back(
        byte: np.ndarray, boundaries: np.ndarray, block: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [
                shard.step_back(byte, rows[block])
                for shard, rows in zip(shards, boundaries)
            ]
        )

    for prefix_length in range(depth):
        # Each shard's extensions are already ordered by block, so the stable sort is mostly a merge.
        extensions = np.sort(
            np.concatenate(
                list(map(BurrowsWheelerTransform.extensions, shards, low, high))
            ),
            kind="stable",
        )
        extensions = extensions[run_starts(extensions)]
        block, byte = extensions >> 8, extensions & 255
        high = step_back(byte, high, block)
        boundaries = high.sum(axis=0)
        unseen = np.flatnonzero(lcp[boundaries] == depth)
        if not len(unseen):
            break
        low, high, boundaries = (
            step_back(byte[unseen], low, block[unseen]),
            high.take(unseen, axis=1),
            boundaries[unseen],
        )
        interleave[:, boundaries], lcp[boundaries] = high, prefix_length
    interval_bounds = np.flatnonzero(lcp < depth)
    return MergedIntervals(
        interleave.take(interval_bounds, axis=1), lcp[interval_bounds[:-1]]
    )


def occurrences(
    texts: Sequence[np.ndarray], weights: np.ndarray, depth: int
) -> np.ndarray:
    """For each position, in shard order, sum the weights of all positions that start with the same `depth` bytes."""
    shards = [BurrowsWheelerTransform(text, depth) for text in texts]
    interval_ids = [np.empty(len(text), np.int64) for text in texts]
    for shard_interval_ids, shard, boundaries in zip(
        interval_ids, shards, merge(shards, depth).interleave
    ):
        shard_interval_ids[shard.suffixes] = np.repeat(
            np.arange(len(boundaries) - 1), np.diff(boundaries)
        )
    interval_ids = np.concatenate(interval_ids)
    return np.bincount(interval_ids, weights)[interval_ids]
