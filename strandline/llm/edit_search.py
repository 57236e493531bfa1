"""Approximate multi-pattern matching using pigeonhole filtering and Myers' algorithm.

If a pattern is split into k + 1 pieces, any match with at most k edits contains one piece exactly.
Likewise, when the pieces are grouped into sections, at least one section has fewer edits than pieces.
Exact piece hits are therefore verified first against their section, which fits in a machine word,
and only then against the full pattern.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np

from strandline.kernels.arrays import expand_ranges
from strandline.llm.batches import SLICE_BYTES, SPACE, sizes_to_bounds, rolling_hashes

WORD_BITS = 64
_MIN_FILTER_BITS = 20
# Batch size for hit verification; each hit needs a lookup table of 256 machine words.
_HITS_PER_STEP = 1 << 13


def myers_distances(match_masks: Iterable, pattern_length, top_bit) -> Iterator:
    """Yield, for each text position, the minimum edit distance from a pattern to any substring ending there.

    Implements the bit-parallel recurrence of Myers (1999). Each mask marks the pattern positions that match
    the text symbol. Values are either arbitrary-precision Python integers or arrays with one search per element.
    """
    all_bits = top_bit | (top_bit - 1)
    vert_pos = all_bits
    vert_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & top_bit) != 0) - ((horiz_neg & top_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
        yield distance


def min_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    if pattern in text:
        return 0
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    distances = myers_distances(
        map(masks.__getitem__, text), len(pattern), 1 << (len(pattern) - 1)
    )
    return min(distances, default=len(pattern))


class PatternIndex:
    """Index of patterns, each at least `piece_bytes` long. A pattern with n full pieces allows up to n - 1 edits."""

    def __init__(self, patterns: list[bytes], piece_bytes: int):
        self._patterns = patterns
        self._piece_bytes = piece_bytes
        self._data = np.frombuffer(b"".join(patterns), np.uint8)
        bounds = sizes_to_bounds([len(pattern) for pattern in patterns])
        n_pieces = np.diff(bounds) // piece_bytes
        self._budgets = (n_pieces - 1).tolist()

        self._pattern_of = np.repeat(np.arange(len(patterns)), n_pieces)
        piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        self._offsets = piece_idx * piece_bytes
        starts = bounds[self._pattern_of] + self._offsets
        hashes = np.concatenate(
            list(
                map(
                    self._hashes_at,
                    np.array_split(starts, len(starts) // _HITS_PER_STEP + 1),
                )
            )
        )
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]
        self._filter_bits = max(_MIN_FILTER_BITS, len(hashes).bit_length() + 3)
        self._may_hit = np.zeros(1 << self._filter_bits, bool)
        self._may_hit[hashes >> (64 - self._filter_bits)] = True

        n_sections = -(-n_pieces // (WORD_BITS // piece_bytes))
        section_idx = (
            piece_idx * n_sections[self._pattern_of] // n_pieces[self._pattern_of]
        )
        self._section_of = sizes_to_bounds(n_sections)[self._pattern_of] + section_idx
        self._section_pieces = np.bincount(self._section_of)
        self._section_starts = starts[sizes_to_bounds(self._section_pieces)[:-1]]
        self._section_offsets = (
            starts - self._section_starts[self._section_of]
        ).astype(np.int8)

    def _hashes_at(self, starts: np.ndarray) -> np.ndarray:
        pieces = self._data[starts[:, None] + np.arange(self._piece_bytes)]
        return rolling_hashes(pieces.ravel(), self._piece_bytes)[
            :: self._piece_bytes
        ].copy()

    def _masks(self, section_ids: np.ndarray) -> np.ndarray:
        """Build a bitmask of the positions of each byte value in each given section."""
        lengths = self._section_pieces[section_ids] * self._piece_bytes
        section_data = self._data[
            expand_ranges(self._section_starts[section_ids], lengths)
        ]
        bits = 1 << expand_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        masks = np.zeros(len(section_ids) << 8, np.uint64)
        np.add.at(
            masks,
            np.repeat(np.arange(len(section_ids)) << 8, lengths) + section_data,
            bits,
        )
        return masks

    def search(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, minimum distance) for each text matching a pattern within its edit budget."""
        candidates = defaultdict(set)
        for slice_start in range(0, len(data) - self._piece_bytes + 1, SLICE_BYTES):
            positions, piece_ids = self._piece_hits(
                data[slice_start : slice_start + SLICE_BYTES + self._piece_bytes - 1]
            )
            positions += slice_start
            batches = [
                slice(offset, offset + _HITS_PER_STEP)
                for offset in range(0, len(positions) + 1, _HITS_PER_STEP)
            ]
            is_verified = np.concatenate(
                [
                    self._section_fits(data, positions[batch], piece_ids[batch])
                    for batch in batches
                ]
            )
            positions, piece_ids = positions[is_verified], piece_ids[is_verified]
            pairs = zip(
                (np.searchsorted(bounds, positions, "right") - 1).tolist(),
                self._pattern_of[piece_ids].tolist(),
            )
            for pair, match_start in zip(
                pairs, (positions - self._offsets[piece_ids]).tolist()
            ):
                candidates[pair].add(match_start)
        for (text_idx, pattern_idx), match_starts in candidates.items():
            text = data[bounds[text_idx] : bounds[text_idx + 1]]
            distance = self._distance_around(
                text, pattern_idx, np.sort(list(match_starts)) - bounds[text_idx]
            )
            if distance <= self._budgets[pattern_idx]:
                yield text_idx, pattern_idx, distance

    def _piece_hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = rolling_hashes(data, self._piece_bytes)
        positions = np.flatnonzero(
            self._may_hit[(hashes >> (64 - self._filter_bits)).view(np.int64)]
        )
        first_hit = np.searchsorted(self._hashes, hashes[positions])
        n_hits = np.searchsorted(self._hashes, hashes[positions], "right") - first_hit
        return (
            np.repeat(positions, n_hits),
            self._by_hash[expand_ranges(first_hit, n_hits)],
        )

    def _section_fits(
        self, data: np.ndarray, positions: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        section_ids = self._section_of[piece_ids]
        unique_ids, inverse = np.unique(section_ids, return_inverse=True)
        n_pieces = self._section_pieces[section_ids]
        mask_table = self._masks(unique_ids)
        mask_offsets = inverse << 8
        lengths = n_pieces * self._piece_bytes
        max_edits = n_pieces - 1
        starts = positions - self._section_offsets[piece_ids] - max_edits
        steps = range((lengths + 2 * max_edits).max(initial=1))
        masks = (
            mask_table[mask_offsets + data.take(starts + step, mode="clip")]
            for step in steps
        )
        return (
            reduce(
                np.minimum,
                myers_distances(masks, lengths, 1 << (lengths - 1).astype(np.uint64)),
            )
            <= max_edits
        )

    def _distance_around(
        self, text: np.ndarray, pattern_idx: int, match_starts: np.ndarray
    ) -> int:
        """Return the minimum edit distance over the merged text windows around the candidate match starts."""
        pattern = self._patterns[pattern_idx]
        max_edits = self._budgets[pattern_idx]
        starts = (match_starts - max_edits).clip(0)
        ends = match_starts + len(pattern) + max_edits
        merged_ranges = pairwise(
            [0, *np.flatnonzero(starts[1:] > ends[:-1]) + 1, len(match_starts)]
        )
        return min(
            min_edit_distance(pattern, text[starts[low] : ends[high - 1]].tobytes())
            for low, high in merged_ranges
        )


def whole_word_hits(
    phrases: list[bytes], data: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield (text index, phrase) for each text containing a phrase at a word start. Words must end in a single space."""
    phrases_by_length = defaultdict(list)
    for phrase in phrases:
        phrases_by_length[len(phrase)].append(phrase)
    if not phrases_by_length:
        return
    starts = np.flatnonzero(np.roll(data == SPACE, 1))
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    for length, phrase_group in phrases_by_length.items():
        is_candidate = (starts + length <= bounds[text_idx + 1]) & (
            data.take(starts + length - 1, mode="clip") == SPACE
        )
        if is_candidate.any():
            candidates = (
                np.lib.stride_tricks.sliding_window_view(data, length)[
                    starts[is_candidate]
                ]
                .view(f"S{length}")
                .ravel()
            )
            is_match = np.isin(candidates, np.array(phrase_group))
            yield from set(
                zip(
                    text_idx[is_candidate][is_match].tolist(),
                    candidates[is_match].tolist(),
                )
            )
