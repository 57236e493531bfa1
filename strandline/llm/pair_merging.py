"""Vectorised byte-pair encoding (BPE) of many pieces, stored as the rows of padded matrices.

In each iteration every row merges its leftmost lowest-rank pair, so the matrix shrinks by one column, and rows
with no remaining merges are removed. A token's rank is also its id.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import group_row_indices, expand_ranges
from strandline.llm.batches import sizes_to_bounds, flatten_bytes

NO_RANK = np.iinfo(np.int32).max
# Cost is quadratic in row width, so longer pieces are merged in windows and then re-merged at the boundaries.
MAX_ROW_WIDTH = 256
_WIDTHS = np.array([4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 128, MAX_ROW_WIDTH])
# Keep each matrix small enough to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class PairTable:
    """A linear-probing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ranks = np.array(entries, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys, self._ranks = np.full(1 << self._bits, _EMPTY_SLOT), np.full(
            1 << self._bits, NO_RANK, np.int32
        )
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged_ranks[inserted]
            keys = keys[~inserted]
            merged_ranks = merged_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged rank, or `NO_RANK` if it is not in the vocabulary or either token is padding."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._first_slots(keys)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots]


class PairMerger:
    """Applies BPE merges in rank order. The vocabulary must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._pairs = PairTable(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        # The extra final entry represents padding.
        self._of_byte = np.array(
            [*(ranks[bytes([code])] for code in range(256)), NO_RANK], np.int32
        )
        left, right = np.meshgrid(self._of_byte, self._of_byte, indexing="ij")
        self._of_two_bytes = self._pairs.rank(left.ravel(), right.ravel()).reshape(
            left.shape
        )

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-empty piece."""
        data, bounds = flatten_bytes(pieces)
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_long = lengths > MAX_ROW_WIDTH
        slots = self._merge_ranges(data, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            ids = self._merge_long(data[start : start + length])
            slots[start : start + len(ids)] = ids
        is_token = slots != NO_RANK
        return pa.ListArray.from_arrays(
            sizes_to_bounds(is_token)[bounds].astype(np.int32), slots[is_token]
        )

    def _merge_ranges(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one slot per input byte, with each range's token ids in its leading slots and `NO_RANK` elsewhere."""
        slots = np.full(len(data), NO_RANK, np.int32)
        for bucket in group_row_indices(np.searchsorted(_WIDTHS, lengths)):
            # Pad one column on each side so every pair has two neighbours.
            columns = np.arange(-1, lengths[bucket].max() + 1)
            for rows in np.array_split(
                bucket,
                min(len(bucket), len(bucket) * len(columns) // _CELLS_PER_BATCH + 1),
            ):
                codes = data.take(starts[rows, None] + columns, mode="clip").astype(
                    np.int16
                )
                codes[(columns < 0) | (columns >= lengths[rows, None])] = -1
                for finished, ids in self._merge_rows(codes):
                    is_token = ids != NO_RANK
                    slots[
                        expand_ranges(starts[rows[finished]], is_token.sum(axis=1))
                    ] = ids[is_token]
        return slots

    def _merge_rows(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and padded token ids of the rows that finish in each iteration."""
        rows, ids, ranks = (
            np.arange(len(codes)),
            self._of_byte[codes],
            self._of_two_bytes[codes[:, :-1], codes[:, 1:]],
        )
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), merge_pos]
            if not (active := merged_ids != NO_RANK).all():
                yield rows[~active], ids[~active]
                rows, ids, ranks, merge_pos, merged_ids = (
                    values[active]
                    for values in (rows, ids, ranks, merge_pos, merged_ids)
                )
            row_idx = np.arange(len(rows))
            is_prefix = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids, ranks = np.where(is_prefix, ids[:, :-1], ids[:, 1:]), np.where(
                is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:]
            )
            ids[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self._pairs.rank(
                ids[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self._pairs.rank(
                merged_ids, ids[row_idx, merge_pos + 1]
            )

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge windows independently, then re-merge a widening span at each boundary until its outer tokens are stable.

        This is exact: a token sequence is the encoding of its text if every adjacent pair re-encodes to itself.
        """

        @cache
        def reencode(ids: tuple[int, ...]) -> list[int]:
            data = np.frombuffer(b"".join(map(self._tokens.get, ids)), np.uint8)
            slots = self._merge_ranges(data, np.array([0]), np.array([len(data)]))
            return slots[slots != NO_RANK].tolist()

        starts = np.arange(0, len(piece), MAX_ROW_WIDTH)
        windows = np.split(
            self._merge_ranges(piece, starts, np.diff(starts, append=len(piece))),
            starts[1:],
        )
        ids, *remaining_windows = (
            slots[slots != NO_RANK].tolist() for slots in windows
        )
        for window in remaining_windows:
            radius = 1
            while True:
                span = (*ids[-radius:], *window[:radius])
                reencoded = reencode(span)
                if (radius >= len(ids) or reencoded[0] == span[0]) and (
                    radius >= len(window) or reencoded[-1] == span[-1]
                ):
                    break
                radius *= 2
            ids[-radius:] = reencoded + window[radius:]
        return ids
