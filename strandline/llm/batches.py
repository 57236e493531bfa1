"""Utilities for processing Arrow text batches as flat byte buffers, words and hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandline.kernels.arrays import expand_ranges

SPACE = ord(" ")
# Limit the text per kernel call, since kernels use tens of bytes of memory per input byte.
CHUNK_BYTES = 1 << 21
# Byte-level passes run on slices small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 16

_ROLLING_BASE = 0x9E3779B97F4A7C15
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with a total weight of at most `limit`. A heavier row gets its own slice."""
    cumulative_weights = sizes_to_bounds(weights)
    start = 0
    while start < len(batch):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        )
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same key, including groups that span input batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_starts(rows[key].to_numpy())).tolist()
        yield from (rows.slice(start, stop - start) for start, stop in pairwise(starts))
        pending = [rows.slice(start) for start in starts[-1:]]
    yield from pending


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def marked_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, splitting runs at `bounds`."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[bounds] = False
    return np.flatnonzero(mask & ~is_continuation[:-1]), np.flatnonzero(
        mask & ~is_continuation[1:]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element i holds the bytes of data[bounds[i]:bounds[i + 1]]."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def normalise_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but lowercase the text, remove ASCII punctuation and end each word with one space."""
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_word = data != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    return data[keep_mask], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; `combine` takes two partial results and their offset."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], shift)
        current_width += shift
    return values


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of `width` bytes."""
    return mix64(
        reduce_sliding_windows(
            data.astype(np.uint64),
            width,
            lambda a, b, shift: a * pow(_ROLLING_BASE, shift, 1 << 64) + b,
        )
    )


class Words(NamedTuple):
    """Dictionary-encoded words, split on ASCII whitespace. The words of text i are `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        data, bounds = flatten_bytes(self.distinct)
        positions = expand_ranges(
            np.ones(len(self.distinct), np.int64), np.diff(bounds)
        ).view(np.uint64)
        return np.add.reduceat(mix64(positions << 8 | data), bounds[:-1])


def split_words(texts: pa.Array, fold_case: bool, detach_stops: bool = False) -> Words:
    """Split texts into words on ASCII whitespace.

    `fold_case` lowercases A-Z. With `detach_stops`, a period or comma after a-z starts a new word.
    """
    data, bounds = flatten_bytes(texts)
    if fold_case:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    split_points = bounds
    if detach_stops:
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        split_points = np.append(
            bounds,
            punct_positions[
                (data[punct_positions - 1] >= ord("a"))
                & (data[punct_positions - 1] <= ord("z"))
            ],
        )
    starts, inclusive_ends = marked_runs(in_word, split_points)
    encoded = binary_array(
        data[in_word], sizes_to_bounds(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, bounds)
    )
