"""Suffix key encoding and longest common prefix (LCP) queries over sorted keys.

A key stores the first 255 bases of a suffix at two bits each, padded with A, followed by the base count.
Sorting keys bytewise therefore sorts the sequences lexicographically, with a prefix before its extensions.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from strandline.kernels.arrays import N, flatten_strings
from strandline.kernels.heads import CODE, HEAD_LEN

MAX_DEPTH = 255
KEY_BYTES = 65
# Sentinel length: the full head matches, and the match at the previous position is exactly one base longer.
CONTINUES = HEAD_LEN + 1
# Row n is a bitmask that selects the first n bases of a key.
_PREFIX_MASKS = np.packbits(
    np.arange(8 * KEY_BYTES) < 2 * np.arange(MAX_DEPTH + 1)[:, None], axis=1
)
# Lookup table from the XOR of two bytes to the number of leading bases they share.
_EQUAL_BASES = np.array([(8 - xor.bit_length()) // 2 for xor in range(256)], np.uint8)


def suffix_keys(
    text: pa.Array, row: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Given positions in N-terminated texts, return a mask of the unambiguous ones and their suffix keys."""
    strands = flatten_strings(text)
    codes = np.append(strands.codes, np.full(4 * KEY_BYTES, N, np.uint8))
    offsets = strands.starts[row] + position
    unambiguous = codes[offsets] != N
    offsets = offsets[unambiguous]
    terminators = np.flatnonzero(codes == N)
    length = np.minimum(
        terminators[np.searchsorted(terminators, offsets)] - offsets, MAX_DEPTH
    )
    bases = CODE[codes]
    packed = bases[:-3] << 6 | bases[1:-2] << 4 | bases[2:-1] << 2 | bases[3:]
    keys = (
        sliding_window_view(packed, 4 * KEY_BYTES - 3)[offsets, ::4]
        & _PREFIX_MASKS[length]
    )
    keys[:, -1] = length
    key_array = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(KEY_BYTES), len(offsets), [None, pa.py_buffer(keys.tobytes())]
    )
    return unambiguous, key_array.cast(pa.binary())


def key_matrix(keys: pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_strings(keys.cast(pa.large_binary()).combine_chunks())
        .codes[:-1]
        .reshape(-1, KEY_BYTES)
    )


def key_lcp_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise LCP length, in bases, of two key matrices."""
    first_diff = (a != b).argmax(axis=1)
    rows = np.arange(len(a))
    xor = a[rows, first_diff] ^ b[rows, first_diff]
    return np.minimum(
        np.where(xor == 0, MAX_DEPTH, 4 * first_diff + _EQUAL_BASES[xor]),
        np.minimum(a[:, -1], b[:, -1]),
    )


def max_neighbour_lcp(
    keys: np.ndarray, targets: np.ndarray, *neighbours: np.ndarray
) -> np.ndarray:
    """Return each key's maximum LCP length with the targets at the given indices, ignoring any out of bounds."""
    max_lcp = np.zeros(len(keys), np.int32)
    for row in neighbours:
        in_bounds = (row >= 0) & (row < len(targets))
        max_lcp[in_bounds] = np.maximum(
            max_lcp[in_bounds], key_lcp_length(keys[in_bounds], targets[row[in_bounds]])
        )
    return max_lcp


def insertion_points(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        targets.view(f"S{KEY_BYTES}").ravel(), keys.view(f"S{KEY_BYTES}").ravel()
    )


def _longest_match_lengths(
    start: np.ndarray,
    length: np.ndarray,
    offsets: list[int],
    heads: list[bytes],
    size: int,
):
    """Return the length of the longest match starting at each position in -MAX_DEPTH..size + MAX_DEPTH."""
    head_lengths = np.zeros(size + 2 * MAX_DEPTH, np.uint8)
    for offset, chunk in zip(offsets, heads):
        chunk_start = offset + MAX_DEPTH
        clipped_chunk = np.frombuffer(chunk, np.uint8)[
            max(-chunk_start, 0) : len(head_lengths) - chunk_start
        ]
        head_lengths[max(chunk_start, 0) :][: len(clipped_chunk)] = clipped_chunk
    match_lengths = np.minimum(head_lengths, HEAD_LEN)
    positions = np.arange(len(head_lengths))
    np.maximum.at(match_lengths, start + MAX_DEPTH, length.astype(np.uint8))
    run_ends = np.flatnonzero(np.append(head_lengths[1:] != CONTINUES, True))
    end = run_ends[np.searchsorted(run_ends, positions)]
    return np.minimum(match_lengths[end] + end - positions, MAX_DEPTH).astype(np.uint8)


def cover_histograms(
    starts: pa.Array,
    lengths: pa.Array,
    offsets: pa.Array,
    heads: pa.Array,
    *,
    size: int,
) -> pa.Array:
    """Build a histogram per row of the longest match length covering each position in 0..size.

    `heads` hold one byte per position, starting at their `offsets`; longer matches are given by `starts` and `lengths`.
    Both may lie up to MAX_DEPTH outside the position range.
    """
    histograms = []
    for start, length, offset, head in zip(starts, lengths, offsets, heads):
        offset, head = offset.as_py(), head.as_py()
        n_positions = min(
            max(
                (chunk_start + len(chunk) for chunk_start, chunk in zip(offset, head)),
                default=0,
            )
            + MAX_DEPTH,
            size,
        )
        match_lengths = _longest_match_lengths(
            start.values.to_numpy(), length.values.to_numpy(), offset, head, n_positions
        )
        cover_lengths = np.zeros(n_positions, np.uint8)
        for shift in range(MAX_DEPTH):
            shifted_lengths = match_lengths[MAX_DEPTH - shift :][:n_positions]
            np.maximum(
                cover_lengths,
                shifted_lengths * (shifted_lengths > shift),
                out=cover_lengths,
            )
        histograms.append(np.bincount(cover_lengths))
    return pa.array(histograms, pa.list_(pa.int64()))
