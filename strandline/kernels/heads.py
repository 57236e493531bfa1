"""Integer encoding of suffix heads, and compact serialisation of sorted heads.

A head stores the first 29 bases of a suffix at two bits each, padded with A, followed by the base count.
Sorting heads numerically therefore sorts the sequences lexicographically, with a prefix before its extensions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import N, expand_ranges, flatten_strings

HEAD_LEN = 29
_LENGTH_BITS = 5
CODE = np.zeros(256, np.uint8)
CODE[list(b"ACGT")] = range(4)


class SuffixHeads(NamedTuple):
    """Suffix heads, identified by source `row` and `position` in its text. `before` is the preceding character."""

    row: np.ndarray
    position: np.ndarray
    head: np.ndarray
    before: np.ndarray


def extract_heads(strands: pa.Table) -> SuffixHeads:
    """Extract a head at each unambiguous position in the first `size` bases of each N-terminated `text`.

    The `lead` column holds the character preceding each text.
    """
    text = flatten_strings(strands["text"].combine_chunks())
    sizes = strands["size"].to_numpy()
    codes = np.append(text.codes, np.full(32, N, np.uint8))
    offsets = expand_ranges(text.starts, sizes)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    unambiguous = codes[offsets] != N
    offsets = offsets[unambiguous]
    row = row[unambiguous]
    packed = CODE[codes]
    for n_bases, dtype in [
        (1, np.uint8),
        (2, np.uint8),
        (4, np.uint16),
        (8, np.uint32),
        (16, np.uint64),
    ]:
        packed = packed[:-n_bases].astype(dtype) << 2 * n_bases | packed[n_bases:]
    terminators = np.flatnonzero(codes == N)
    length = np.minimum(
        terminators[np.searchsorted(terminators, offsets)] - offsets, HEAD_LEN
    ).astype(np.uint8)
    head = (
        packed[offsets] >> 64 - 2 * length << 2 * (HEAD_LEN - length) + _LENGTH_BITS
        | length
    )
    prev_codes = np.roll(codes, 1)
    prev_codes[text.starts] = flatten_strings(strands["lead"].combine_chunks()).codes[
        :-1
    ]
    return SuffixHeads(
        row,
        (offsets - text.starts[row]).astype(np.int32),
        head.view(np.int64),
        prev_codes[offsets],
    )


def head_length(heads: np.ndarray) -> np.ndarray:
    return (heads & (1 << _LENGTH_BITS) - 1).astype(np.uint8)


def common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bases, of each pair of heads. A head of 0 encodes the empty sequence."""
    trailing_len = np.searchsorted(
        4 ** np.arange(HEAD_LEN), (a ^ b) >> _LENGTH_BITS, "right"
    ).astype(np.uint8)
    return np.minimum(
        HEAD_LEN - trailing_len, np.minimum(head_length(a), head_length(b))
    )


def pack(*columns: Sequence[int]) -> bytes:
    """Serialise and compress integer columns. Bytes are grouped by significance so unused high bytes compress well."""
    numbers = np.concatenate(
        [[len(columns), *map(len, columns)], *columns], dtype="<i8", casting="unsafe"
    )
    byte_planes = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(message: bytes) -> list[np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(message[8:], int.from_bytes(message[:8]), "zstd"), np.uint8
    )
    numbers = np.stack(byte_planes.reshape(8, -1), axis=1).view("<i8").ravel()
    sizes, values = np.split(numbers[1:], numbers[:1])
    return np.split(values, np.cumsum(sizes)[:-1])


def merge_runs(delta_runs: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merge delta-encoded runs; return the sorted distinct heads and each run's indices into them."""
    heads, indices = np.unique(
        np.concatenate([np.cumsum(run) for run in delta_runs]), return_inverse=True
    )
    return heads, np.split(indices, np.cumsum([len(run) for run in delta_runs])[:-1])
