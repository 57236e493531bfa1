"""Conversions between Arrow columns and flat NumPy arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N = ord("N")


class Texts(NamedTuple):
    """ASCII strings stored as a flat array of character codes, with each string's start offset and length."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def one(self, row: int) -> np.ndarray:
        return self.codes[self.starts[row] : self.starts[row] + self.lengths[row]]

    def backwards(self, lengths: np.ndarray) -> "Texts":
        """Return the first `lengths` characters of each string, reversed."""
        return Texts(
            self.codes[::-1].copy(), len(self.codes) - self.starts - lengths, lengths
        )

    def matrix(
        self,
        rows: np.ndarray,
        height: int,
        fill_value: int,
        start: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return characters [start, start + height) of the selected strings as a matrix, one string per column.

        Out-of-bounds positions are padded with `fill_value`.
        """
        offsets = np.arange(height)[:, None]
        codes = self.codes.take(offsets + (self.starts[rows] + start), mode="clip")
        codes[(offsets < -start) | (offsets >= self.lengths[rows] - start)] = fill_value
        return codes


def flatten_strings(column: pa.Array) -> Texts:
    """Flatten a string column. A padding byte is appended so that the array is never empty."""
    binary = column.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    codes = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    return Texts(
        np.append(codes, np.uint8(N)), offsets[:-1] - offsets[0], np.diff(offsets)
    )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array. NumPy arrays are cast to int32 (Spark int); Arrow arrays keep their type."""
    columns = [
        pa.array(values.astype(np.int32)) if isinstance(values, np.ndarray) else values
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fields))


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def format_run_lengths(
    row_indices: np.ndarray, counts: np.ndarray, labels: pa.Array, n_rows: int
) -> pa.Array:
    """Format each row's (count, label) pairs as a run-length encoded string, such as a CIGAR."""
    tokens = pc.binary_join_element_wise(pa.array(counts).cast(pa.string()), labels, "")
    return pc.binary_join(to_list_array(row_indices, tokens, n_rows), "")


def round_up_to_size_class(sizes: np.ndarray, steps_per_doubling: int) -> np.ndarray:
    """Round sizes up to a few size classes, so that rows in the same class can share a matrix with little padding."""
    step = np.maximum(
        (1 << np.log2(np.maximum(sizes, 1)).astype(np.int64)) // steps_per_doubling, 8
    )
    return -(-np.maximum(sizes, 1) // step) * step


def group_row_indices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct key."""
    sorted_indices = np.argsort(keys, kind="stable")
    if len(sorted_indices):
        yield from np.split(
            sorted_indices, np.flatnonzero(np.diff(keys[sorted_indices])) + 1
        )
