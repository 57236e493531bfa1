"""Vectorised ungapped comparisons of normalised bases."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandline.kernels.arrays import (
    N,
    group_row_indices,
    to_list_array,
    round_up_to_size_class,
    to_struct_array,
    flatten_strings,
)


def count_columns(query: pa.Array, target: pa.Array) -> pa.Array:
    """Count the matching and ambiguous positions in each pair of equal-length strings."""
    a = flatten_strings(query)
    b = flatten_strings(target).codes
    ambiguous = (a.codes == N) | (b == N)

    def count_per_row(mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(mask, dtype=np.int32))
        return prefix_sums[a.starts + a.lengths] - prefix_sums[a.starts]

    return to_struct_array(
        matches=count_per_row((a.codes == b) & ~ambiguous),
        ambiguous=count_per_row(ambiguous),
    )


def equal_runs(query: pa.Array, target: pa.Array, *, min_len: int) -> pa.Array:
    """Find the maximal runs (start, end) of at least `min_len` exact matches between equal-length strings."""
    a, b = (
        flatten_strings(
            pc.binary_join_element_wise(sequences.cast(pa.string()), "N", "")
        )
        for sequences in (query, target)
    )
    start, end = (
        np.flatnonzero(np.diff((a.codes == b.codes) & (a.codes != N), prepend=False))
        .reshape(-1, 2)
        .T
    )
    meets_min_len = end - start >= min_len
    start = start[meets_min_len]
    end = end[meets_min_len]
    row = np.searchsorted(a.starts, start, "right") - 1
    return to_list_array(
        row,
        to_struct_array(start=start - a.starts[row], end=end - a.starts[row]),
        len(query),
    )


def adapter_starts(
    bases: pa.Array, adapter: pa.Array, *, min_overlap: int, bases_per_error: int
) -> pa.Array:
    """Return the first position where each read matches its adapter's prefix within the error limit, or null."""
    reads = flatten_strings(bases)
    adapters = flatten_strings(adapter)
    starts = np.full(len(bases), -1, np.int32)
    for rows in group_row_indices(round_up_to_size_class(reads.lengths, 2)):
        height = int(reads.lengths[rows].max()) + 1
        max_adapter_len = int(adapters.lengths[rows].max())
        read_matrix = reads.matrix(rows, height + max_adapter_len, N)
        adapter_matrix = adapters.matrix(rows, max_adapter_len, N)
        adapter_matrix[adapter_matrix == N] = 0
        matches = np.zeros((height, len(rows)), np.min_scalar_type(max_adapter_len))
        for shift, adapter_bases in enumerate(adapter_matrix):
            matches += read_matrix[shift : shift + height] == adapter_bases
        overlap_len = np.minimum(
            reads.lengths[rows] - np.arange(height)[:, None], adapters.lengths[rows]
        )
        is_match = (overlap_len >= min_overlap) & (
            overlap_len - matches <= overlap_len // bases_per_error
        )
        starts[rows] = np.where(is_match.any(axis=0), is_match.argmax(axis=0), -1)
    return pa.array(starts, mask=starts < 0)


def best_overlaps(
    first: pa.Array, second: pa.Array, *, match: int, mismatch: int
) -> pa.Array:
    """Return the two best-scoring overlaps between a proper suffix of `first` and a proper prefix of `second`."""
    left = flatten_strings(first)
    right = flatten_strings(second)
    limits = np.minimum(left.lengths, right.lengths)
    neg_inf = np.iinfo(np.int16).min * 1024
    results = np.zeros((4, len(first)), np.int64)
    for rows in group_row_indices(round_up_to_size_class(limits, 4)):
        height = max(int(limits[rows].max()), 1)
        columns = np.arange(len(rows))
        suffix = left.matrix(rows, height, N, left.lengths[rows] - height)
        prefix = right.matrix(rows, height, N)
        suffix_is_n = suffix == N
        prefix_is_n = prefix == N
        prefix[prefix_is_n] = 0
        scores = np.full((height, len(rows)), neg_inf, np.int32)
        for size in range(1, height):
            matches = (suffix[-size:] == prefix[:size]).sum(axis=0, dtype=np.int32)
            ambiguous = (suffix_is_n[-size:] | prefix_is_n[:size]).sum(
                axis=0, dtype=np.int32
            )
            scores[size] = (
                matches * match - ambiguous - (size - matches - ambiguous) * mismatch
            )
        scores[np.arange(height)[:, None] >= limits[rows]] = neg_inf
        for field_offset in (0, 2):
            size = scores.argmax(axis=0)
            results[field_offset : field_offset + 2, rows] = scores[size, columns], size
            scores[size, columns] = neg_inf
    return to_struct_array(
        score=results[0],
        size=results[1],
        second_score=results[2],
        second_size=results[3],
    )
