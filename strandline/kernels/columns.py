"""Vectorised comparison of reads with the reference, using their CIGAR strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandline.kernels.arrays import (
    N,
    format_run_lengths,
    expand_ranges,
    start_offsets,
    to_struct_array,
    flatten_strings,
)


class CigarOperations(NamedTuple):
    """The CIGAR operations of a batch, with their start offsets in the concatenated reads and reference spans."""

    op: np.ndarray
    size: np.ndarray
    query: np.ndarray
    ref: np.ndarray

    def aligned(self) -> tuple[np.ndarray, np.ndarray]:
        is_aligned = self.op == ord("M")
        return expand_ranges(
            self.query[is_aligned], self.size[is_aligned]
        ), expand_ranges(self.ref[is_aligned], self.size[is_aligned])


def parse_cigar_operations(cigar: pa.Array) -> CigarOperations:
    codes = flatten_strings(cigar).codes[:-1]
    op = codes[codes > ord("9")]
    size_strings = pc.split_pattern_regex(
        pc.utf8_slice_codeunits(cigar, 0, -1), "[A-Z]"
    ).flatten()
    size = size_strings.cast(pa.int64()).to_numpy()
    return CigarOperations(
        op,
        size,
        start_offsets(size * np.isin(op, list(b"MIS"))),
        start_offsets(size * np.isin(op, list(b"MD"))),
    )


def md_tags(cigar: pa.Array, bases: pa.Array, span: pa.Array) -> pa.Array:
    """Build the MD tag of each alignment. `bases` and `span` must have exactly the lengths the CIGAR implies.

    Each mismatch, deletion and span end is an event; match counts are the distances between consecutive events.
    """
    operations = parse_cigar_operations(cigar)
    read = flatten_strings(bases).codes
    ref = flatten_strings(span)
    read_pos, ref_pos = operations.aligned()
    mismatch_pos = ref_pos[
        (read[read_pos] != ref.codes[ref_pos]) | (read[read_pos] == N)
    ]
    deletion_mask = operations.op == ord("D")
    edit_pos = np.concatenate([mismatch_pos, operations.ref[deletion_mask]])
    counts = [len(mismatch_pos), deletion_mask.sum(), len(cigar)]

    row = np.concatenate(
        [np.searchsorted(ref.starts, edit_pos, "right") - 1, np.arange(len(cigar))]
    )
    start = np.concatenate([edit_pos, ref.starts + ref.lengths])
    size = np.concatenate(
        [
            np.ones(counts[0], np.int64),
            operations.size[deletion_mask],
            np.zeros(counts[2], np.int64),
        ]
    )
    order = np.lexsort([start, row])
    row = row[order]
    start = start[order]
    size = size[order]
    is_deletion = np.repeat([0, 1, 0], counts)[order]

    matches = start - np.append(0, start + size)[:-1]
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    ref_bases = pa.StringArray.from_buffers(
        len(size),
        pa.py_buffer(offsets),
        pa.py_buffer(ref.codes[expand_ranges(start, size)]),
    )
    labels = pc.binary_join_element_wise(
        pa.array(["", "^"]).take(is_deletion), ref_bases, ""
    )
    return format_run_lengths(row, matches, labels, len(cigar))


def count_differences(cigar: pa.Array, bases: pa.Array, span: pa.Array) -> pa.Array:
    """Count each alignment's `mismatches` between unambiguous bases and its `ambiguous` columns."""
    read, (read_pos, ref_pos) = (
        flatten_strings(bases),
        parse_cigar_operations(cigar).aligned(),
    )
    read_bases = read.codes[read_pos]
    ref_bases = flatten_strings(span).codes[ref_pos]
    row = np.repeat(np.arange(len(cigar)), read.lengths)[read_pos]
    ambiguous = (read_bases == N) | (ref_bases == N)
    masks = {
        "mismatches": ~ambiguous & (read_bases != ref_bases),
        "ambiguous": ambiguous,
    }
    return to_struct_array(
        **{
            name: np.bincount(row[mask], minlength=len(cigar))
            for name, mask in masks.items()
        }
    )


def count_base_errors(
    batch: pa.RecordBatch, cycles_per_bin: int, last_bin: int, quality_offset: int
) -> pa.Table:
    """Count a batch's unambiguous aligned bases and mismatches by run, split, quality and cycle bin."""
    read = flatten_strings(batch["bases"])
    ref = flatten_strings(batch["ref"]).codes
    read_pos, ref_pos = parse_cigar_operations(batch["cigar"]).aligned()
    unambiguous = (read.codes[read_pos] != N) & (ref[ref_pos] != N)
    read_pos = read_pos[unambiguous]
    ref_pos = ref_pos[unambiguous]
    row = np.repeat(np.arange(len(batch)), read.lengths)[read_pos]
    index = read_pos - read.starts[row]
    cycle = np.where(
        batch["is_rev"].to_numpy(zero_copy_only=False)[row],
        read.lengths[row] - 1 - index,
        index,
    )
    quality = (
        np.frombuffer("".join(batch["qual"].to_pylist()).encode("utf-32-le"), np.int32)
        - quality_offset
    )
    keys = {
        "run_id": batch["run_id"].take(row),
        "is_test": batch["is_test"].take(row),
        "quality": quality[read_pos],
        "cycle_bin": np.minimum(cycle // cycles_per_bin, last_bin).astype(np.int32),
    }
    observations = pa.table(
        keys | {"error": (read.codes[read_pos] != ref[ref_pos]).astype(np.int64)}
    )
    counts = observations.group_by(list(keys), use_threads=False).aggregate(
        [("error", "count"), ("error", "sum")]
    )
    return counts.select([*keys, "error_count", "error_sum"]).rename_columns(
        [*keys, "n", "errors"]
    )
