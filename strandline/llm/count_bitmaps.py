"""Compute distances between term distributions using one term bitmap per (source, count) level.

Within a source, terms with the same count have the same share. The distance between two sources therefore
only needs the number of terms for each pair of counts, which is the popcount of the AND of two bitmaps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import to_list_array
from strandline.llm.batches import run_starts

WORD_BITS = 64


class BitmapLevels(NamedTuple):
    """Bitmaps for a set of sources over one block of terms. Source i has levels `starts[i]:starts[i + 1]`."""

    shares: np.ndarray
    bitmaps: np.ndarray
    """Indexed by word and level."""
    starts: np.ndarray


def unpack_levels(panel: pa.StructArray, n_terms: int) -> BitmapLevels:
    """Unpack sources with `zero_share` and sorted `words` (count, share, word, bits) into dense bitmaps.

    Adds a zero-count level for each source, computed as the complement of its other levels.
    """
    words = panel.field("words").flatten()
    sources = np.arange(len(panel))
    source_indices = np.repeat(sources, panel.field("words").value_lengths().to_numpy())
    count, share, word, bits = (
        words.field(name).to_numpy() for name in ("count", "share", "word", "bits")
    )
    is_level_start = run_starts(source_indices) | run_starts(count)
    level = np.cumsum(is_level_start) + source_indices
    starts = np.append(
        0,
        np.cumsum(
            np.bincount(source_indices[is_level_start], minlength=len(panel)) + 1
        ),
    )

    n_words = -(-n_terms // WORD_BITS)
    shares = np.zeros(starts[-1], np.int64)
    bitmaps = np.zeros((n_words, starts[-1]), np.uint64)
    shares[level], bitmaps[word, level] = share, bits.view(np.uint64)
    all_terms_mask = np.packbits(
        np.arange(n_words * WORD_BITS) < n_terms, bitorder="little"
    ).view("<u8")
    shares[starts[:-1]] = panel.field("zero_share").to_numpy()
    bitmaps[:, starts[:-1]] = all_terms_mask[:, None] & ~np.bitwise_or.reduceat(
        bitmaps, starts[:-1], axis=1
    )
    return BitmapLevels(shares, bitmaps, starts)


def l1_distances(
    left: BitmapLevels, source: int, right: BitmapLevels, right_start: int
) -> np.ndarray:
    """Return the L1 distance between the shares of one `left` source and each `right` source from `right_start` onwards."""
    left_slice = slice(*left.starts[source : source + 2])
    right_slice = slice(right.starts[right_start], None)
    joint_counts = np.bitwise_count(
        left.bitmaps[:, left_slice, None] & right.bitmaps[:, None, right_slice]
    ).sum(axis=0, dtype=np.int32)
    level_distances = (
        joint_counts * np.abs(left.shares[left_slice, None] - right.shares[right_slice])
    ).sum(axis=0)
    return np.add.reduceat(
        level_distances, right.starts[right_start:-1] - right.starts[right_start]
    )


def panel_distances(
    left: pa.Array, right: pa.Array, n_terms: pa.Array, is_same: pa.Array
) -> pa.Array:
    """For each row, return the L1 distance of every pair of left and right sources as (source, other, value).

    If the two panels are the same, each unordered pair is returned once.
    """
    row_indices = []
    left_sources = []
    right_sources = []
    distances = []
    for row, (term_count, same_panel) in enumerate(
        zip(n_terms.to_pylist(), is_same.to_pylist())
    ):
        left_panel, right_panel = left[row].values, right[row].values
        left_levels, right_levels = unpack_levels(
            left_panel, term_count
        ), unpack_levels(right_panel, term_count)
        i, j = (
            np.triu_indices(len(left_panel), 1)
            if same_panel
            else np.indices((len(left_panel), len(right_panel))).reshape(2, -1)
        )
        row_indices.append(np.full(len(i), row))
        left_sources.append(left_panel.field("source").take(i))
        right_sources.append(right_panel.field("source").take(j))
        distances += [
            l1_distances(left_levels, source, right_levels, (source + 1) * same_panel)
            for source in range(len(left_panel))
        ]
    columns = (
        pa.concat_arrays(left_sources),
        pa.concat_arrays(right_sources),
        pa.array(np.concatenate(distances)),
    )
    return to_list_array(
        np.concatenate(row_indices),
        pa.StructArray.from_arrays(columns, ["source", "other", "value"]),
        len(left),
    )
