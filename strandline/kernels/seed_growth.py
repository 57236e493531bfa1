"""Extension of exact seeds into alignments, with Z-drop termination.

Both flanks of a seed are aligned outwards. Each starts with a short window that grows only while
the score stays above a threshold, so a spurious seed is cheap regardless of read length.
"""

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import N, Texts, to_struct_array, flatten_strings
from strandline.kernels.banded import build_cigars, fill_bands
from strandline.kernels.long_pair import DELETION, INSERTION, MATCH, PINNED
from strandline.options import SeededOptions

_INITIAL_EXTENSION_LEN = 96
_GROWTH_FACTOR = 4


def grow_seeds(
    query: pa.Array,
    target: pa.Array,
    q,
    t,
    size,
    left_clip,
    right_clip,
    *,
    options: SeededOptions,
):
    """Extend each row's exact match of `size` bases at query position `q` and target position `t`.

    Return (score, nm, q_start, q_end, t_start, t_end, cigar) for each row.
    """
    q, t, size, left_clip, right_clip = (
        x.to_numpy().astype(np.int64) for x in (q, t, size, left_clip, right_clip)
    )
    n_rows = len(size)
    seed_scores = size * options.scoring.match
    flanks = _extract_flanks(flatten_strings(query), q, q + size), _extract_flanks(
        flatten_strings(target), t, t + size
    )
    flank_stats, operations = _align_flanks(
        *flanks, np.tile(seed_scores, 2), np.append(left_clip, right_clip), options
    )
    score, nm, query_lengths, target_lengths = flank_stats.reshape(4, 2, n_rows)
    is_left = operations[0] < n_rows
    operations[0, ~is_left] -= n_rows
    seed_operations = np.array([np.arange(n_rows), np.full(n_rows, MATCH), size])
    return to_struct_array(
        score=seed_scores + score.sum(axis=0),
        nm=nm.sum(axis=0),
        q_start=q - query_lengths[0],
        q_end=q + size + query_lengths[1],
        t_start=t - target_lengths[0],
        t_end=t + size + target_lengths[1],
        cigar=build_cigars(
            np.hstack(
                [
                    operations[:, is_left],
                    seed_operations,
                    operations[:, ~is_left][:, ::-1],
                ]
            ),
            n_rows,
        ),
    )


def _extract_flanks(sequences: Texts, start: np.ndarray, end: np.ndarray) -> Texts:
    """Return the reversed left flanks of all intervals, followed by their right flanks."""
    codes = np.concatenate([sequences.codes, sequences.codes[::-1]])
    starts = np.concatenate(
        [len(codes) - sequences.starts - start, sequences.starts + end]
    )
    return Texts(codes, starts, np.concatenate([start, sequences.lengths - end]))


def _align_flanks(
    queries: Texts, targets: Texts, seed_scores, clip_penalties, options: SeededOptions
) -> tuple:
    """Return each flank's (score, nm, query bases, target bases) and all (flank, op, size), outermost first."""
    scoring = options.scoring
    max_drop = options.max_score_drop
    min_gap_extend = min(scoring.deletion_extend, scoring.insertion_extend)
    flank_stats = np.zeros((4, len(seed_scores)), np.int64)
    operations = [np.zeros((3, 0), np.int64)]
    max_len = queries.lengths.copy()
    window_len = np.minimum(queries.lengths, _INITIAL_EXTENSION_LEN)
    is_pending = max_len > 0
    while len(pending := np.flatnonzero(is_pending)):
        # Limit the band: a gap's penalty cannot exceed the score the rest of the flank can gain.
        max_gap = np.minimum(
            (window_len * scoring.match + clip_penalties)[pending] // min_gap_extend,
            options.max_drift,
        )
        query = Texts(queries.codes, queries.starts[pending], window_len[pending])
        target_lengths = np.minimum(
            targets.lengths[pending], window_len[pending] + max_gap
        )
        target = Texts(targets.codes, targets.starts[pending], target_lengths)
        for rows, band in fill_bands(
            query, target, -max_gap, max_gap, np.full(len(pending), PINNED), scoring
        ):
            flanks = pending[rows]
            best = band.best_by_query_length()
            threshold = np.maximum(
                -seed_scores[flanks],
                best.max(axis=0) - max_drop - options.max_drift * min_gap_extend,
            )
            can_extend = (window_len[flanks] < max_len[flanks]) & (
                best[band.query_len, np.arange(len(rows))] > threshold
            )
            at_end = window_len[flanks] == queries.lengths[flanks]
            (score, nm, _, q_end, _, t_end), (row, op, size) = band.best_alignments(
                clip_penalties[flanks] * at_end
            )
            needs_retry = can_extend.copy()
            for candidate in np.flatnonzero(
                ~can_extend & (2 * (q_end * scoring.match - score) > max_drop)
            ):
                flank = flanks[candidate]
                op_indices = np.flatnonzero((row == candidate) & (size > 0))[::-1]
                path = _alignment_path(
                    queries.one(flank),
                    targets.one(flank),
                    op[op_indices],
                    size[op_indices],
                    options,
                )
                if (
                    valid_len := _bases_before_z_drop(
                        *path, seed_scores[flank], max_drop
                    )
                ) is not None:
                    max_len[flank], needs_retry[candidate] = valid_len, True
            window_len[flanks] = np.minimum(
                window_len[flanks] * _GROWTH_FACTOR, max_len[flanks]
            )
            is_pending[flanks] = needs_retry & (max_len[flanks] > 0)
            flank_stats[:, flanks] = np.array([score, nm, q_end, t_end]) * ~needs_retry
            operations.append(
                np.array([flanks[row], op, size])[:, (size > 0) & ~needs_retry[row]]
            )
    return flank_stats, np.hstack(operations)


def _alignment_path(
    query: np.ndarray,
    target: np.ndarray,
    ops: np.ndarray,
    sizes: np.ndarray,
    options: SeededOptions,
) -> tuple:
    """Return the query position, diagonal drift and cumulative score at the start and after each alignment column."""
    scoring = options.scoring
    op = np.repeat(ops, sizes)
    q, t = (np.append(0, np.cumsum(op != gap_op)) for gap_op in (DELETION, INSERTION))
    query_bases = query.take(q[:-1], mode="clip")
    target_bases = target.take(t[:-1], mode="clip")
    is_run_start = np.diff(op, prepend=MATCH) != 0
    insertion_scores = -scoring.insertion_extend - is_run_start * scoring.insertion_open
    deletion_scores = -scoring.deletion_extend - is_run_start * scoring.deletion_open
    conditions = [
        op == INSERTION,
        op == DELETION,
        (query_bases == N) | (target_bases == N),
        query_bases == target_bases,
    ]
    return (
        q,
        q - t,
        np.append(
            0,
            np.select(
                conditions,
                [insertion_scores, deletion_scores, -1, scoring.match],
                -scoring.mismatch,
            ).cumsum(),
        ),
    )


def _bases_before_z_drop(
    q: np.ndarray, drift: np.ndarray, scores: np.ndarray, seed_score: int, max_drop: int
):
    """Return the number of query bases before the first Z-drop, or None if there is none.

    A Z-drop is a segment whose score falls by more than `max_drop` plus its net gap length. A segment spanning
    the seed can lose score on both flanks, so each flank may lose only half of `seed_score + max_drop`.
    """
    exceeds_drop = 2 * scores < -seed_score - max_drop
    if (np.maximum.accumulate(scores) - scores).max() > max_drop:
        for diagonal in np.unique(drift):
            running_max = np.maximum.accumulate(
                np.where(drift == diagonal, scores, -np.inf)
            )
            exceeds_drop |= running_max - scores > max_drop + abs(drift - diagonal)
    return q[exceeds_drop.argmax() - 1] if exceeds_drop.any() else None
