"""Banded alignment with affine gaps (Gotoh 1982), vectorised over the rows of a batch.

Cell [i, w, r] holds the best score of row r that ends after i query bases and i + low + w target
bases. A diagonal step leaves w unchanged, an insertion decreases it and a deletion increases it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from strandline.kernels.arrays import (
    N,
    Texts,
    format_run_lengths,
    group_row_indices,
    round_up_to_size_class,
    to_struct_array,
    flatten_strings,
)
from strandline.kernels.long_pair import (
    DELETION,
    INSERTION,
    MATCH,
    PINNED,
    LongPairAligner,
)
from strandline.options import Scoring

_OUT_OF_BOUNDS = 0
_QUERY_N = 1
# The arrays used in one fill step should fit in the CPU cache.
_CELLS_PER_STEP = 32_000
_CELLS_PER_MATRIX = 1 << 26
_LOOK_BACK = 52
_SHORT_GAP = 16


class _Band:
    """Dynamic programming (DP) matrices for sequence pairs with the same band width.

    `barred` optionally gives, for each query base, a target position it must not be aligned with.
    """

    def __init__(
        self,
        queries: Texts,
        targets: Texts,
        rows,
        low,
        width: int,
        left_clip,
        scoring: Scoring,
        barred,
    ):
        self.scoring = scoring
        self.width = width
        self.low = low
        self.query_len = queries.lengths[rows]
        self.target_len = targets.lengths[rows]
        height = int(self.query_len.max())
        self.query = queries.matrix(rows, height + 1, ord("?"))
        self.query[self.query == N] = _QUERY_N
        self.target = targets.matrix(rows, height + width, _OUT_OF_BOUNDS, low)
        score_per_base = scoring.match + max(
            scoring.deletion_extend, scoring.insertion_extend
        )
        fits_int16 = (
            2 * height + width
        ) * score_per_base + 2 * scoring.one_difference < 10_000
        self.kind, self.never = (
            (np.int16, -10_000) if fits_int16 else (np.int32, -(1 << 29))
        )
        self.pinned = left_clip == PINNED
        self.restart = np.where(self.pinned, self.never, -left_clip).astype(self.kind)
        self.scores = np.full((height + 1, width, len(rows)), self.never, self.kind)
        self._fill(barred.matrix(rows, height, -1) if barred else None)

    def _column_scores(self, query: np.ndarray, target: np.ndarray) -> np.ndarray:
        scores = (query == target) * self.kind(
            self.scoring.match + self.scoring.mismatch
        ) - self.scoring.mismatch
        scores[(query == _QUERY_N) | (target == N)] = -1
        scores[target == _OUT_OF_BOUNDS] = self.never
        return scores

    def _fill(self, barred: np.ndarray | None) -> None:
        scoring = self.scoring
        width = self.width
        scores = self.scores
        offset = np.arange(width)[:, None]
        diagonal = offset + self.low
        deletion_scores = -scoring.deletion_open - scoring.deletion_extend * diagonal
        scores[0] = np.where(
            self.pinned & (diagonal != 0),
            np.where(diagonal > 0, deletion_scores, self.never),
            0,
        )

        def make_buffer(height: int, value) -> np.ndarray:
            return np.full((height, len(self.low)), value, self.kind)

        mismatch_scores = self._column_scores(np.uint8(ord("?")), self.target)
        match_bonus = self.kind(scoring.match + scoring.mismatch)
        has_n = (self.query == _QUERY_N).any(axis=1)
        restart_scores = make_buffer(width, self.restart)
        extend_costs = make_buffer(width, offset * scoring.deletion_extend)
        deletion_costs = extend_costs[1:] + scoring.deletion_open
        insertion_scores, prefix_max, scratch = (
            make_buffer(size, self.never)
            for size in (len(self.target), 2 * width, 2 * width)
        )
        target_start = -int(self.low.max())
        target_end = int((self.target_len - self.low).max())

        for i in range(len(scores) - 1):
            first = max(target_start - i - 1, 0)
            last = min(target_end - i, width)
            if (size := last - first) <= 0:
                continue
            row = scores[i + 1, first:last]
            target = self.target[i + first : i + last]
            row[:] = (target == self.query[i]).view(np.int8)
            row *= match_bonus
            row += mismatch_scores[i + first : i + last]
            if has_n[i]:
                ambiguous = np.flatnonzero(self.query[i] == _QUERY_N)
                row[:, ambiguous] = np.where(
                    target[:, ambiguous] == _OUT_OF_BOUNDS, self.never, -1
                )
            row += scores[i, first:last]
            if barred is not None:
                masked_cells = barred[i] - i - self.low - first
                in_band = np.flatnonzero((masked_cells >= 0) & (masked_cells < size))
                row[masked_cells[in_band], in_band] = self.never
            open_scores = scores[i, first + 1 : last + 1] - scoring.insertion_open
            insertion = insertion_scores[i + first + 1 : i + last + 1]
            np.maximum(
                insertion[: len(open_scores)],
                open_scores,
                out=insertion[: len(open_scores)],
            )
            insertion -= scoring.insertion_extend
            np.maximum(row, insertion, out=row)
            np.maximum(row, restart_scores[:size], out=row)
            # Find the best cell to open a deletion from with a prefix-max scan that doubles the shift each pass.
            end = width + size
            np.add(row, extend_costs[:size], out=prefix_max[width:end])
            for shift in (1 << power for power in range((size - 1).bit_length())):
                np.maximum(
                    prefix_max[width:end],
                    prefix_max[width - shift : end - shift],
                    out=scratch[width:end],
                )
                prefix_max, scratch = scratch, prefix_max
            np.maximum(
                row[1:],
                prefix_max[width : end - 1] - deletion_costs[: size - 1],
                out=row[1:],
            )

    def best_by_query_length(self) -> np.ndarray:
        height, _, n_rows = self.scores.shape
        partial_max = self.scores.reshape(height, 8, -1).max(axis=1)
        best = partial_max.reshape(height, -1, n_rows).max(axis=1).astype(np.int64)
        return np.where(
            np.arange(len(best))[:, None] <= self.query_len, best, 2 * self.never
        )

    def best_by_target_end(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the target end positions and the best score at each, floored at 0."""
        best_by_end = np.zeros(self.target.shape, self.kind)
        for i, row in enumerate(self.scores):
            np.maximum(
                best_by_end[i : i + self.width],
                row * (i <= self.query_len),
                out=best_by_end[i : i + self.width],
            )
        end = np.arange(len(best_by_end))[:, None] + self.low
        return end, best_by_end * (end <= self.target_len)

    def best_alignments(self, right_clip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's (score, nm, q_start, q_end, t_start, t_end) and the operations from `trace`."""
        (i, w), rows = self.last_cell(right_clip), np.arange(len(right_clip))
        q_end = i.copy()
        t_end = i + w + self.low
        end_score = self.scores[i, w, rows]
        nm, operations = self.trace(i, w)
        return (
            np.array(
                [
                    end_score - self.scores[i, w, rows],
                    nm,
                    i,
                    q_end,
                    i + w + self.low,
                    t_end,
                ]
            ),
            operations,
        )

    def last_cell(self, right_clip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end cell (i, w) of the best alignment. On a tie, prefer the query end over clipping."""
        rows = np.arange(len(right_clip))
        best = self.best_by_query_length()
        pinned = right_clip == PINNED
        reaches_end = pinned | (
            best[self.query_len, rows] >= best.max(axis=0) - right_clip
        )
        i = np.where(reaches_end, self.query_len, best.argmax(axis=0))
        return i, np.where(
            pinned,
            self.target_len - i - self.low,
            self.scores[i, :, rows].argmax(axis=1),
        )

    def trace(self, i: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Trace (i, w) back to the start cell in place; return nm and the (row, op, size) operations in reverse.

        Each iteration consumes a run of aligned columns and then a whole gap. Following the diagonal
        as far as the scores allow left-aligns the gaps.
        """
        scores = self.scores
        lookback = np.arange(1, _LOOK_BACK + 1)[:, None]
        nm, operations = np.zeros(len(i), np.int64), []
        rows = np.arange(len(i))
        while len(rows):
            prev_i = np.maximum(i[rows] - lookback, 0)
            query = self.query[prev_i, rows]
            target = self.target[prev_i + w[rows], rows]
            score_delta = (
                scores[np.minimum(prev_i + 1, i[rows]), w[rows], rows]
                - scores[prev_i, w[rows], rows]
            )
            in_run = np.logical_and.accumulate(
                (lookback <= i[rows])
                & (score_delta == self._column_scores(query, target))
            )
            run_length = in_run.sum(axis=0)
            nm[rows] += (in_run & (query != target)).sum(axis=0)
            i[rows] -= run_length
            operations.append([rows, np.full(len(rows), MATCH), run_length])

            restarted = (i[rows] == 0) | (
                scores[i[rows], w[rows], rows] == self.restart[rows]
            )
            done = np.where(
                self.pinned[rows],
                (i[rows] == 0) & (w[rows] + self.low[rows] == 0),
                restarted,
            )
            gap_rows = rows[~done & (run_length < _LOOK_BACK)]
            op, size = self._gap_ending_at(
                gap_rows, i[gap_rows], w[gap_rows], _SHORT_GAP
            )
            i[gap_rows] -= size * (op == INSERTION)
            w[gap_rows] += np.where(op == INSERTION, size, -size)
            nm[gap_rows] += size
            operations.append([gap_rows, op, size])
            rows = rows[~done]
        return nm, np.hstack(operations)

    def _gap_ending_at(self, rows, i, w, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
        scoring = self.scoring
        scores = self.scores
        size = np.arange(1, max_gap + 1)[:, None]
        cell_score = scores[i, w, rows]
        left = (
            scores[i, np.maximum(w - size, 0), rows]
            - scoring.deletion_open
            - scoring.deletion_extend * size
        )
        up = scores[np.maximum(i - size, 0), np.minimum(w + size, self.width - 1), rows]
        up = up - scoring.insertion_open - scoring.insertion_extend * size
        deletion = (left == cell_score) & (size <= w)
        insertion = (up == cell_score) & (size <= i) & (w + size < self.width)
        is_deletion = deletion.any(axis=0)
        if max_gap < self.width and not (is_deletion | insertion.any(axis=0)).all():
            return self._gap_ending_at(rows, i, w, self.width)
        size = (
            np.where(is_deletion, deletion.argmax(axis=0), insertion.argmax(axis=0)) + 1
        )
        return np.where(is_deletion, DELETION, INSERTION), size


def fill_bands(
    queries: Texts, targets: Texts, low, high, left_clip, scoring, barred=None
) -> Iterator[tuple]:
    """Fill the DP matrices in groups of similar shape. A row's band never depends on other rows in the batch."""
    widths = round_up_to_size_class(high - low + 1, 4)
    heights = round_up_to_size_class(queries.lengths, 2)
    is_long = (
        (widths * heights > _CELLS_PER_MATRIX)
        & (low <= -queries.lengths)
        & (high >= targets.lengths)
    )
    for row in np.flatnonzero(is_long):
        aligner = LongPairAligner(
            queries.one(row),
            targets.one(row),
            left_clip[row],
            scoring,
            barred and barred.one(row),
        )
        yield np.array([row]), aligner
    banded_rows = np.flatnonzero(~is_long)
    for group in map(
        banded_rows.take, group_row_indices((widths << 32 | heights)[banded_rows])
    ):
        width = int(widths[group[0]])
        height = int(heights[group[0]])
        chunk_size = max(1, min(_CELLS_PER_STEP, _CELLS_PER_MATRIX // height) // width)
        for rows in np.array_split(group, -(-len(group) // chunk_size)):
            yield rows, _Band(
                queries,
                targets,
                rows,
                low[rows],
                width,
                left_clip[rows],
                scoring,
                barred,
            )


def align(
    query,
    target,
    low,
    high,
    left_clip,
    right_clip,
    *,
    scoring: Scoring,
    runner_up: bool,
) -> pa.Array:
    """Return the best alignment of each row within the diagonals low..high (target minus query position).

    `score` excludes clip penalties. `cigar` excludes clips and is empty if nothing aligns.
    If requested, `runner_up` is the best score that ends too far away to belong to this alignment,
    and `tie_reach` is the distance between the first and last end positions tied for the best score.
    """
    low, high, left_clip, right_clip = (
        x.to_numpy().astype(np.int64) for x in (low, high, left_clip, right_clip)
    )
    names = [
        "score",
        "nm",
        "q_start",
        "q_end",
        "t_start",
        "t_end",
        "runner_up",
        "tie_reach",
    ]
    results = np.zeros((len(names), len(low)), np.int64)
    operations = [np.zeros((3, 0), np.int64)]
    for rows, band in fill_bands(
        flatten_strings(query), flatten_strings(target), low, high, left_clip, scoring
    ):
        stats, (row, op, size) = band.best_alignments(right_clip[rows])
        results[:-2, rows] = stats
        if runner_up:
            results[-2:, rows] = _runner_up_stats(
                *band.best_by_target_end(), stats[-1], -(-stats[0] // scoring.match)
            )
        operations.append(np.array([rows[row], op, size])[:, size > 0])
    return to_struct_array(
        **dict(zip(names, results)),
        cigar=build_cigars(np.hstack(operations)[:, ::-1], len(low)),
    )


def _runner_up_stats(
    ends: np.ndarray, scores: np.ndarray, primary_end: np.ndarray, distance: np.ndarray
) -> tuple:
    """Return the best score ending more than `distance` from `primary_end`, and the span of the top-scoring ends."""
    is_best = scores == scores.max(axis=0)
    tie_span = len(scores) - 1 - is_best[::-1].argmax(axis=0) - is_best.argmax(axis=0)
    return np.where(abs(ends - primary_end) > distance, scores, 0).max(axis=0), tie_span


def _first_best_ends(queries: Texts, targets: Texts, scoring: Scoring) -> np.ndarray:
    """Return each row's best local score, the earliest target end with that score, and the runner-up score."""
    results = np.zeros((3, len(queries.lengths)), np.int64)
    zero_penalties = np.zeros_like(queries.lengths)
    for rows, band in fill_bands(
        queries, targets, -queries.lengths, targets.lengths, zero_penalties, scoring
    ):
        ends, scores = band.best_by_target_end()
        best = scores.max(axis=0)
        end = np.take_along_axis(ends, scores.argmax(axis=0)[None], 0)[0].clip(0)
        results[:, rows] = (
            best,
            end,
            _runner_up_stats(ends, scores, end, -(-best // scoring.match))[0],
        )
    return results


def first_best(query: pa.Array, target: pa.Array, *, scoring: Scoring) -> pa.Array:
    """Return the best local alignment, breaking ties by earliest target end and then by latest start.

    The start is found by aligning the reversed query with the target reversed from that end position.
    """
    queries = flatten_strings(query)
    targets = flatten_strings(target)
    score, end, runner_up = _first_best_ends(queries, targets, scoring)
    _, length, _ = _first_best_ends(
        queries.backwards(queries.lengths), targets.backwards(end), scoring
    )
    return to_struct_array(
        score=score, t_start=end - length, t_end=end, runner_up=runner_up
    )


def best_masked_score(
    query, target, low: np.ndarray, high: np.ndarray, barred: Texts, scoring: Scoring
) -> pa.Array:
    """Return the best local score with no query base aligned to its masked target position in `barred`."""
    scores = np.zeros(len(low), np.int32)
    for rows, band in fill_bands(
        flatten_strings(query),
        flatten_strings(target),
        low,
        high,
        np.zeros_like(low),
        scoring,
        barred,
    ):
        scores[rows] = band.best_by_query_length().max(axis=0)
    return pa.array(scores)


def build_cigars(operations: np.ndarray, n_rows: int) -> pa.Array:
    """Build each row's CIGAR string from its ordered (row, op, size) operations."""
    row, op, size = operations[:, np.argsort(operations[0], kind="stable")]
    run_starts = np.flatnonzero(np.diff(row * 3 + op, prepend=-1))
    return format_run_lengths(
        row[run_starts],
        np.add.reduceat(size, run_starts),
        pa.array(list("MID")).take(op[run_starts]),
        n_rows,
    )


def extend(query: pa.Array, target: pa.Array, *, scoring: Scoring) -> pa.Array:
    """Align prefixes end to end; return the best score gain, its shortest query length, and the full-query gain."""
    queries = flatten_strings(query)
    targets = flatten_strings(target)
    low, high = -queries.lengths, targets.lengths
    results = np.zeros((3, len(low)), np.int64)
    for rows, band in fill_bands(
        queries, targets, low, high, np.full(len(low), PINNED), scoring
    ):
        best = band.best_by_query_length()
        results[:, rows] = (
            best.max(axis=0),
            best.argmax(axis=0),
            best[band.query_len, np.arange(len(rows))],
        )
    return to_struct_array(
        best_gain=results[0], best_len=results[1], end_gain=results[2]
    )
