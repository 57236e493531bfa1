"""Exact, unbanded alignment of two long sequences without storing the full score matrix.

Every sqrt(n)-th row is checkpointed, and the traceback recomputes the rows between checkpoints.
Results have the same shapes as those of a band containing a single pair.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np

from strandline.kernels.arrays import N
from strandline.options import Scoring

PINNED = -1
"""Sentinel clip penalty: the alignment must reach this end of both sequences."""
MATCH, INSERTION, DELETION = range(3)
_NEG_INF = -(1 << 29)


class LongPairAligner:
    def __init__(
        self,
        query: np.ndarray,
        target: np.ndarray,
        left_clip: int,
        scoring: Scoring,
        barred=None,
    ):
        self._query = query
        self._target = target
        self._scoring = scoring
        self._barred = barred
        self._floor = _NEG_INF if left_clip == PINNED else -int(left_clip)
        self._ramp = (
            np.arange(len(target) + 1, dtype=np.int32) * scoring.deletion_extend
        )
        self._gains = {}
        for base in set(query.tolist()):
            base_scores = np.where(target == base, scoring.match, -scoring.mismatch)
            self._gains[base] = np.where(
                (target == N) | (base == N), -1, base_scores
            ).astype(np.int32)
        self.query_len = np.array([len(query)])
        self._stride = isqrt(len(query)) + 1

        first_row = (
            (-scoring.deletion_open - self._ramp)
            * (self._ramp > 0)
            * (left_clip == PINNED)
        )
        state = (first_row, np.full_like(first_row, _NEG_INF))
        self._kept = []
        self._best_by_end = 0
        best = []
        for i in range(len(query) + 1):
            if i % self._stride == 0:
                self._kept.append(state)
            best.append(state[0].max())
            self._best_by_end = np.maximum(self._best_by_end, state[0])
            state = self._below(i, *state) if i < len(query) else None
        self._best = np.array(best, np.int64)

    def _below(
        self, i: int, row: np.ndarray, insertion_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scoring = self._scoring
        insertion_scores = (
            np.maximum(insertion_scores, row - scoring.insertion_open)
            - scoring.insertion_extend
        )
        match_scores = row[:-1] + self._gains[self._query[i]]
        if self._barred is not None and self._barred[i] >= 0:
            match_scores[self._barred[i]] = _NEG_INF
        row = np.maximum(insertion_scores, self._floor)
        np.maximum(row[1:], match_scores, out=row[1:])
        deletion_scores = (
            np.maximum.accumulate(row + self._ramp) - self._ramp - scoring.deletion_open
        )
        return np.maximum(row, deletion_scores), insertion_scores

    def _rows_upwards(self, last_index: int) -> Iterator[np.ndarray]:
        for start in range(last_index - last_index % self._stride, -1, -self._stride):
            row, insertion_scores = self._kept[start // self._stride]
            rows = [row]
            for i in range(start, min(start + self._stride - 1, last_index)):
                row, insertion_scores = self._below(i, row, insertion_scores)
                rows.append(row)
            yield from reversed(rows)

    def best_by_query_length(self) -> np.ndarray:
        return self._best[:, None]

    def best_by_target_end(self) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(self._ramp))[:, None], self._best_by_end[:, None]

    def best_alignments(self, right_clip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (score, nm, q_start, q_end, t_start, t_end) and the (row, op, size) operations in reverse."""
        scoring = self._scoring
        pinned = right_clip[0] == PINNED
        reaches_end = pinned or self._best[-1] >= self._best.max() - right_clip[0]
        i = q_end = len(self._query) if reaches_end else self._best.argmax()
        reversed_rows = self._rows_upwards(i)
        row = next(reversed_rows)
        prev_row = next(reversed_rows, None)
        j = t_end = len(self._target) if pinned else row.argmax()
        end_score, nm, operations = row[j], 0, []
        while True:
            if (
                i
                and j
                and row[j] - prev_row[j - 1] == self._gains[self._query[i - 1]][j - 1]
            ):
                op = MATCH
                size = 1
                i = i - 1
                j = j - 1
                row = prev_row
                prev_row = next(reversed_rows, None)
            elif row[j] == self._floor or (i == 0 and row[j] == 0):
                break
            elif (
                is_gap_open := row[:j] + self._ramp[:j] - scoring.deletion_open
                == row[j] + self._ramp[j]
            ).any():
                op = DELETION
                size = is_gap_open[::-1].argmax() + 1
                j -= size
            else:
                op = INSERTION
                size = 0
                required_score = row[j] + scoring.insertion_open
                while (
                    not size
                    or row[j] != required_score + size * scoring.insertion_extend
                ):
                    size = size + 1
                    i = i - 1
                    row = prev_row
                    prev_row = next(reversed_rows, None)
            nm += size * (op != MATCH or not self._query[i] == self._target[j] != N)
            operations.append((0, op, size))
        return (
            np.array([[end_score - row[j], nm, i, q_end, j, t_end]]).T,
            np.array(operations, np.int64).reshape(-1, 3).T,
        )
