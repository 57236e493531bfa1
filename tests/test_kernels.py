"""Tests comparing the vectorised kernels with naive cell-by-cell implementations."""

import os
import re
import tracemalloc
from functools import cache
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.align.pieces import probe_layouts
from strandline.kernels import banded, ungapped
from strandline.options import Scoring
from tests.models.common import parse_cigar
from tests.sample_data import SampleGenerator

property_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
sequences = st.text("AAACCGTN", max_size=24)
scorings = st.builds(Scoring, *[st.integers(low, 6) for low in (1, 0, 0, 1, 0, 1)])


def substitution_score(a, b, scoring):
    return -1 if "N" in (a, b) else scoring.match if a == b else -scoring.mismatch


def best_clip_adjusted_score(query, target, scoring, left_clip, right_clip):
    @cache
    def score_at(i, j):
        scores = (
            [0]
            if i == j == 0
            else [] if left_clip == banded.PINNED else [-left_clip * (i > 0)]
        )
        scores += [
            score_at(i - n, j) - scoring.insertion_open - n * scoring.insertion_extend
            for n in range(1, i + 1)
        ]
        scores += [
            score_at(i, j - n) - scoring.deletion_open - n * scoring.deletion_extend
            for n in range(1, j + 1)
        ]
        if i and j:
            scores.append(
                score_at(i - 1, j - 1)
                + substitution_score(query[i - 1], target[j - 1], scoring)
            )
        return max(scores)

    if right_clip == banded.PINNED:
        return score_at(len(query), len(target))
    cells = ((i, j) for i in range(len(query) + 1) for j in range(len(target) + 1))
    return max(score_at(i, j) - right_clip * (i < len(query)) for i, j in cells)


def path_score(query, target, alignment, scoring):
    score, q, t = 0, alignment["q_start"], alignment["t_start"]
    for length, op in parse_cigar(alignment["cigar"]):
        score += {
            "M": sum(
                substitution_score(a, b, scoring)
                for a, b in zip(query[q : q + length], target[t:])
            ),
            "I": -scoring.insertion_open - length * scoring.insertion_extend,
            "D": -scoring.deletion_open - length * scoring.deletion_extend,
        }[op]
        q, t = q + length * (op != "D"), t + length * (op != "I")
    assert (q, t) == (alignment["q_end"], alignment["t_end"])
    return score


def align(cases, scoring):
    queries, targets, left_clips, right_clips = zip(*cases)
    columns = (
        queries,
        targets,
        [-len(seq) for seq in queries],
        [len(seq) for seq in targets],
        left_clips,
        right_clips,
    )
    return banded.align(
        *map(pa.array, columns), scoring=scoring, runner_up=False
    ).to_pylist()


@property_settings
@given(
    st.lists(
        st.tuples(sequences, sequences, *[st.sampled_from([banded.PINNED, 0, 3])] * 2),
        min_size=1,
        max_size=6,
    ),
    scorings,
)
def test_alignment_scores_are_optimal_and_match_cigars(cases, scoring):
    for (query, target, left_clip, right_clip), alignment in zip(
        cases, align(cases, scoring)
    ):
        clip_penalty = left_clip * (alignment["q_start"] > 0) + right_clip * (
            alignment["q_end"] < len(query)
        )
        assert alignment["score"] - clip_penalty == best_clip_adjusted_score(
            query, target, scoring, left_clip, right_clip
        )
        assert alignment["score"] == path_score(query, target, alignment, scoring)
        assert "M" not in alignment["cigar"] or 0 <= alignment["t_start"] <= alignment[
            "t_end"
        ] <= len(target)


@property_settings
@given(
    st.tuples(sequences, sequences, *[st.sampled_from([banded.PINNED, 0, 3])] * 2),
    scorings,
)
def test_alignment_is_independent_of_matrix_size_limit(case, scoring):
    [expected] = align([case], scoring)
    with patch.object(banded, "_CELLS_PER_MATRIX", 0):
        [actual] = align([case], scoring)
    assert (
        actual["score"] == expected["score"] == path_score(*case[:2], actual, scoring)
    )
    assert actual == expected or "M" not in expected["cigar"]


def test_long_alignment_has_bounded_peak_memory():
    target = SampleGenerator(3).bases(15_000)
    tracemalloc.start()
    [alignment] = align([(target[:5000] + target[5400:], target, 0, 0)], Scoring())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (alignment["score"], alignment["nm"]) == (
        14_600 - 406,
        400,
    ) and peak_bytes < 60e6


@property_settings
@given(
    st.lists(
        st.tuples(sequences, sequences, st.just(2), st.just(2)), min_size=2, max_size=6
    )
)
def test_alignment_is_independent_of_batching(cases):
    batched = align(cases, Scoring())
    unbatched = [align([case], Scoring())[0] for case in cases]
    assert [row for row in batched if "M" in row["cigar"]] == [
        row for row in unbatched if "M" in row["cigar"]
    ]


def test_gaps_are_left_aligned_and_can_be_long():
    left, middle, right = (SampleGenerator(seed).bases(3000) for seed in range(3))
    cases = [
        ("GTAAAACG", "GTAAAAACG"),
        (left + "A" + right, left + "A" + middle + "C" + right),
    ]
    alignments = align(
        [(*case, banded.PINNED, banded.PINNED) for case in cases], Scoring()
    )
    assert [(row["cigar"], row["nm"]) for row in alignments] == [
        ("2M1D6M", 1),
        ("3001M3001D3000M", 3001),
    ]


@property_settings
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from("AAACN")] * 2), max_size=20), max_size=5
    )
)
def test_equal_runs_stop_at_mismatches_and_row_boundaries(rows):
    query, target = (
        pa.array(["".join(pair[side] for pair in row) for row in rows], pa.string())
        for side in (0, 1)
    )
    match_masks = [
        "".join("=" if a == b != "N" else "x" for a, b in row) for row in rows
    ]
    expected = [
        [{"start": run.start(), "end": run.end()} for run in re.finditer("==+", mask)]
        for mask in match_masks
    ]
    assert ungapped.equal_runs(query, target, min_len=2).to_pylist() == expected


def test_probe_layouts_cover_read_prefixes_with_up_to_two_edits():
    reference = "".join(map(chr, range(0x100, 0x128)))
    layouts = probe_layouts(2, gaps=True)
    for gap in range(-2, 3):
        for edit_pos in range(1, 32):
            gapped = (
                reference[:edit_pos] + "+" * gap + reference[edit_pos + max(-gap, 0) :]
            )
            for mismatch_pos in range(32):
                mismatches = (
                    {edit_pos, mismatch_pos}
                    if gap == 0
                    else {mismatch_pos} if abs(gap) == 1 else set()
                )
                read = "".join(
                    "x" if i in mismatches or i >= 32 else base
                    for i, base in enumerate(gapped)
                )
                assert any(
                    read[8 * a + a_shift :][:8] == reference[8 * a :][:8]
                    and read[8 * b + b_shift :][: 8 - len(suffix)]
                    == reference[8 * b :][: 8 - len(suffix)]
                    for a, a_shift, b, b_shift, suffix in layouts
                )
