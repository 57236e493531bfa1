import math
from bisect import bisect_left
from collections import deque, namedtuple
from functools import cache

import numpy as np

from tests.models.common import (
    best_local_score,
    clip_lengths,
    group_by,
    normalise_bases,
    parse_cigar,
    rescore,
    revcomp,
    round_nearest,
    score_matrix_rows,
    total,
)


def _get_normalised_reads(data):
    return [(read[:2], normalise_bases(read.seq)) for read in data.seq_reads]


@cache
def _count_occurrences(data, text):
    return len(data.occurrences(text, 14 if len(text) < 17 else 17))


def _find_maximal_intervals(data, seq, starts, min_occurrences, min_len):
    """Yield the maximal intervals that begin at one of `starts` and occur at least `min_occurrences` times."""
    max_end = 0
    for start in starts:
        ends = range(max(start + min_len, max_end + 1), len(seq) + 1)
        if ends and _count_occurrences(data, seq[start : ends[0]]) >= min_occurrences:
            max_end = ends[
                bisect_left(
                    ends,
                    True,
                    key=lambda end: _count_occurrences(data, seq[start:end])
                    < min_occurrences,
                )
                - 1
            ]
            yield start, max_end


@cache
def _find_maximal_matches(data, seq):
    return list(_find_maximal_intervals(data, seq, range(len(seq)), 1, 17))


def super_maximal(data, seq, min_len=19):
    for start, end in _find_maximal_matches(data, seq):
        if end - start >= min_len:
            loci = data.occurrences(seq[start:end])
            yield start, end, sorted(
                loci, key=lambda locus: (data.contigs[locus[0]].contig_id, *locus[1:])
            )


def exact_match_report(data):
    for key, seq in _get_normalised_reads(data):
        for start, end, loci in super_maximal(data, seq, 17):
            formatted_loci = ",".join(
                f"{name}:{'+-'[is_rev]}{pos + 1}" for name, pos, is_rev in loci
            )
            yield *key, start, end, len(loci), (
                formatted_loci if len(loci) <= 20 else "*"
            )


def count_exact_occurrences(data):
    for key, seq in _get_normalised_reads(data):
        strands = [is_rev for _, _, is_rev in data.occurrences(seq)]
        yield *key, strands.count(False), strands.count(True)


def reseed_long_matches(data):
    for key, seq in _get_normalised_reads(data):
        for start, end, loci in super_maximal(data, seq, 28):
            midpoint = (start + end) // 2
            for left, right in _find_maximal_intervals(
                data, seq, range(midpoint + 1), len(loci) + 1, 19
            ):
                if len(loci) <= 10 and right > midpoint:
                    yield *key, start, end, left, right, _count_occurrences(
                        data, seq[left:right]
                    )


def forward_seeds(data):
    for key, seq in _get_normalised_reads(data):
        start = 0
        for end in range(1, len(seq) + 1):
            if seq[end - 1] == "N":
                start = end
            elif (
                end - start >= 20
                and (count := _count_occurrences(data, seq[start:end])) < 20
            ):
                if count:
                    yield *key, start, end, count
                start = end


def locate_seeds(data):
    for key, seq in _get_normalised_reads(data):
        for start, end, loci in super_maximal(data, seq):
            for copy_no in range(0, len(loci), max(1, len(loci) // 500))[:500]:
                name, pos, is_rev = loci[copy_no]
                yield *key, start, copy_no, end, len(loci), name, is_rev, pos


def repeat_fraction(data):
    for key, seq in _get_normalised_reads(data):
        seeds = list(super_maximal(data, seq))
        seeded_positions = {pos for start, end, _ in seeds for pos in range(start, end)}
        repeat_positions = {
            pos
            for start, end, loci in seeds
            if len(loci) > 500
            for pos in range(start, end)
        }
        yield *key, len(seeds), len(seeded_positions), len(repeat_positions), len(
            repeat_positions
        ) / max(len(seq), 1)


def chain_seeds(data):
    for key, seq in _get_normalised_reads(data):
        seeds = [
            (
                start,
                -(pos + end - start) if is_rev else pos,
                end - start,
                pos,
                name,
                is_rev,
            )
            for start, end, loci in super_maximal(data, seq)
            for name, pos, is_rev in loci
            if len(loci) <= 500
        ]
        for strand, strand_seeds in group_by(
            sorted(seeds), lambda seed: seed[4:]
        ).items():
            chains = []
            for seed in strand_seeds:
                preceding = [
                    chain for chain in reversed(chains) if chain[0][1] <= seed[1]
                ]
                if nearest := max(
                    preceding, key=lambda chain: chain[0][1], default=None
                ):
                    q_dist = seed[0] - nearest[-1][0]
                    r_dist = seed[1] - nearest[-1][1]
                    if (
                        r_dist >= 0
                        and abs(q_dist - r_dist) <= 100
                        and max(q_dist, r_dist) < 10_000 + nearest[-1][2]
                    ):
                        nearest.append(seed)
                        continue
                chains.append([seed])
            for chain in chains:
                q_covered, r_covered = (
                    {seed[axis] + i for seed in chain for i in range(seed[2])}
                    for axis in (0, 3)
                )
                yield *key, *strand, min(q_covered), max(q_covered) + 1, min(
                    r_covered
                ), max(r_covered) + 1, len(chain), min(len(q_covered), len(r_covered))


def exceeds_z_drop(seq, contig, pos, cigar):
    """Return whether the score drops over any alignment segment by more than 100 plus its net gap length."""
    score, q_pos, r_pos = 0, clip_lengths(cigar)[0], pos - 1
    best_by_diagonal = {r_pos - q_pos: 0}
    for size, op in parse_cigar(cigar):
        for i in range(size * (op != "S")):
            if op == "M":
                score += (
                    -1
                    if "N" in (seq[q_pos], contig[r_pos])
                    else 1 if seq[q_pos] == contig[r_pos] else -4
                )
            else:
                score -= 1 if i else 7
            q_pos, r_pos = q_pos + (op != "D"), r_pos + (op != "I")
            if any(
                score - best < -100 - abs(r_pos - q_pos - diagonal)
                for diagonal, best in best_by_diagonal.items()
            ):
                return True
            best_by_diagonal[r_pos - q_pos] = max(
                score, best_by_diagonal.get(r_pos - q_pos, score)
            )
    return False


@cache
def _best_extension_score(query, target, seed_len):
    """Return the best flank extension score that stays above -`seed_len`, with band width 100 and no Z-drop."""
    neg_inf = -(10**9)
    ends = np.arange(len(target) + 1)
    target_bases = np.array(list(target), "U1")
    profile = {
        base: np.where(target_bases == "N", -1, np.where(target_bases == base, 1, -4))
        for base in "ACGT"
    }
    row = np.where(ends, neg_inf, 0)
    insertion_scores = np.full(len(ends), neg_inf)
    best = 0
    for n_bases in range(len(query) + 1):
        row = np.maximum(row, np.maximum.accumulate(row + ends) - ends - 6)
        row[(row <= -seed_len) | (abs(ends - n_bases) > 100)] = neg_inf
        best = max(best, row.max())
        if n_bases == len(query) or row.max() == neg_inf:
            return max(best - 5, row.max())
        insertion_scores = np.maximum(insertion_scores, row - 6) - 1
        row = np.maximum(
            insertion_scores,
            np.append(neg_inf, row[:-1] + profile.get(query[n_bases], -1)),
        )


def check_extend_seeds(data, rows):
    regions_by_read = group_by(sorted(rows), lambda row: row[:2])
    suboptimal = []
    for key, seq in _get_normalised_reads(data):
        strands, regions = (seq, revcomp(seq)), regions_by_read.pop(key, [])
        scores_by_seed = {
            (
                name,
                is_rev,
                len(seq) - end if is_rev else start,
                r_start,
                end - start,
            ): []
            for start, end, loci in super_maximal(data, seq)
            for name, r_start, is_rev in loci
            if len(loci) <= 500
        }
        assert [region.region_no for region in regions] == list(
            range(len({region[3:] for region in regions}))
        )
        assert len(regions) <= len(scores_by_seed)
        for region in regions:
            alignment = (
                strands[region.is_rev],
                data.genome[region.rname],
                region.pos,
                region.cigar,
            )
            assert rescore(*alignment) == (
                region.score,
                region.nm,
            ) and not exceeds_z_drop(*alignment), region
            (left, right), span, seed_bases = (
                clip_lengths(region.cigar),
                total(region.cigar, "MD"),
                0,
            )
            for (
                name,
                is_rev,
                q_start,
                r_start,
                size,
            ), scores in scores_by_seed.items():
                is_contained = (
                    left <= q_start <= len(seq) - right - size
                    and 0 <= r_start + 1 - region.pos <= span - size
                )
                if is_contained and (name, is_rev) == (region.rname, region.is_rev):
                    scores.append(region.score - 5 * region.cigar.count("S"))
                    seed_bases += size
            assert 0 < seed_bases == region.seed_bases, region
        for (name, is_rev, q_start, r_start, size), scores in scores_by_seed.items():
            read, contig = strands[is_rev], data.genome[name]
            left = _best_extension_score(
                read[:q_start][::-1],
                contig[max(r_start - q_start - 100, 0) : r_start][::-1],
                size,
            )
            right = _best_extension_score(
                read[q_start + size :],
                contig[r_start + size : r_start + len(read) - q_start + 100],
                size,
            )
            suboptimal.append(max(scores) < left + size + right)
    assert not regions_by_read and sum(suboptimal) <= 0.01 * len(suboptimal), (
        sum(suboptimal),
        len(suboptimal),
    )


def filter_chance_seeds(data):
    for read in (
        read
        for read in data.seq_reads
        if data.runs[read.run_id].platform in ("noisy", "pore")
    ):
        seq = normalise_bases(read.seq)
        min_len = 14 if data.runs[read.run_id].platform == "pore" else 17
        for start, end in _find_maximal_intervals(
            data, seq, range(len(seq)), 1, min_len
        ):
            loci = data.occurrences(seq[start:end], 14)
            for name, pos, is_rev in loci if len(loci) <= 500 else []:
                query = seq[max(start - 50, 0) : end + 50]
                target = data.genome[name][max(pos - 50, 0) : pos + end - start + 50]
                score = best_local_score(
                    revcomp(query) if is_rev else query, target, (1, 1, 1)
                )
                yield *read[
                    :2
                ], start, end, name, is_rev, pos, score, score >= round_nearest(
                    5.5 * math.log(len(seq))
                )


def seeded_diagonals(data, seq, limit=500, k=19):
    """Return (contig, is_rev, implied forward-strand read start) for each seed with at most `limit` occurrences."""
    diagonals = set()
    for start in range(len(seq) - k + 1):
        if len(loci := data.occurrences(seq[start : start + k], min(k, 17))) <= limit:
            diagonals |= {
                (name, is_rev, pos - (len(seq) - k - start if is_rev else start))
                for name, pos, is_rev in loci
            }
    return diagonals


def check_spread_repeat_reads(data, rows):
    rows_by_read = {row[:2]: row for row in rows}
    for key, seq in _get_normalised_reads(data):
        candidates = [
            (
                rescore(
                    revcomp(seq) if is_rev else seq,
                    data.genome[name],
                    pos + 1,
                    f"{len(seq)}M",
                )[0],
                name,
                is_rev,
                pos,
            )
            for name, is_rev, pos in seeded_diagonals(data, seq, math.inf)
            if name not in data.alt and 0 <= pos <= len(data.genome[name]) - len(seq)
        ]
        best_score = max([30, *(hit[0] for hit in candidates)])
        copies = sorted(
            (hit[1:] for hit in candidates if hit[0] == best_score),
            key=lambda locus: (data.contigs[locus[0]], locus[2], locus[1]),
        )
        if len(copies) > 1:
            row = rows_by_read.pop(key)
            assert (row.score, row.n_copies, row[5:]) == (
                best_score,
                len(copies),
                copies[row.copy_no],
            )
    first_half_bias = sum(
        (row.copy_no < row.n_copies / 2) - math.ceil(row.n_copies / 2) / row.n_copies
        for row in rows
    )
    assert not rows_by_read and abs(first_half_bias) <= 2 * math.sqrt(len(rows))


def ungapped_best_hit(data):
    for key, seq in _get_normalised_reads(data):
        placements = []
        for name, is_rev, pos in seeded_diagonals(data, seq):
            if 0 <= pos <= len(data.genome[name]) - len(seq):
                score, nm = rescore(
                    revcomp(seq) if is_rev else seq,
                    data.genome[name],
                    pos + 1,
                    f"{len(seq)}M",
                )
                placements.append(
                    (
                        -score,
                        data.contigs[name].contig_id,
                        pos,
                        is_rev,
                        (name, is_rev, pos, score, nm),
                    )
                )
        ranked = [placement[-1] for placement in sorted(placements)] + [(None,) * 5] * 2
        yield *key, *ranked[0], ranked[1][3], len(placements)


def anchor_repeat_seeds(data):
    seeds = [
        (*key, *seed)
        for key, seq in _get_normalised_reads(data)
        for seed in super_maximal(data, seq)
    ]
    for fragment_seeds in group_by(seeds, lambda seed: seed[0]).values():
        anchors = [loci[0] for *_, loci in fragment_seeds if len(loci) == 1]
        for *key, loci in (seed for seed in fragment_seeds if len(seed[-1]) > 1):
            anchored_loci = []
            for name, pos, is_rev in loci:
                distance = min(
                    (
                        abs(pos - start)
                        for contig, start, _ in anchors
                        if contig == name
                    ),
                    default=math.inf,
                )
                anchored_loci += [(name, is_rev, pos, distance)] * (distance <= 10_000)
            yield *key, len(loci), len(anchored_loci), *min(
                anchored_loci, key=lambda locus: locus[3], default=[None] * 4
            )


Hit = namedtuple("Hit", "r_end q_start q_end r_start score n_seeds")


@cache
def end_to_end_score(query, target):
    return int(deque(score_matrix_rows(query, target, (9, 16, 1)), maxlen=1)[0][-1])


def _try_merge_hits(prev_hit, hit, seq, contig, is_rev):
    """Return the merged hit, or None if the hits are not colinear or fail the gap or score thresholds."""
    r_gap = hit.r_start - prev_hit.r_end
    q_gap = hit.q_start - prev_hit.q_end
    r_span = hit.r_end - prev_hit.r_start
    q_span = hit.q_end - prev_hit.q_start
    tolerance_factor = 2 if max(r_gap, q_gap) <= 0 else 1
    if (
        any(a >= b for a, b in zip(prev_hit[:4], hit[:4]))
        or r_gap >= 10_000
        or abs(r_gap - q_gap) > 200 * tolerance_factor
    ):
        return None
    if abs(r_gap / r_span - q_gap / q_span) >= 0.05 * tolerance_factor:
        return None
    target = (
        revcomp(contig[-hit.r_end : -prev_hit.r_start])
        if is_rev
        else contig[prev_hit.r_start : hit.r_end]
    )
    score = end_to_end_score(seq[prev_hit.q_start : hit.q_end], target)
    score_sum = prev_hit.score + hit.score
    if any(
        10 * score < 9 * round_nearest(score_sum * span / (span - gap))
        for span, gap in [(r_span, r_gap), (q_span, q_gap)]
    ):
        return None
    return Hit(
        hit.r_end,
        prev_hit.q_start,
        hit.q_end,
        prev_hit.r_start,
        score,
        prev_hit.n_seeds + hit.n_seeds,
    )


def find_merged_hits(data, seq):
    seeds = [
        (name, is_rev, Hit(r_end, start, end, r_end - (end - start), end - start, 1))
        for start, end, loci in super_maximal(data, seq)
        for name, pos, is_rev in (loci if len(loci) <= 500 else [])
        for r_end in [-pos if is_rev else pos + end - start]
    ]
    for (name, is_rev), strand_seeds in group_by(
        sorted(seeds), lambda seed: seed[:2]
    ).items():
        merged_hits = []
        for *_, hit in strand_seeds:
            for prev_hit in merged_hits[::-1]:
                if merged := _try_merge_hits(
                    prev_hit, hit, seq, data.genome[name], is_rev
                ):
                    hit = merged
                    merged_hits.remove(prev_hit)
            merged_hits.append(hit)
        for r_end, q_start, q_end, r_start, *metrics in merged_hits:
            yield name, is_rev, q_start, q_end, *(
                (-r_end, -r_start) if is_rev else (r_start, r_end)
            ), *metrics


def merge_colinear_hits(data):
    return [
        (*record[:2], *hit)
        for record in data.fasta()
        for hit in find_merged_hits(data, normalise_bases(record.seq))
    ]
