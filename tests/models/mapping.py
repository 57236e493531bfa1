"""Validate mapper output for correctness and bound how often an exhaustive search finds a better alignment."""

import math
from collections import Counter, namedtuple
from itertools import accumulate, combinations, product

import numpy as np

from tests.models.alignments import five_prime, sam_to_fastq, span, unclipped_end
from tests.models.common import (
    best_local_score,
    clip_lengths,
    group_by,
    legacy_penalty,
    max_differences,
    normalise_bases,
    overlap_length,
    rescore,
    revcomp,
    score_matrix_rows,
    total,
)
from tests.models.hits import orientation
from tests.models.reads import adapter_start
from tests.models.seeding import seeded_diagonals, super_maximal

SHORT = (4, 6, 1)
LONG = (3, 5, 2)
NOISY = (1, 1, 1)
ASSEMBLY = (9, 16, 1)
Placed = namedtuple("Placed", "flag rname pos cigar")


def assert_max_failure_rate(failures, n_cases, max_rate):
    assert len(failures) <= math.ceil(
        max_rate * n_cases
    ), f"{len(failures)} of {n_cases}: {failures[:3]}"


def _is_rev(row):
    return bool(row.flag & 16) if hasattr(row, "flag") else row.is_rev


def assert_valid_alignment(data, seq, row, scoring=SHORT, min_score=30):
    if row.rname is None:
        assert (row.pos, row.cigar, row.nm, getattr(row, "mapq", 0)) == (
            None,
            None,
            None,
            0,
        ), row
        return
    seq = normalise_bases(revcomp(seq) if _is_rev(row) else seq)
    score, nm = rescore(seq, data.genome[row.rname], row.pos, row.cigar, scoring)
    assert row.nm == nm and (
        not hasattr(row, "score") or row.score == score >= min_score
    ), row
    assert 0 <= getattr(row, "mapq", 0) <= (250 if scoring == LONG else 60), row


def clip_adjusted_score(row):
    return (
        0
        if row.rname is None
        else row.score - 5 * sum(length > 0 for length in clip_lengths(row.cigar))
    )


def _candidate_windows(data, seq, with_alt, limit=500, k=19):
    """Return (read oriented to the forward strand, reference window) for each seed cluster."""
    seq, windows = normalise_bases(seq), []
    for contig, is_rev, start in sorted(seeded_diagonals(data, seq, limit, k)):
        if windows and windows[-1][:2] == [contig, is_rev] and start <= windows[-1][3]:
            windows[-1][3] = start + len(seq)
        elif with_alt or contig not in data.alt:
            windows.append([contig, is_rev, start, start + len(seq)])
    margin = 60 + len(seq) // 10
    return [
        (
            revcomp(seq) if rev else seq,
            data.genome[contig][max(a - margin, 0) : b + margin],
        )
        for contig, rev, a, b in windows
    ]


def candidate_scores(data, seq, with_alt=False):
    windows = _candidate_windows(data, seq, with_alt)
    scored_windows = [
        (
            (
                len(query)
                if "N" not in query and query in target
                else best_local_score(query, target, clip=5)
            ),
            query,
            target,
        )
        for query, target in windows
    ]
    return sorted(
        (
            score
            for score, *seqs in scored_windows
            if score >= 30 or best_local_score(*seqs) >= 30
        ),
        reverse=True,
    )


def best_candidate_score(data, seq, with_alt=False):
    return max(candidate_scores(data, seq, with_alt), default=0)


def _group_by_record(records, rows):
    rows_by_record = group_by(rows, lambda row: row[:4])
    assert sorted(rows_by_record) == sorted(record[:4] for record in records)
    assert all(
        row.qname == record.name
        for record in records
        for row in rows_by_record[record[:4]]
    )
    return rows_by_record


def _match_fragment_rows(fragments, rows):
    """Validate pair flags and return each fragment as a list of (record, row), requiring one row per record."""
    rows_by_record = _group_by_record(
        [record for records in fragments for record in records], rows
    )
    assert len(rows_by_record) == len(rows)
    matched = [
        [(record, rows_by_record[record[:4]][0]) for record in records]
        for records in fragments
    ]
    for mates in matched:
        assert all(bool(row.flag & 4) == (row.rname is None) for _, row in mates)
        if len(mates) == 1:
            assert mates[0][1].flag in (0, 4, 16)
            continue
        (_, a), (_, b) = mates
        for read, mate, bit in ((a, b, 64), (b, a, 128)):
            assert read.flag & ~20 == 1 | bit | mate.flag & 2 | 2 * (mate.flag & 20), (
                a,
                b,
            )
        assert not a.flag & 2 or a.rname == b.rname is not None
    return matched


def _check_alignment_scores(data, fragments):
    """Check that alignments are valid and rarely suboptimal. Each fragment lists (seq, row) for one or two mates."""
    suboptimal = []
    for mates in fragments:
        for seq, row in mates:
            assert_valid_alignment(
                data, seq, row, min_score=30 if len(mates) == 1 else 19
            )
        score_bound = 17 * (len(mates) - 1) + sum(
            clip_adjusted_score(row) for _, row in mates
        )
        if score_bound < sum(len(seq) for seq, _ in mates) and score_bound < sum(
            best_candidate_score(data, seq) for seq, _ in mates
        ):
            suboptimal.append(mates)
    assert_max_failure_rate(suboptimal, len(fragments), 0.01)


def _quartiles(values):
    return sorted(values)[len(values) // 4], sorted(values)[3 * len(values) // 4]


def check_align_single_end(data, rows):
    reads = [
        mates[0]
        for mates in _match_fragment_rows(
            [[record] for record in data.valid("single", "short")], rows
        )
    ]
    _check_alignment_scores(data, [[(record.seq, row)] for record, row in reads])
    scored = [
        (row, candidate_scores(data, record.seq)) for record, row in reads if row.rname
    ]
    assert_max_failure_rate(
        [row for row, scores in scored if row.rname in data.alt and scores],
        len(scored),
        0.001,
    )
    tied = [row for row, scores in scored if scores[1:2] == [clip_adjusted_score(row)]]
    unique = [row for row, scores in scored if len(scores) == 1 and row.score >= 70]
    assert_max_failure_rate([row for row in tied if row.mapq], len(tied), 0.02)
    assert_max_failure_rate([row for row in unique if row.mapq < 30], len(unique), 0.02)


def check_align_paired_end(data, rows):
    pairs = _match_fragment_rows(data.pairs("short"), rows)
    _check_alignment_scores(
        data, [[(record.seq, row) for record, row in mates] for mates in pairs]
    )
    for run in group_by(pairs, lambda mates: mates[0][0].run_id).values():
        same_contig = [
            (a, b) for (_, a), (_, b) in run if a.rname and a.rname == b.rname
        ]
        if len(run) >= 100:
            by_orientation = group_by(
                same_contig,
                lambda p: orientation(
                    _is_rev(p[0]), five_prime(p[0]), _is_rev(p[1]), five_prime(p[1])
                ),
            )
            inserts = [
                (abs(five_prime(a) - five_prime(b)), a)
                for a, b in max(by_orientation.values(), key=len)
            ]
            p25, p75 = _quartiles([size for size, _ in inserts])
            inliers = [
                row
                for size, row in inserts
                if 3 * p25 - 2 * p75 <= size <= 3 * p75 - 2 * p25
            ]
            assert_max_failure_rate(
                [row for row in inliers if not row.flag & 2], len(inliers), 0.02
            )
            assert all(
                7 * p25 - 6 * p75 <= size <= 7 * p75 - 6 * p25
                for size, row in inserts
                if row.flag & 2
            )


def check_align_interleaved(data, rows):
    fragments = _match_fragment_rows(data.adjacent("short"), rows)
    assert all([row.end_no for _, row in mates] in ([0], [1, 2]) for mates in fragments)
    _check_alignment_scores(
        data, [[(record.seq, row) for record, row in mates] for mates in fragments]
    )


def check_find_candidate_hits(data, rows):
    reads = {
        read[:2]: normalise_bases(read.seq)
        for read in data.seq_reads
        if data.runs[read.run_id].platform == "short"
    }
    assert len({row.hit_id for row in rows}) == len(rows)
    best_scores = Counter()
    for row in rows:
        seq, key = reads[row.frag_id, row.mate], (row.frag_id, row.mate)
        alignment = (
            revcomp(seq) if row.is_rev else seq,
            data.genome[row.contig],
            row.ref_start + 1,
            row.cigar,
        )
        assert rescore(*alignment) == (row.score, row.nm) and _read_interval(row) == (
            row.q_start,
            row.q_end,
        )
        assert row.anchors > 0 and 0 <= row.frac_rep <= 1
        best_scores[key] = max(best_scores[key], row.score - 5 * row.cigar.count("S"))
    imperfect = [key for key, seq in reads.items() if best_scores[key] < len(seq)]
    assert_max_failure_rate(
        [
            key
            for key in imperfect
            if best_scores[key] < best_candidate_score(data, reads[key], True)
        ],
        len(reads),
        0.01,
    )


def check_remap_alignments(data, rows):
    reads = {
        read[:3]: read
        for read in sam_to_fastq(data)
        if data.runs[read[0]].platform == "short"
    }
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, r[3] != "unpaired", r[6]) for key, r in reads.items()
    )
    fragments = group_by(rows, lambda row: row[:2] if row.paired else row[:3]).values()
    _check_alignment_scores(
        data, [[(reads[row[:3]][4], row) for row in mates] for mates in fragments]
    )


def check_map_sample_end_to_end(data, rows):
    pairs = data.pairs("short")
    seen = set()
    suboptimal = []
    rows_by_record = _group_by_record(
        [record for mates in pairs for record in mates], rows
    )
    for mates in pairs:
        run, pair_rows = data.runs[mates[0].run_id], [
            row for record in mates for row in rows_by_record[record[:4]]
        ]
        ends = sorted(
            unclipped_end(Placed(16 * row.is_rev, row.rname, row.pos, row.cigar))
            for row in pair_rows
            if row.rname
        )
        dedup_key = run.library_name or run.run_id, *ends
        assert [(row.sample_name, row.is_duplicate) for row in pair_rows] == [
            (run.sample_name, dedup_key in seen)
        ] * 2
        seen |= {dedup_key} if ends else set()
        for record, row in zip(mates, pair_rows):
            assert_valid_alignment(data, record.seq, row, min_score=19)
            trimmed = record.seq[: adapter_start(record.seq, run.adapter)]
            assert row.rname is None or clip_lengths(row.cigar)[not row.is_rev] >= len(
                record.seq
            ) - len(trimmed)
            if (row.score or 0) + 27 < len(record.seq):
                best = max(
                    (
                        best_local_score(*seqs)
                        for seqs in _candidate_windows(data, record.seq, False)
                    ),
                    default=0,
                )
                suboptimal += (
                    [row] if best >= 60 and (row.score or 0) + 27 < best else []
                )
    assert_max_failure_rate(suboptimal, len(rows), 0.01)
    for sample_rows in group_by(
        sorted(rows, key=lambda row: row.sort_no), lambda row: row.sample_name
    ).values():
        sort_keys = [
            (0, data.contigs[row.rname].contig_id, row.pos) if row.rname else (1,)
            for row in sample_rows
        ]
        assert [row.sort_no for row in sample_rows] == list(
            range(len(sample_rows))
        ) and sort_keys == sorted(sort_keys)


def _placement_costs(seq, window, limit):
    """Return {reference length: minimum penalty} for valid placements anchored at the start of the window."""

    def cumulative_mismatches(shift):
        return [
            0,
            *accumulate(
                not 0 <= i - shift < len(window) or b != window[i - shift] or b == "N"
                for i, b in enumerate(seq)
            ),
        ]

    read_len = len(seq)
    seed_len = min(32, len(seq))
    ungapped = cumulative_mismatches(0)
    costs = (
        {read_len: 3 * ungapped[read_len]}
        if ungapped[read_len] <= limit and ungapped[seed_len] <= 2
        else {}
    )
    for gap in set(range(-limit, limit + 1)) - {0}:
        shifted = cumulative_mismatches(gap)
        inserted = max(gap, 0)
        for gap_pos in range(5, read_len - 4 - inserted):
            mismatches = (
                ungapped[gap_pos] + shifted[read_len] - shifted[gap_pos + inserted]
            )
            if mismatches + abs(gap) <= limit:
                seed_gap_len = min(gap, seed_len - gap_pos) if gap > 0 else -gap
                seed_diffs = (
                    ungapped[gap_pos]
                    + seed_gap_len
                    + max(shifted[seed_len] - shifted[gap_pos + inserted], 0)
                )
                if (seed_diffs if gap_pos < seed_len else ungapped[seed_len]) <= 2:
                    costs[read_len - gap] = min(
                        costs.get(read_len - gap, 999),
                        3 * mismatches + 7 + 4 * abs(gap),
                    )
    return {length: cost for length, cost in costs.items() if length <= len(window)}


def end_to_end_placements(data, seq):
    """Return {(contig, is_rev, pos): penalty}. Any placement with few differences contains an exact seed match."""
    seq, limit, origins, placements = (
        normalise_bases(seq),
        max_differences(len(seq)),
        set(),
        {},
    )
    seed_len = 12 if len(seq) // (limit + 1) >= 12 else 6
    for offset in range(0, seed_len * (limit + 1), seed_len):
        for contig, pos, is_rev in data.occurrences(
            seq[offset : offset + seed_len], seed_len
        ):
            origin = pos + seed_len + offset if is_rev else pos - offset
            origins |= {
                (contig, is_rev, origin + shift)
                for shift in range(-limit, limit + 1)
                if offset or not shift
            }
    for contig, is_rev, origin in origins:
        bases = data.genome[contig]
        max_span = len(seq) + limit
        if 0 <= origin <= len(bases):
            window = (
                revcomp(bases[max(origin - max_span, 0) : origin])
                if is_rev
                else bases[origin : origin + max_span]
            )
            if sum(a != b for a, b in zip(seq[:5], window)) <= 2:
                for length, cost in _placement_costs(seq, window, limit).items():
                    locus = contig, is_rev, origin - length * is_rev + 1
                    placements[locus] = min(placements.get(locus, cost), cost)
    return placements


def _find_matching_starts(read, strand, gap, limit):
    """Yield (start, mismatches) for valid placements. `gap` is positive for an insertion, negative for a deletion."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(strand.encode(), np.uint8), len(read) - gap
    )
    inserted = max(gap, 0)
    starts = np.arange(len(windows))
    if len(read) - inserted >= 10:
        ends = np.r_[0:5, -5:0]
        starts = starts[
            (windows[:, ends] != read[ends]).sum(axis=1) + abs(gap) <= limit
        ]
    for gap_pos in range(5, len(read) - 4 - inserted) if gap else [len(read)]:
        read_idx = np.r_[:gap_pos, gap_pos + inserted : len(read)]
        ref_idx = np.r_[:gap_pos, gap_pos + inserted - gap : len(read) - gap]
        mismatches = windows[starts[:, None], ref_idx] != read[read_idx]
        seed_diffs = mismatches[:, read_idx < 32].sum(axis=1) + (gap_pos < 32) * (
            min(gap, 32 - gap_pos) if gap > 0 else -gap
        )
        is_valid = (mismatches.sum(axis=1) + abs(gap) <= limit) & (seed_diffs <= 2)
        yield from zip(
            starts[is_valid].tolist(), mismatches[is_valid].sum(axis=1).tolist()
        )


def brute_force_placements(data, seq, limit):
    """Return {(contig, is_rev, pos): penalty} by trying every allowed alignment at every reference position."""
    read = np.frombuffer(normalise_bases(seq).replace("N", "?").encode(), np.uint8)
    placements = {}
    for (contig, bases), is_rev, gap in product(
        data.genome.items(), (False, True), range(-limit, limit + 1)
    ):
        if seq and 0 < (length := len(seq) - gap) <= len(bases):
            for start, mismatches in _find_matching_starts(
                read, revcomp(bases) if is_rev else bases, gap, limit
            ):
                locus = (
                    contig,
                    is_rev,
                    (len(bases) - start - length if is_rev else start) + 1,
                )
                placements[locus] = min(
                    placements.get(locus, math.inf),
                    3 * mismatches + (7 + 4 * abs(gap) if gap else 0),
                )
    return placements


def _legacy_placements(data, seq, is_paired):
    if len(seq) >= 20:
        return end_to_end_placements(data, seq)
    return brute_force_placements(
        data, seq, 2 if is_paired else max_differences(len(seq))
    )


def check_count_read_places(data, rows):
    reads = {
        r[:2]: r.seq
        for r in data.seq_reads
        if len(r.seq) < 70 or data.runs[r.run_id].platform == "legacy"
    }
    assert sorted(row[:2] for row in rows) == sorted(reads)
    for row in rows:
        placements = brute_force_placements(
            data, reads[row[:2]], max_differences(len(reads[row[:2]]))
        )
        assert row.penalty == min(placements.values(), default=None), row
        delta_counts = Counter(cost - row.penalty for cost in placements.values())
        assert (row.n_best, row.n_other) == (
            delta_counts[0],
            delta_counts[1] + delta_counts[2] + delta_counts[3],
        ), row
        assert (
            placements[row.contig, row.is_rev, row.ref_start + 1] == row.penalty
            if placements
            else row[5:] == (None,) * 3
        )


def check_align_legacy_single_end(data, rows):
    for [(record, row)] in _match_fragment_rows(
        [[record] for record in data.valid("single", "legacy")], rows
    ):
        assert_valid_alignment(data, record.seq, row)
        placements = _legacy_placements(data, record.seq, row.flag & 1)
        assert row.penalty == min(placements.values(), default=None), (row, placements)
        if placements:
            assert (
                placements[row.rname, _is_rev(row), row.pos]
                == row.penalty
                == legacy_penalty(row.cigar, row.nm)
            )
            delta_counts = Counter(cost - row.penalty for cost in placements.values())
            n_other = delta_counts[1] + delta_counts[2] + delta_counts[3]
            at_limit = row.nm - total(row.cigar, "ID") == max_differences(
                len(record.seq)
            )
            base_mapq = max(0, 23 - round(4.343 * math.log(n_other))) if n_other else 37
            assert row.mapq == (
                0 if delta_counts[0] > 1 else 25 if at_limit else base_mapq
            ), (row, placements)


def _is_inward_facing(a, b, get_position):
    forward, reverse = (b, a) if a.flag & 16 else (a, b)
    return (
        a.rname
        and a.rname == b.rname
        and (a.flag ^ b.flag) & 16
        and get_position(forward) <= get_position(reverse)
    )


def check_align_legacy_paired_end(data, rows):
    pairs = _match_fragment_rows(data.pairs("legacy"), rows)
    unique_pairs = []
    for mates in pairs:
        assert not mates[0][1].flag & 2 or _is_inward_facing(
            mates[0][1], mates[1][1], lambda row: row.pos
        )
        best_hits = []
        for record, row in mates:
            assert_valid_alignment(data, record.seq, row)
            placements = _legacy_placements(data, record.seq, row.flag & 1)
            min_penalty = min(placements.values(), default=99)
            assert min_penalty > 6 or (
                row.rname and (row.flag & 2 or 3 * row.nm <= min_penalty)
            ), row
            tied = [
                locus for locus, cost in placements.items() if cost == min_penalty <= 6
            ]
            best_hits += [
                Placed(16 * rev, contig, pos, f"{len(record.seq)}M")
                for contig, rev, pos in tied
                if len(tied) == 1
            ]
        if len(best_hits) == 2 and _is_inward_facing(*best_hits, lambda row: row.pos):
            insert_size = max(span(hit).end for hit in best_hits) - min(
                hit.pos for hit in best_hits
            )
            paired_at_best = all(
                row.flag & 2 and (row.rname, row.pos) == hit[1:3]
                for (_, row), hit in zip(mates, best_hits)
            )
            unique_pairs.append(
                (mates[0][0].run_id, insert_size, paired_at_best, mates)
            )
    for run in (
        run
        for run in group_by(unique_pairs, lambda pair: pair[0]).values()
        if len(run) >= 30
    ):
        p25, p75 = _quartiles([size for _, size, _, _ in run])
        assert_max_failure_rate(
            [
                mates
                for _, size, paired_at_best, mates in run
                if p25 <= size <= p75 and not paired_at_best
            ],
            len(run),
            0.01,
        )


def _read_interval(row):
    start = clip_lengths(row.cigar)[_is_rev(row)]
    return start, start + total(row.cigar, "MI")


def _check_segments(data, seq, rows, scoring, alt_contigs):
    rows = sorted(rows, key=lambda row: row.segment_no)
    assert [row.segment_no for row in rows] == list(range(len(rows))) and (
        len(rows) == 1 or all(r.rname for r in rows)
    )
    for row in rows:
        assert_valid_alignment(data, seq, row, scoring)
    non_alt_rows = [row for row in rows if row.rname and row.rname not in alt_contigs]
    assert not non_alt_rows or (
        rows[0] is non_alt_rows[0]
        and rows[0].score == max(row.score for row in non_alt_rows)
    )
    for a, b in combinations(map(_read_interval, non_alt_rows), 2):
        assert 2 * overlap_length(*a, *b) < min(a[1] - a[0], b[1] - b[0])
    return non_alt_rows


def _local_candidates(data, seq):
    """Yield (score, read interval) for the best local alignment around each cluster of low-frequency seeds."""
    for query, target in _candidate_windows(data, seq, True, limit=3):
        forward = [int(row.max()) for row in score_matrix_rows(query, target, LONG, 0)]
        end = forward.index(max(forward))
        backward = [
            int(row.max())
            for row in score_matrix_rows(query[:end][::-1], target[::-1], LONG, 0)
        ]
        start = end - backward.index(max(backward))
        yield max(forward), (
            (start, end)
            if query == normalise_bases(seq)
            else (len(seq) - end, len(seq) - start)
        )


def check_align_long_single_end(data, rows):
    records = data.valid("single", "long")
    failures = []
    rows_by_record = _group_by_record(records, rows)
    for record in records:
        segments = _check_segments(
            data, record.seq, rows_by_record[record[:4]], LONG, ()
        )
        threshold, scores = max(30, round(5.5 * math.log(len(record.seq) or 1))), [
            row.score for row in segments
        ]
        assert scores == sorted(scores, reverse=True) and all(
            score >= threshold for score in scores
        )
        for row in (row for row in segments if row.mapq and not row.nm):
            hits = data.occurrences(
                normalise_bases(record.seq)[slice(*_read_interval(row))]
            )
            failures += [row] * any(
                contig != row.rname or abs(pos + 1 - row.pos) >= row.score
                for contig, pos, _ in hits
            )
        for score, (start, end) in _local_candidates(data, record.seq):
            high_score_intervals = [
                _read_interval(row) for row in segments if row.score >= 0.95 * score
            ]
            if score >= threshold and not any(
                2 * overlap_length(start, end, a, b) >= min(end - start, b - a)
                for a, b in high_score_intervals
            ):
                failures.append((record[:4], score, start, end, segments))
    assert_max_failure_rate(failures, len(records), 0.01)


def check_align_long_paired_end(data, rows):
    pairs = _match_fragment_rows(data.pairs("long"), rows)
    failures = []
    for record, row in (mate for mates in pairs for mate in mates):
        assert_valid_alignment(data, record.seq, row, LONG)
        best = max(
            (score for score, _ in _local_candidates(data, record.seq) if score >= 50),
            default=0,
        )
        failures += (
            [row] if (row.score or 0) < (0.8 if row.flag & 2 else 0.95) * best else []
        )
    for run in group_by(pairs, lambda mates: mates[0][0].run_id).values():
        assert all(
            _is_inward_facing(a, b, five_prime) for (_, a), (_, b) in run if a.flag & 2
        )
        inserts = [
            (abs(five_prime(a) - five_prime(b)), a)
            for (_, a), (_, b) in run
            if _is_inward_facing(a, b, five_prime)
        ]
        if len(inserts) >= 20:
            p25, p75 = _quartiles([size for size, _ in inserts])
            failures += [
                row for size, row in inserts if p25 <= size <= p75 and not row.flag & 2
            ]
    assert_max_failure_rate(failures, len(pairs), 0.01)


def check_align_noisy_reads(data, rows):
    records = data.valid(None, "noisy", "pore")
    suboptimal = []
    rows_by_record = _group_by_record(records, rows)
    for record in records:
        total_score = sum(
            row.score
            for row in _check_segments(
                data, record.seq, rows_by_record[record[:4]], NOISY, data.alt
            )
        )
        k = 14 if data.runs[record.run_id].platform == "pore" else 17
        best = max(
            (
                best_local_score(*seqs, NOISY)
                for seqs in _candidate_windows(data, record.seq, False, k=k)
            ),
            default=0,
        )
        suboptimal += (
            [(record[:4], total_score, best)]
            if best >= 100 and total_score < 0.9 * best
            else []
        )
    assert_max_failure_rate(suboptimal, len(records), 0.02)


def check_align_assembly_contigs(data, rows):
    rows_by_record = group_by(rows, lambda row: row[:2])
    anchor_bases = 0
    covered_bases = 0
    contiguity_checks = []
    assert sorted(rows_by_record) == sorted(record[:2] for record in data.fasta())
    for record in data.fasta():
        segments, previous = (
            _check_segments(
                data, record.seq, rows_by_record[record[:2]], ASSEMBLY, data.alt
            ),
            None,
        )
        for start, end, ((contig, pos, is_rev), *other_hits) in super_maximal(
            data, normalise_bases(record.seq), 100
        ):
            if other_hits or contig in data.alt:
                continue
            overlaps = {
                r: overlap_length(start, end, *_read_interval(r))
                for r in segments
                if (r.rname, r.is_rev) == (contig, is_rev)
            }
            covering_rows = {row for row, length in overlaps.items() if length > 0}
            anchor_bases = anchor_bases + end - start
            covered_bases = covered_bases + min(
                sum(overlaps[row] for row in covering_rows), end - start
            )
            strand_pos = -(pos + end - start) if is_rev else pos
            same_strand = previous and previous[0] == (contig, is_rev)
            if (
                same_strand
                and max(abs(start - previous[1]), abs(strand_pos - previous[2])) < 10
            ):
                contiguity_checks.append(bool(covering_rows & previous[3]))
            previous = (contig, is_rev), end, strand_pos + end - start, covering_rows
    assert covered_bases >= 0.99 * anchor_bases and sum(
        contiguity_checks
    ) >= 0.99 * len(contiguity_checks), (covered_bases, anchor_bases)
