import math
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import fmean, pstdev

from tests.models.common import (
    assert_same_rows,
    group_by,
    legacy_penalty,
    max_differences,
    count_gaps,
    overlap_length,
    round_nearest,
    total,
)


def _group_hits_by_read(hits):
    """Group hits by read, ordered by descending score and then by hit ID."""
    return group_by(
        sorted(hits, key=lambda hit: (-hit.score, hit.hit_id)), lambda hit: hit[1:4]
    )


def _group_hits_by_fragment(hits):
    reads = _group_hits_by_read(hits)
    return [
        (key[:2], mate1_hits, reads[*key[:2], 2])
        for key, mate1_hits in list(reads.items())
        if key[2] == 1
    ]


def _overlap_fraction(a, b, axis):
    spans = [
        (getattr(hit, f"{axis}_start"), getattr(hit, f"{axis}_end")) for hit in (a, b)
    ]
    return overlap_length(*spans[0], *spans[1]) / min(
        end - start for start, end in spans
    )


def _overlaps_on_query(a, b):
    return _overlap_fraction(a, b, "q") >= 0.5


def _five_prime(hit):
    return hit.ref_end - 1 if hit.is_rev else hit.ref_start


def _assign_parents(data, hits):
    """Map each hit, in rank order, to its parent hit, or to None if it has no parent."""
    parents = {}
    for hit in sorted(
        hits, key=lambda hit: (-hit.score, hit.contig in data.alt, hit.hit_id)
    ):
        parents[hit] = next(
            (
                other
                for other in parents
                if parents[other] is None and _overlaps_on_query(other, hit)
            ),
            None,
        )
    return parents


def _rank_hits(data, hits):
    return _assign_parents(data, hits), _assign_parents(
        data, [hit for hit in hits if hit.contig not in data.alt]
    )


def check_hit_boundaries(data):
    names = list(data.genome)
    ends = list(accumulate(map(len, data.genome.values())))
    offsets = dict(zip(names, [0, *ends]))
    for hit in (hit for hit in data.candidate_hits if hit.contig in offsets):
        start, end = (
            offsets[hit.contig] + hit.ref_start,
            offsets[hit.contig] + hit.ref_end,
        )
        last_contig = next(
            (name for name, contig_end in zip(names, ends) if end <= contig_end), None
        )
        crossed_boundary = (
            None if last_contig == hit.contig else "contig" if last_contig else "strand"
        )
        global_span = (
            (2 * ends[-1] - end, 2 * ends[-1] - start) if hit.is_rev else (start, end)
        )
        yield hit.hit_id, *global_span, crossed_boundary, last_contig, data.genome[
            hit.contig
        ].count("N", hit.ref_start, hit.ref_end)


def dedup_hits(data):
    for hits in group_by(
        data.candidate_hits, lambda hit: (*hit[1:4], hit.contig, hit.is_rev)
    ).values():
        retained, duplicate_of = [], {}
        for hit in sorted(
            hits,
            key=lambda hit: (-hit.ref_start if hit.is_rev else hit.ref_end, hit.hit_id),
        ):
            for other in retained[::-1]:
                if (
                    _overlap_fraction(hit, other, "q") > 0.95
                    and _overlap_fraction(hit, other, "ref") > 0.95
                ):
                    if other.score > hit.score:
                        duplicate_of[hit] = other.hit_id
                        break
                    duplicate_of[other] = hit.hit_id
                    retained.remove(other)
            else:
                retained.append(hit)
        for first, *duplicates in group_by(
            sorted(retained), lambda hit: (hit.score, hit.q_start, _five_prime(hit))
        ).values():
            duplicate_of |= dict.fromkeys(duplicates, first.hit_id)
        yield from (
            (hit.hit_id, hit not in duplicate_of, duplicate_of.get(hit)) for hit in hits
        )


def prune_shadowed_hits(data):
    for hits in _group_hits_by_read(data.candidate_hits).values():
        accepted, first_overlap, shadowed_by = [], {}, {}
        for hit in hits:
            for other in accepted:
                is_exempt = other.contig in data.alt and hit.contig not in data.alt
                if (
                    _overlaps_on_query(hit, other)
                    and min(h.q_end - h.q_start for h in (hit, other)) < 10_000
                    and not is_exempt
                ):
                    first_overlap.setdefault(other, hit)
                    if 2 * hit.score < other.score and other.score - hit.score >= 38:
                        shadowed_by[hit] = other.hit_id
                        break
            else:
                accepted.append(hit)
        for hit in hits:
            status = (
                "accepted"
                if hit not in shadowed_by
                else "rival" if hit in first_overlap.values() else "dropped"
            )
            yield hit.hit_id, status, shadowed_by.get(hit)


def mark_primary_hits(data):
    for hits in _group_hits_by_read(data.candidate_hits).values():
        all_parents, non_alt_parents = _rank_hits(data, hits)
        for hit, parent in all_parents.items():
            is_alt = hit.contig in data.alt
            parents = all_parents if is_alt else non_alt_parents
            sub_score = max(
                (child.score for child in parents if parents[child] == hit), default=0
            )
            alt_score = (
                parent.score
                if parent and parent.contig in data.alt and not is_alt
                else None
            )
            yield hit.hit_id, is_alt, parent and parent.hit_id, parents[
                hit
            ] and parents[hit].hit_id, sub_score, alt_score


def mapping_quality(data):
    for key, hits in _group_hits_by_read(data.candidate_hits).items():
        hit, *others = [hit for hit in hits if hit.contig not in data.alt] or hits
        secondary_scores = [
            other.score for other in others if _overlaps_on_query(hit, other)
        ]
        sub_score = max(max(secondary_scores, default=19), hit.tandem_score or 0)
        n_close = sum(score >= hit.score - 7 for score in secondary_scores)
        size = max(hit.q_end - hit.q_start, hit.ref_end - hit.ref_start)
        scale = (1 - (size - hit.score) / (5 * size)) ** 2 * (
            3 / math.log(size) if size >= 50 else 1
        )
        raw_mapq = round_nearest(
            6.02 * (hit.score - sub_score) * scale**2
        ) - round_nearest(4.343 * math.log(n_close + 1))
        yield *key, hit.hit_id, sub_score, n_close, round_nearest(
            min(max(raw_mapq, 0), 60) * (1 - (hit.frac_rep or 0))
        )


def select_reported_hits(data):
    for key, hits in _group_hits_by_read(data.candidate_hits).items():
        all_parents, non_alt_parents = _rank_hits(
            data, [hit for hit in hits if hit.score >= 30]
        )
        reported = [
            (hit, parent)
            for hit, parent in non_alt_parents.items()
            if not parent or 2 * hit.score >= parent.score
        ]
        primary_starts = [
            (hit.q_start, index)
            for index, (hit, parent) in enumerate(reported)
            if not parent
        ]
        reported += [
            (hit, None)
            for hit, parent in all_parents.items()
            if hit.contig in data.alt and not parent
        ]
        flags = [0] + [256 if parent else 2048 for _, parent in reported[1:]]
        five_prime_flags = list(flags)
        leftmost = min(primary_starts, default=(0, 0))[1]
        five_prime_flags[0], five_prime_flags[leftmost] = (
            five_prime_flags[leftmost],
            five_prime_flags[0],
        )
        for index, (hit, _) in enumerate(reported):
            yield *key, index, hit.hit_id, flags[
                index
            ] + 16 * hit.is_rev, five_prime_flags[index] + 16 * hit.is_rev
        if not reported:
            yield *key, 0, None, 4, 4


def alternative_hit_tags(data):
    for hits in _group_hits_by_read(data.candidate_hits).values():
        parents = _assign_parents(data, hits)
        for primary in (
            hit for hit in hits if parents[hit] is None and hit.score >= 30
        ):
            secondaries = [
                hit
                for hit in parents
                if parents[hit] == primary and 5 * hit.score >= 4 * primary.score
            ]
            has_alt = any(hit.contig in data.alt for hit in secondaries)
            xa_tag = "".join(
                f"{h.contig},{'+-'[h.is_rev]}{h.ref_start + 1},{h.cigar},{h.nm};"
                for h in secondaries
            )
            yield primary.hit_id, len(secondaries), has_alt, (
                xa_tag if 0 < len(secondaries) <= (200 if has_alt else 5) else None
            )


def _end_to_end(data):
    legacy_hits = [
        hit for hit in data.candidate_hits if data.runs[hit.run_id].platform == "legacy"
    ]
    return [
        hit
        for hit in legacy_hits
        if not total(hit.cigar, "SH") and count_gaps(hit.cigar) <= 1
    ]


def check_legacy_hit_quality(data, rows):
    selected_ids = {row[:3]: row.hit_id for row in rows}
    expected = []
    for key, hits in _group_hits_by_read(
        hit for hit in _end_to_end(data) if hit.nm <= max_differences(hit.read_len)
    ).items():
        costs = [legacy_penalty(hit.cigar, hit.nm) for hit in hits]
        n_best = costs.count(min(costs))
        n_suboptimal = sum(1 <= cost - min(costs) <= 3 for cost in costs)
        [hit] = [
            hit
            for hit, cost in zip(hits, costs)
            if cost == min(costs) and hit.hit_id == selected_ids[key]
        ]
        mapq = (
            max(0, 23 - round(4.343 * math.log(n_suboptimal))) if n_suboptimal else 37
        )
        mapq = (
            0
            if n_best > 1
            else (
                25
                if hit.nm - total(hit.cigar, "ID") == max_differences(hit.read_len)
                else mapq
            )
        )
        n_alternatives = n_best + n_suboptimal - 1
        expected.append(
            (
                *key,
                hit.hit_id,
                min(costs),
                n_best,
                n_suboptimal,
                mapq,
                n_alternatives if n_alternatives <= 3 else 0,
            )
        )
    assert_same_rows(rows, expected)


def long_hit_quality(data):
    def min_score(hit):
        return max(30, round_nearest(5.5 * math.log(hit.read_len)))

    def has_conflict(a, b):
        is_continuation = (
            a.contig == b.contig
            and _overlap_fraction(a, b, "ref") > 0
            and _overlap_fraction(a, b, "q") < 1
        )
        return _overlaps_on_query(a, b) and not is_continuation

    long_hits = [
        hit for hit in data.candidate_hits if data.runs[hit.run_id].platform == "long"
    ]
    for hits in _group_hits_by_read(
        hit for hit in long_hits if hit.score >= min_score(hit)
    ).values():
        retained = []
        for index, hit in enumerate(hits):
            if not any(has_conflict(hit, other) for other in retained):
                retained.append(hit)
                sub_score = max(
                    (
                        other.score
                        for other in hits[index + 1 :]
                        if has_conflict(hit, other)
                    ),
                    default=0,
                )
                margin = (0.2 if hit.anchors < 2 else 1) * (
                    hit.score - max(sub_score, min_score(hit))
                )
                yield hit.hit_id, sub_score, min(
                    max(round_nearest(margin * (250 / hit.score + 0.03)), 0), 250
                )


def orientation(first_is_rev, first_end, second_is_rev, second_end):
    downstream = second_end < first_end if first_is_rev else second_end > first_end
    return [["RF", "RR"], ["FR", "FF"]][downstream][first_is_rev == second_is_rev]


def insert_size_stats(data):
    def is_unique(hits):
        return (
            hits
            and 5
            * max(
                (h.score for h in hits[1:] if _overlaps_on_query(h, hits[0])),
                default=19,
            )
            <= 4 * hits[0].score
        )

    sizes = defaultdict(list)
    for (run_id, _), mate1_hits, mate2_hits in _group_hits_by_fragment(
        data.candidate_hits
    ):
        if (
            is_unique(mate1_hits)
            and is_unique(mate2_hits)
            and (a := mate1_hits[0]).contig == (b := mate2_hits[0]).contig
        ):
            if 1 <= (size := abs(_five_prime(a) - _five_prime(b))) <= 10_000:
                sizes[
                    run_id,
                    orientation(a.is_rev, _five_prime(a), b.is_rev, _five_prime(b)),
                ].append(size)
    for key, values in sizes.items():
        if len(values) < 10:
            yield *key, len(values), *[None] * 7, True
            continue
        p25, p50, p75 = (
            sorted(values)[round_nearest(p * len(values))] for p in (0.25, 0.5, 0.75)
        )
        inliers = [
            value
            for value in values
            if p25 - 2 * (p75 - p25) <= value <= p75 + 2 * (p75 - p25)
        ]
        mean, std = fmean(inliers), float(pstdev(inliers))
        low = max(1, min(p25 - 3 * (p75 - p25), round_nearest(mean - 4 * std)))
        high = max(p75 + 3 * (p75 - p25), round_nearest(mean + 4 * std))
        max_count = max(
            len(other_values)
            for other_key, other_values in sizes.items()
            if other_key[0] == key[0]
        )
        yield *key, len(values), p25, p50, p75, mean, std, low, high, 20 * len(
            values
        ) < max_count


def _inward_facing_pairs(mate1_hits, mate2_hits):
    """Return pairs of hits on opposite strands of the same contig.

    Each is a tuple of (mate 1 hit, mate 2 hit, forward hit, reverse hit).
    """
    pairs = [
        (a, b)
        for a in mate1_hits
        for b in mate2_hits
        if a.contig == b.contig and a.is_rev != b.is_rev
    ]
    return [(a, b, b, a) if a.is_rev else (a, b, a, b) for a, b in pairs]


def pair_hits(data):
    eligible_hits = [
        hit
        for hit in data.candidate_hits
        if hit.contig not in data.alt and data.runs[hit.run_id].insert_mean
    ]
    for key, mate1_hits, mate2_hits in _group_hits_by_fragment(eligible_hits):
        mean, candidates = data.runs[key[0]].insert_mean, []
        for a, b, forward, reverse in _inward_facing_pairs(mate1_hits, mate2_hits):
            size = _five_prime(reverse) - _five_prime(forward)
            std = mean / 10
            if round_nearest(mean - 4 * std) <= size <= round_nearest(mean + 4 * std):
                insert_score = 0.721 * math.log(
                    2 * math.erfc(abs(size - mean) / std / math.sqrt(2))
                )
                candidates.append(
                    (
                        -max(0, round_nearest(a.score + b.score + insert_score)),
                        a.hit_id,
                        b.hit_id,
                    )
                )
        if candidates:
            best_score, *other_scores = (
                -neg_score for neg_score, _, _ in sorted(candidates)
            )
            sub_score, unpaired_score = (
                max(other_scores, default=0),
                mate1_hits[0].score + mate2_hits[0].score - 17,
            )
            n_close = sum(score >= sub_score - 7 for score in other_scores)
            raw_mapq = round_nearest(
                6.02 * (best_score - max(sub_score, unpaired_score))
            ) - round_nearest(4.343 * math.log(n_close + 1))
            mean_frac_rep = (
                (mate1_hits[0].frac_rep or 0) + (mate2_hits[0].frac_rep or 0)
            ) / 2
            mapq = round_nearest(min(max(raw_mapq, 0), 60) * (1 - mean_frac_rep))
            yield *key, *min(candidates)[
                1:
            ], best_score, sub_score, n_close, best_score > unpaired_score, mapq


def check_paired_mapping_quality(data, rows):
    single_end = {row[:3]: row for row in mapping_quality(data)}
    assert sorted(row[:3] for row in rows) == sorted(single_end)
    for mates in group_by(rows, lambda row: row[:2]).values():
        if any(row.proper for row in mates):
            assert [row.proper for row in mates] == [True, True] and mates[
                0
            ].contig == mates[1].contig
            assert all(0 <= row.mapq <= min(60, row.single_mapq + 40) for row in mates)
        else:
            assert all(
                (row.hit_id, row.mapq)
                == (single_end[row[:3]][3], single_end[row[:3]][6])
                for row in mates
            )


def pair_legacy_hits(data):
    for key, mate1_hits, mate2_hits in _group_hits_by_fragment(_end_to_end(data)):
        ranked = sorted(
            (
                10 * (legacy_penalty(a.cigar, a.nm) + legacy_penalty(b.cigar, b.nm)),
                a.hit_id,
                b.hit_id,
                size,
            )
            for a, b, forward, reverse in _inward_facing_pairs(mate1_hits, mate2_hits)
            if reverse.ref_start > forward.ref_start
            and max(a.read_len, b.read_len)
            <= (size := reverse.ref_start + reverse.read_len - forward.ref_start)
            <= 500
        )
        if ranked:
            mapq = 29
            if len(ranked) > 1:
                margin = ranked[1][0] - ranked[0][0]
                mapq = (
                    23
                    if margin > 30
                    else max(0, margin // 2 - round(4.343 * math.log(len(ranked) - 1)))
                )
            yield *key, *ranked[0][1:], ranked[0][0], len(ranked), mapq


def legacy_pair_quality(data):
    single_end = {}
    hits_by_id = {hit.hit_id: hit for hit in data.candidate_hits}
    pairs = group_by(pair_legacy_hits(data), _fragment_key)
    for key, hits in _group_hits_by_read(
        hit for hit in _end_to_end(data) if hit.nm <= max_differences(hit.read_len)
    ).items():
        (min_cost, best), *others = sorted(
            (legacy_penalty(hit.cigar, hit.nm), hit) for hit in hits
        )
        cost_deltas = [cost - min_cost for cost, _ in others if cost - min_cost <= 3]
        at_mismatch_limit = best.nm - total(best.cigar, "ID") == max_differences(
            best.read_len
        )
        raw_mapq = (
            max(0, 23 - round(4.343 * math.log(len(cost_deltas))))
            if cost_deltas
            else 37
        )
        single_end[key] = best, (
            0 if 0 in cost_deltas else 25 if at_mismatch_limit else raw_mapq
        )
    for key, (best, mapq) in single_end.items():
        mates = key, (*key[:2], 3 - key[2])
        if key[:2] not in pairs or mates[1] not in single_end:
            yield *key, best.hit_id, False, False, mapq
            continue
        [(_, *pair_fields, pair_mapq)], mate_mapq = (
            pairs[key[:2]],
            single_end[mates[1]][1],
        )
        moved = tuple(
            hits_by_id[pair_fields[mate[2]]][5:8] != single_end[mate][0][5:8]
            for mate in mates
        )
        unmoved_mapq = (
            min(mapq + mate_mapq, 60) if mapq else min(pair_mapq + 7, mate_mapq)
        )
        mapq_by_case = {
            (0, 0): unmoved_mapq,
            (0, 1): mapq,
            (1, 0): min(pair_mapq, mate_mapq),
            (1, 1): max(0, pair_mapq - 20),
        }
        yield *key, pair_fields[key[2]], True, moved[0], mapq_by_case[moved]


def _fragment_key(row):
    return row[:2]


def _outer_distance(a, b):
    return max(a.ref_end, b.ref_end) - min(a.ref_start, b.ref_start)


def _fit_long_insert_model(pairs, sub_scores):
    unique_pairs = [
        pair
        for pair in pairs
        if all(5 * sub_scores[hit.hit_id] <= 4 * hit.score for hit in pair)
    ]
    nearby_pairs = [
        (a, b)
        for a, b in unique_pairs
        if a.contig == b.contig and _outer_distance(a, b) < 20_000
    ]
    if len(sizes := sorted(_outer_distance(*pair) for pair in nearby_pairs)) < 8:
        return math.nan, math.nan
    p25, p75 = (sizes[round_nearest(p * len(sizes))] for p in (0.25, 0.75))
    low = max(
        3 * p25 - 2 * p75,
        *(hit.q_end - hit.q_start for pair in nearby_pairs for hit in pair),
    )
    inliers = [size for size in sizes if low <= size <= 3 * p75 - 2 * p25]
    return (fmean(inliers), pstdev(inliers)) if inliers else (math.nan, math.nan)


def _resolve_long_pair(pair, hits_by_read, mapq_by_hit, mean, std):
    def is_proper_pair(a, b):
        forward, reverse = sorted((a, b), key=lambda hit: hit.is_rev)
        is_inward = (
            a.contig == b.contig
            and a.is_rev != b.is_rev
            and forward.ref_start <= reverse.ref_start
        )
        return is_inward and abs(_outer_distance(a, b) - mean) <= 4 * std

    def find_concordant_hit(current, mate):
        min_score = max(30, round_nearest(5.5 * math.log(current.read_len)))
        return next(
            (
                hit
                for hit in hits_by_read[current[1:4]]
                if hit.score >= min_score and is_proper_pair(hit, mate)
            ),
            None,
        )

    def find_replacement_hit(current, mate):
        if (hit := find_concordant_hit(current, mate)) and not find_concordant_hit(
            mate, current
        ):
            penalty = (
                25
                * std
                * (current.score - hit.score)
                / (current.q_end - current.q_start)
            )
            return (
                hit
                if penalty < 2 * abs(_outer_distance(current, mate) - mean)
                else None
            )
        return None

    for current, mate in (pair, pair[::-1]):
        mapq = mapq_by_hit[current.hit_id]
        mate_mapq = mapq_by_hit[mate.hit_id]
        if is_proper_pair(current, mate):
            yield *current[1:4], current.hit_id, "proper", (
                mapq
                if (current.tandem_score or 0) >= 30
                else max(mapq, min(mapq + 20, mate_mapq))
            )
        elif hit := find_replacement_hit(current, mate):
            yield *current[1:4], hit.hit_id, "moved", (
                0 if (hit.tandem_score or 0) >= 30 else min(20, mate_mapq)
            )
        else:
            yield *current[1:4], current.hit_id, (
                "proper" if find_replacement_hit(mate, current) else "unpaired"
            ), mapq


def long_pair_quality(data):
    quality_rows = list(long_hit_quality(data))
    hits_by_read = _group_hits_by_read(data.candidate_hits)
    sub_scores, mapq_by_hit = ({row[0]: row[n] for row in quality_rows} for n in (1, 2))
    hits_by_fragment = group_by(
        (hit for hit in data.candidate_hits if hit.hit_id in mapq_by_hit),
        lambda hit: hit[1:3],
    )
    pairs = [
        pair
        for pair in hits_by_fragment.values()
        if sorted(hit.mate for hit in pair) == [1, 2]
    ]
    for run_pairs in group_by(pairs, lambda pair: pair[0].run_id).values():
        model = _fit_long_insert_model(run_pairs, sub_scores)
        for pair in run_pairs:
            yield from _resolve_long_pair(pair, hits_by_read, mapq_by_hit, *model)


def mapping_accuracy(data):
    hits_by_read = _group_hits_by_read(data.candidate_hits)
    outcomes = defaultdict(list)
    for *key, hit_id, _, _, mapq in mapping_quality(data):
        [primary] = [hit for hit in hits_by_read[tuple(key)] if hit.hit_id == hit_id]
        from_alt = any(
            hit.is_origin and hit.contig in data.alt for hit in hits_by_read[tuple(key)]
        )
        outcome = (
            "right"
            if primary.is_origin
            else "undecided" if from_alt and primary.contig not in data.alt else "wrong"
        )
        outcomes[data.runs[key[0]].platform or "unlisted"] += [(mapq, outcome)] * (
            primary.is_origin is not None
        )
    for platform, results in outcomes.items():
        for threshold in {mapq for mapq, _ in results}:
            passing = [
                (kind == "wrong", 10 ** (-q / 10))
                for q, kind in results
                if q >= threshold and kind != "undecided"
            ]
            counts = [
                results.count((threshold, kind))
                for kind in ("right", "undecided", "wrong")
            ]
            yield platform, threshold, *counts, len(passing), *(
                map(fmean, zip(*passing)) if passing else (None, None)
            )


def repeat_families(data):
    family_by_bin = {}
    for best, *others in _group_hits_by_read(
        hit for hit in data.candidate_hits if hit.score >= 30
    ).values():
        for other in others:
            bins = {(hit.contig, hit.ref_start // 1000) for hit in (best, other)}
            if (
                len(bins) == 2
                and _overlaps_on_query(best, other)
                and 5 * other.score >= 4 * best.score
            ):
                merged = bins.union(*(family_by_bin.get(member, ()) for member in bins))
                family_by_bin |= dict.fromkeys(merged, merged)
    return [
        (*member, *min(members), len(members))
        for member, members in family_by_bin.items()
    ]


def share_multi_hits(data, iterations=20):
    reads = _group_hits_by_read(
        hit
        for hit in data.candidate_hits
        if hit.score >= 30 and hit.contig in data.contigs
    ).values()
    candidate_contigs = [
        {hit.contig for hit in hits if hit.score >= hits[0].score - 5} for hits in reads
    ]
    weights = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        expected_counts = defaultdict(float)
        for contigs in candidate_contigs:
            total_weight = sum(weights[name] for name in contigs)
            for name in contigs:
                expected_counts[name] += weights[name] / total_weight
        weights = {
            name: value / data.contigs[name].contig_len
            for name, value in expected_counts.items()
        }
    counts = Counter(
        (name, len(contigs) > 1) for contigs in candidate_contigs for name in contigs
    )
    return [
        (name, counts[name, False], counts[name, True], value)
        for name, value in expected_counts.items()
    ]


def check_learn_hit_confidence(data, rows):
    def assign_split(hit):
        return (
            "unlabelled"
            if hit.is_origin is None
            else "train" if hit.frag_id % 5 else "test"
        )

    assert_same_rows(
        [row[:2] for row in rows],
        [(hit.hit_id, assign_split(hit)) for hit in data.candidate_hits],
    )
    assert all(0 < row.p_origin < 1 for row in rows)
    splits = group_by(data.candidate_hits, assign_split)
    p_origin = {row.hit_id: row.p_origin for row in rows}
    if len(splits["test"]) >= 200:
        base_rate = fmean(hit.is_origin for hit in splits["train"])
        test_hits = splits["test"]
        log_loss = -fmean(
            math.log(
                p_origin[hit.hit_id] if hit.is_origin else 1 - p_origin[hit.hit_id]
            )
            for hit in test_hits
        )
        baseline_loss = -fmean(
            math.log(base_rate if hit.is_origin else 1 - base_rate) for hit in test_hits
        )
        assert log_loss <= baseline_loss / 2, (log_loss, baseline_loss)
        assert (
            abs(fmean(p_origin[hit.hit_id] - hit.is_origin for hit in test_hits))
            <= 0.05
        )
