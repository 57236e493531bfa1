import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict, namedtuple
from itertools import batched, product
from statistics import fmean, pstdev
from types import SimpleNamespace

import numpy as np

from tests.models.common import (
    assert_same_rows,
    best_local_score,
    clip_lengths,
    group_by,
    count_gaps,
    normalise_bases,
    parse_cigar,
    overlap_length,
    rescore,
    revcomp,
    round_nearest,
    score_matrix_rows,
    total,
    is_valid_cigar,
)
from tests.models.hits import orientation

Span = namedtuple("Span", "contig start end is_rev")


def is_mapped(record):
    return (
        not record.flag & 4
        and record.rname != "*"
        and record.pos > 0
        and is_valid_cigar(record.cigar)
    )


def span(record):
    return Span(
        record.rname,
        record.pos - 1,
        record.pos - 1 + total(record.cigar, "MD"),
        bool(record.flag & 16),
    )


def five_prime(record):
    return span(record).end - 1 if record.flag & 16 else record.pos - 1


def read_key(record):
    return (
        record.run_id,
        record.qname,
        1 if record.flag & 64 else 2 if record.flag & 128 else 0,
    )


def get_tag(record, name, value_type=str):
    value = next(
        (tag[5:] for tag in record.tags or [] if tag and re.match(f"{name}:.:", tag)),
        None,
    )
    try:
        return None if value is None else value_type(value)
    except ValueError:
        return None


def get_primary_records(data):
    primary = sorted(record for record in data.alignments if not record.flag & 2304)
    return {key: records[0] for key, records in group_by(primary, read_key).items()}


def _pairs(data):
    primary = get_primary_records(data)
    return [
        (read1, primary[*key[:2], 2])
        for key, read1 in primary.items()
        if key[2] == 1 and (*key[:2], 2) in primary
    ]


def _is_mapped_with_sequence(record):
    return (
        is_mapped(record)
        and record.seq != "*"
        and len(record.seq) == total(record.cigar, "MIS")
    )


def _is_comparable(data, record):
    return _is_mapped_with_sequence(record) and span(record).end <= len(
        data.genome.get(record.rname, "")
    )


def _get_comparable_records(data, any_of_ops="M"):
    return [
        record
        for record in data.alignments
        if _is_comparable(data, record) and total(record.cigar, any_of_ops)
    ]


def _parse_hits(record):
    """Return (hit, nm) for the record and each valid XA entry, with XA hits as updated copies of the record."""
    hits = [(record, get_tag(record, "NM", int))]
    for item in (get_tag(record, "XA") or "").split(";"):
        if (
            entry := re.fullmatch("([^,]+),([-+])([0-9]+),([^,]+),([0-9]+)", item)
        ) and is_valid_cigar(entry[4]):
            flag = record.flag & ~16 | 16 * (entry[2] == "-")
            hits.append(
                (
                    record._replace(
                        rname=entry[1], flag=flag, pos=int(entry[3]), cigar=entry[4]
                    ),
                    int(entry[5]),
                )
            )
    return hits


def _get_alt_placements(data, contig):
    return sorted(
        row
        for row in data.alt_placements
        if row.alt_contig == contig and is_mapped(row)
    )


def lift_over(data, hit):
    """Return (placement_id, lifted span) from the first ALT placement that covers the hit, or None."""
    for row in _get_alt_placements(data, hit.contig):
        pos_map, ref_pos = [], row.pos - 1
        for size, op in parse_cigar(row.cigar):
            pos_map += {
                "M": range(ref_pos, ref_pos + size),
                "I": [ref_pos] * size,
                "D": [],
            }.get(op, [None] * size)
            ref_pos += size * (op in "MD")
        pos_map = pos_map[::-1] if row.flag & 16 else pos_map
        if (
            0 <= hit.start
            and hit.end <= len(pos_map)
            and None not in (ends := (pos_map[hit.start], pos_map[hit.end - 1]))
        ):
            return row.placement_id, Span(
                row.rname, min(ends), max(ends) + 1, hit.is_rev != bool(row.flag & 16)
            )
    return None


def _get_sam_lines(data):
    return [
        row._replace(line=row.line.removesuffix("\r")) for row in sorted(data.sam_lines)
    ]


def sam_ingest(data):
    limits = {1: 65535, 3: 2**31 - 1, 4: 255, 7: 2**31 - 1, 8: 2**31 - 1}
    for *key, line in _get_sam_lines(data):
        fields = line.split("\t")
        if not line or line.startswith("@"):
            continue
        if len(fields) < 11:
            yield *key, "too_few_fields", *[None] * 13
        elif not all(
            re.fullmatch("-?[0-9]+" if i == 8 else "[0-9]+", fields[i])
            and abs(int(fields[i])) <= max_value
            for i, max_value in limits.items()
        ):
            yield *key, "bad_number", *[None] * 13
        else:
            tags = {
                f[:2]: f
                for f in reversed(fields[11:])
                if re.match("[A-Za-z][A-Za-z0-9]:[AifZHB]:", f)
            }
            nm = (
                int(tags["NM"][5:])
                if re.fullmatch("[0-9]{1,9}", tags.get("NM", "")[5:])
                else None
            )
            typed_fields = [
                int(field) if i in limits else field
                for i, field in enumerate(fields[:11])
            ]
            yield *key, "ok", *typed_fields, "\t".join(
                tags[name] for name in sorted(tags)
            ), nm


def merge_sam_shards(data):
    for job_id, rows in group_by(_get_sam_lines(data), lambda row: row.job_id).items():
        merged_rows = [
            row
            for row in rows
            if row.shard_no == rows[0].shard_no or not row.line.startswith("@")
        ]
        yield from (
            (job_id, line_no, row.shard_no, row.line)
            for line_no, row in enumerate(merged_rows)
        )


def sam_header_check(data):
    for shard, rows in group_by(_get_sam_lines(data), lambda row: row[:2]).items():
        header_lengths, record_counts = {}, Counter()
        for fields in (row.line.split("\t") for row in rows):
            name, size = (
                next((f[3:] for f in fields if f.startswith(prefix)), None)
                for prefix in ("SN:", "LN:")
            )
            if fields[0] == "@SQ" and name is not None:
                header_lengths.setdefault(
                    name, int(size) if re.fullmatch("[0-9]{1,18}", size or "") else None
                )
            elif (
                not fields[0].startswith("@") and len(fields) >= 11 and fields[2] != "*"
            ):
                record_counts[fields[2]] += 1
        for name in {*header_lengths, *record_counts}:
            size = data.contigs[name].contig_len if name in data.contigs else None
            status = (
                "unknown"
                if size is None
                else "ok" if size == header_lengths.get(name) else "length_differs"
            )
            yield *shard, name, header_lengths.get(name), size, record_counts[name], (
                status if name in header_lengths else "undeclared"
            )


def sam_header_build(data):
    escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
    sq_lines = [
        f"@SQ\tSN:{name}\tLN:{len(bases)}" + "\tAH:*" * (name in data.alt)
        for name, bases in data.genome.items()
    ]
    for run in data.seq_runs:
        header, error = sq_lines, None
        if run.read_group is not None:
            rg_line = re.sub(
                r"(?s)\\(.?)", lambda escape: escapes.get(escape[1], ""), run.read_group
            )
            id_match = re.search("\tID:([^\t\n]*)", rg_line)
            errors = {
                "no_prefix": not run.read_group.startswith("@RG"),
                "literal_tab": "\t" in run.read_group,
                "no_id": not id_match,
                "long_id": id_match and len(id_match[1]) > 255,
            }
            header, error = [*sq_lines, rg_line], next(
                (error for error, failed in errors.items() if failed), None
            )
        yield from (
            [(run.run_id, 0, None, error)]
            if error
            else ((run.run_id, *line, None) for line in enumerate(header))
        )


def sam_sorted_export(data):
    def sort_key(record):
        known_contig = record.rname in data.contigs
        return (
            (0, data.contigs[record.rname].contig_id, record.pos)
            if known_contig
            else (1,)
        ), record.rec_id

    for run_id, records in group_by(
        sorted(data.alignments, key=sort_key), lambda record: record.run_id
    ).items():
        for line_no, record in enumerate(records):
            yield record.rec_id, run_id, line_no, "\t".join(
                [*map(str, record[2:13]), *filter(None, record.tags or [])]
            )


def sam_name_sorted_export(data):
    ordered = sorted(
        data.alignments,
        key=lambda record: (read_key(record), bool(record.flag & 2304), record.rec_id),
    )
    for run_id, records in group_by(ordered, lambda record: record.run_id).items():
        yield from (
            (record.rec_id, run_id, line_no) for line_no, record in enumerate(records)
        )


def sam_to_fastq(data):
    full_reads = {
        key: record
        for key, record in get_primary_records(data).items()
        if record.seq != "*" and "H" not in record.cigar
    }
    for (run_id, qname, mate), record in full_reads.items():
        seq = normalise_bases(record.seq)
        qual = record.qual if len(record.qual) == len(record.seq) else "*"
        if record.flag & 16:
            seq, qual = revcomp(seq), qual[::-1]
        bucket = (
            f"read{mate}" if (run_id, qname, 3 - mate) in full_reads else "unpaired"
        )
        yield run_id, qname, mate, bucket, seq, None if qual == "*" else qual, get_tag(
            record, "RG"
        )


def expand_alternative_hits(data):
    for record in data.alignments:
        for hit_no, (hit, nm) in enumerate(_parse_hits(record)):
            if (hit.flag ^ record.flag) & 16:
                hit = hit._replace(seq=revcomp(hit.seq), qual=hit.qual[::-1])
            if hit_no:
                hit = hit._replace(
                    flag=record.flag & 1769 | 256 | hit.flag & 16, mapq=0, tlen=0
                )
            yield record.rec_id, hit_no, *hit[2:13], nm


def validate_alignments(data):
    primary = get_primary_records(data)
    for record in data.alignments:
        key = read_key(record)
        mapped = is_mapped(record)
        known_contig = record.rname in data.contigs
        rules = {
            "bad_placement": not record.flag & 4 and not mapped,
            "unknown_contig": record.rname != "*" and not known_contig,
            "past_end": mapped
            and known_contig
            and span(record).end > len(data.genome[record.rname]),
            "seq_length": mapped
            and record.seq != "*"
            and not _is_mapped_with_sequence(record),
            "qual_length": record.qual != "*" and len(record.qual) != len(record.seq),
            "extra_primary": not record.flag & 2304 and primary[key] is not record,
            "no_primary": key not in primary,
            "missing_mate": key[2]
            and primary.get(key) is record
            and (*key[:2], 3 - key[2]) not in primary,
        }
        yield from ((record.rec_id, rule) for rule, failed in rules.items() if failed)


def mapping_summary(data):
    primary_by_run = group_by(
        get_primary_records(data).values(), lambda record: record.run_id
    )
    for run_id, records in group_by(
        data.alignments, lambda record: record.run_id
    ).items():
        mapped = [record for record in primary_by_run[run_id] if is_mapped(record)]
        with_nm = [
            record for record in mapped if get_tag(record, "NM", int) is not None
        ]
        yield (
            run_id,
            len(records),
            *(
                sum(bool(record.flag & bit) for record in records)
                for bit in (256, 2048)
            ),
            len(primary_by_run[run_id]),
            len(mapped),
            sum(record.mapq >= 20 for record in mapped),
            sum(record.rname in data.alt for record in mapped),
            *(
                sum(total(record.cigar, op_codes) for record in mapped)
                for op_codes in ("M", "I", "D", "SH")
            ),
            sum(count_gaps(record.cigar) for record in mapped),
            (
                sum(get_tag(r, "NM", int) for r in with_nm)
                / sum(total(r.cigar, "MID") for r in with_nm)
                if with_nm
                else None
            ),
        )


def unclipped_end(record):
    left, right = clip_lengths(record.cigar)
    return (
        record.rname,
        bool(record.flag & 16),
        five_prime(record) + (right if record.flag & 16 else -left),
    )


def mark_duplicates(data):
    ends = group_by(
        (record for record in get_primary_records(data).values() if is_mapped(record)),
        lambda record: record[1:3],
    )
    templates = group_by(sorted(data.alignments), lambda record: record[1:3])
    duplicate_sets = group_by(
        templates,
        lambda t: (
            data.runs[t[0]].library_name or t[0],
            *sorted(map(unclipped_end, ends[t])),
        ),
    )
    for signature, members in duplicate_sets.items():
        for template in members:
            has_ends = len(signature) > 1
            is_duplicate = has_ends and template != members[0]
            for record in templates[template]:
                flag = record.flag & ~1024 | 1024 * is_duplicate
                yield record.rec_id, is_duplicate, flag, (
                    len(members) if has_ends else None
                )


def repair_mate_fields(data):
    def get_mapped_position(*records):
        return next(
            ((record.rname, record.pos) for record in records if is_mapped(record)),
            ("*", 0),
        )

    for read, mate in (
        ordered_pair for pair in _pairs(data) for ordered_pair in (pair, pair[::-1])
    ):
        (rname, pos), (rnext, pnext) = get_mapped_position(
            read, mate
        ), get_mapped_position(mate, read)
        flag = (
            read.flag & ~44
            | 1
            | 4 * (not is_mapped(read))
            | 8 * (not is_mapped(mate))
            | 2 * (mate.flag & 16)
        )
        offset = (
            five_prime(mate) - five_prime(read)
            if not flag & 12 and rname == rnext
            else 0
        )
        fields = (
            flag,
            rname,
            pos,
            "=" if rnext == rname != "*" else rnext,
            pnext,
            offset + (offset > 0) - (offset < 0),
        )
        if fields != (
            read.flag,
            read.rname,
            read.pos,
            read.rnext,
            read.pnext,
            read.tlen,
        ):
            yield read.rec_id, *fields, mate.cigar if is_mapped(mate) else None


def split_read_tags(data):
    def format_sa_entry(r):
        strand = "-" if r.flag & 16 else "+"
        cigar = r.cigar.replace("H", "S")
        return (
            f"{r.rname},{r.pos},{strand},{cigar},{r.mapq},{get_tag(r, 'NM', int) or 0};"
        )

    for records in group_by(
        sorted(r for r in data.alignments if is_mapped(r) and not r.flag & 256),
        read_key,
    ).values():
        segments = [
            group[0]
            for group in group_by(
                records, lambda r: (r.rname, r.pos, r.flag & 16, r.cigar)
            ).values()
        ]
        segments.sort(key=lambda record: (record.flag & 2048, record.rec_id))
        for segment in segments * (len(segments) > 1):
            yield segment.rec_id, len(segments), "".join(
                format_sa_entry(other) for other in segments if other is not segment
            )


def normalise_clipping(data):
    for record in (
        r
        for r in data.alignments
        if _is_mapped_with_sequence(r) and r.rname in data.genome
    ):
        ref_remaining, trimmed_ops = (
            len(data.genome[record.rname]) - record.pos + 1,
            None,
        )
        ops, overhang = parse_cigar(record.cigar), max(
            total(record.cigar, "MD") - ref_remaining, 0
        )
        for i, (size, op) in enumerate(ops):
            if op == "M" and ref_remaining > 0:
                trimmed_ops = ops[:i] + [(min(size, ref_remaining), "M")]
            ref_remaining -= size * (op in "MD")
        if trimmed_ops is None:
            continue
        if overhang:
            soft_clip_len = len(record.seq) - sum(
                size for size, op in trimmed_ops if op in "MIS"
            )
            ops = trimmed_ops + [
                (soft_clip_len, "S"),
                (clip_lengths(record.cigar, "H")[1], "H"),
            ]
        cigar = "".join(f"{size}{op}" for size, op in ops if size)
        seq = record.seq
        qual = record.qual
        if record.flag & 2048 and record.rname not in data.alt:
            aligned_slice = slice(
                clip_lengths(cigar, "S")[0], len(seq) - clip_lengths(cigar, "S")[1]
            )
            seq, qual = seq[aligned_slice], (
                qual[aligned_slice] if len(qual) == len(seq) else qual
            )
            ops = [
                (clip_lengths(cigar)[0], "H"),
                *(item for item in ops if item[1] in "MID"),
                (clip_lengths(cigar)[1], "H"),
            ]
            cigar = "".join(f"{size}{op}" for size, op in ops if size)
        if cigar != record.cigar:
            yield record.rec_id, cigar, seq, qual, overhang


def classify_pairs(data):
    pair_metrics = []
    sizes = defaultdict(lambda: defaultdict(list))
    for a, b in _pairs(data):
        pair_orientation = size = None
        if is_mapped(a) and is_mapped(b) and a.rname == b.rname:
            pair_orientation = orientation(
                bool(a.flag & 16), five_prime(a), bool(b.flag & 16), five_prime(b)
            )
            size = abs(five_prime(a) - five_prime(b))
            if min(a.mapq, b.mapq) >= 20 and 1 <= size <= 10_000:
                sizes[a.run_id][pair_orientation].append(size)
        pair_metrics.append((a, is_mapped(a) + is_mapped(b), pair_orientation, size))
    for record, n_mapped, pair_orientation, size in pair_metrics:
        sorted_sizes = sorted(sizes[record.run_id][pair_orientation])
        if pair_orientation is None:
            category = ["unmapped", "one_mapped", "other_contig"][n_mapped]
        elif len(sorted_sizes) < 10 or 20 * len(sorted_sizes) < max(
            map(len, sizes[record.run_id].values())
        ):
            category = "odd_orientation"
        else:
            p25 = sorted_sizes[round_nearest(0.25 * len(sorted_sizes))]
            p75 = sorted_sizes[round_nearest(0.75 * len(sorted_sizes))]
            category = (
                "too_near"
                if size < 4 * p25 - 3 * p75
                else "too_far" if size > 4 * p75 - 3 * p25 else "proper"
            )
        yield record.run_id, record.qname, pair_orientation, size, category


def insert_size_moments(data):
    high_mapq_pairs = [
        pair
        for pair in _pairs(data)
        if all(is_mapped(r) and r.mapq >= 20 for r in pair)
    ]
    pair_sizes = [
        (
            a.run_id,
            max(span(a).end, span(b).end) - min(a.pos, b.pos) + 1,
            max(len(a.seq), len(b.seq)),
        )
        for a, b in high_mapq_pairs
        if a.rname == b.rname
    ]
    for run_id, pairs in group_by(
        (pair for pair in pair_sizes if pair[1] < 100_000), lambda pair: pair[0]
    ).items():
        sizes = sorted(size for _, size, _ in pairs)
        if len(sizes) < 20:
            yield run_id, len(sizes), *[None] * 10
            continue
        p25, p50, p75 = (sizes[int(p * len(sizes) + 0.5)] for p in (0.25, 0.5, 0.75))
        low, high = max(
            p25 - 2 * (p75 - p25), *(pair[2] for pair in pairs)
        ), p75 + 2 * (p75 - p25)
        inliers = [size for size in sizes if low <= size <= high]
        mean, std = (
            (fmean(inliers), float(pstdev(inliers))) if inliers else (None, None)
        )
        higher_moments = [
            (
                fmean(((x - mean) / std) ** power for x in inliers) - 3 * (power == 4)
                if std
                else None
            )
            for power in (3, 4)
        ]
        yield run_id, len(sizes), p25, p50, p75, low, high, len(
            inliers
        ), mean, std, *higher_moments


def check_approx_insert_quantiles(data, rows):
    eligible = [
        r
        for r in data.alignments
        if is_mapped(r) and not r.flag & 2304 and r.rnext == "=" and r.tlen > 0
    ]
    runs = group_by(eligible, lambda record: record.run_id)
    assert_same_rows(
        [row[:3] for row in rows],
        [(run, p, len(runs[run])) for run in runs for p in (1, 25, 50, 75, 99)],
    )
    for run_id, pct, n, tlen in rows:
        ranks = [
            rank
            for rank, value in enumerate(sorted(r.tlen for r in runs[run_id]), 1)
            if value == tlen
        ]
        assert any(abs(rank - n * pct / 100) <= n / 200 + 1 for rank in ranks)


def _walk_cigar(pos, cigar):
    """Yield (op, size, query offset, 0-based reference position) for each CIGAR operation."""
    q, r = 0, pos - 1
    for size, op in parse_cigar(cigar):
        yield op, size, q, r
        q = q + size * (op in "MIS")
        r = r + size * (op in "MD")


def compute_md_tag(seq, contig, pos, cigar):
    md, count = "", 0
    for op, size, q, r in _walk_cigar(pos, cigar):
        if op == "D":
            md = f"{md}{count}^{contig[r : r + size]}"
            count = 0
        for a, b in zip(seq[q : q + size], contig[r : r + size] * (op == "M")):
            md, count = (md, count + 1) if a == b != "N" else (f"{md}{count}{b}", 0)
    return f"{md}{count}"


def _strip_hard_clips(cigar):
    return re.sub("[0-9]+H", "", cigar)


def recompute_md_tags(data):
    for record in _get_comparable_records(data):
        seq = normalise_bases(record.seq)
        contig = data.genome[record.rname]
        reported_nm = get_tag(record, "NM", int)
        nm_delta = (
            None
            if reported_nm is None
            else rescore(seq, contig, record.pos, _strip_hard_clips(record.cigar))[1]
            - reported_nm
        )
        yield record.rec_id, compute_md_tag(
            seq, contig, record.pos, record.cigar
        ), contig.count("N", *span(record)[1:3]), nm_delta


def _check_local_alignment(row, seq, contig, start, end, min_score):
    start, end = max(start, 0), max(end, 0)
    assert row.score == best_local_score(seq, contig[start:end]), row
    if row.score < min_score:
        assert row.new_pos is None and row.new_cigar is None
    else:
        assert (
            rescore(seq, contig[start:end], row.new_pos - start, row.new_cigar)[0]
            == row.score
        ), row


def check_local_realign(data, rows):
    records = sorted(_get_comparable_records(data, "SID"))
    assert [record.rec_id for record in records] == sorted(row.rec_id for row in rows)
    for record, row in zip(records, sorted(rows)):
        (left, right), (contig, start, end, _) = clip_lengths(record.cigar, "S"), span(
            record
        )
        _check_local_alignment(
            row,
            normalise_bases(record.seq),
            data.genome[contig],
            start - left - 50,
            end + right + 50,
            1,
        )


def check_global_realign(data, rows):
    records = sorted(_get_comparable_records(data, "ID"))
    assert [record.rec_id for record in records] == sorted(row.rec_id for row in rows)
    for record, row in zip(records, sorted(rows)):
        seq = normalise_bases(record.seq)
        target = data.genome[record.rname][slice(*span(record)[1:3])]
        left, right = clip_lengths(record.cigar, "S")
        *_, last_row = score_matrix_rows(seq[left : len(seq) - right], target)
        assert (
            rescore(seq, target, 1, _strip_hard_clips(row.new_cigar))
            == (row.score, row.nm)
            and row.score == last_row[-1]
        )
        assert clip_lengths(row.new_cigar) == clip_lengths(record.cigar) and total(
            row.new_cigar, "MD"
        ) == len(target)
        ops = parse_cigar(_strip_hard_clips(row.new_cigar))
        for i, ((size, op), next_op) in enumerate(zip(ops, ops[1:])):
            assert op != next_op[1]
            if op == "M" and size >= 2 and next_op[1] in "ID" and len(ops) < 50:
                shifted_ops = [
                    *ops[:i],
                    (size - 1, "M"),
                    next_op,
                    (1, "M"),
                    *ops[i + 2 :],
                ]
                assert (
                    rescore(seq, target, 1, "".join(f"{n}{o}" for n, o in shifted_ops))[
                        0
                    ]
                    < row.score
                )


def extend_clipped_ends(data):
    for record in _get_comparable_records(data, "S"):
        seq, contig, (left, right) = (
            normalise_bases(record.seq),
            data.genome[record.rname],
            clip_lengths(record.cigar, "S"),
        )
        _, start, end, _ = span(record)
        sides = {
            "left": (
                seq[:left][::-1],
                contig[max(start - left - 100, 0) : start][::-1],
            ),
            "right": (seq[len(seq) - right :], contig[end : end + right + 100]),
        }
        for side, (clipped, flank) in sides.items():
            scores = [int(row.max()) for row in score_matrix_rows(clipped, flank)]
            if clipped:
                best = max(scores)
                yield record.rec_id, side, len(clipped), best, scores.index(
                    best
                ), scores[-1], scores[-1] > best - 5


def check_rescue_mates(data, rows):
    ordered_pairs = sorted(
        mates
        for pair in _pairs(data)
        for mates in (pair, pair[::-1])
        if data.runs[pair[0].run_id].insert_mean
    )
    candidates = [
        (read, mate)
        for read, mate in ordered_pairs
        if read.flag & 4 and read.seq != "*" and _is_comparable(data, mate)
    ]
    assert [read.rec_id for read, _ in candidates] == sorted(row.rec_id for row in rows)
    for (read, mate), row in zip(candidates, sorted(rows)):
        seq = normalise_bases(revcomp(read.seq) if read.flag & 16 else read.seq)
        anchor = five_prime(mate)
        low, high = (
            round(factor * data.runs[read.run_id].insert_mean) for factor in (0.6, 1.4)
        )
        assert (row.rname, row.is_rev, row.rescued) == (
            mate.rname,
            not mate.flag & 16,
            row.score >= 19,
        )
        window = (
            (anchor + low - len(seq), anchor + high)
            if row.is_rev
            else (anchor - high + 1, anchor - low + len(seq) + 1)
        )
        _check_local_alignment(
            row,
            revcomp(seq) if row.is_rev else seq,
            data.genome[mate.rname],
            *window,
            19,
        )


def _steps(record):
    """Yield (op, size, query offset, 0-based reference position) for each of the record's CIGAR operations."""
    q, r = 0, record.pos - 1
    for size, op in parse_cigar(record.cigar):
        yield op, size, q, r
        q = q + size * (op in "MIS")
        r = r + size * (op in "MD")


def _get_aligned_positions(record):
    return {
        q + n: r + n
        for op, size, q, r in _steps(record)
        if op == "M"
        for n in range(size)
    }


def tandem_scores(data):
    for record in (
        r
        for r in data.alignments
        if data.runs[r.run_id].platform == "short" and _is_comparable(data, r)
    ):
        seq, contig, start = (
            normalise_bases(record.seq),
            data.genome[record.rname],
            max(record.pos - 101, 0),
        )
        score, _ = rescore(seq, contig, record.pos, _strip_hard_clips(record.cigar))
        left, right = clip_lengths(record.cigar, "S")
        masked_cells = {
            q - left: r - start for q, r in _get_aligned_positions(record).items()
        }
        window = contig[start : span(record).end + 100]
        best = max(
            int(row.max())
            for row in score_matrix_rows(
                seq[left : len(seq) - right], window, clip=0, barred=masked_cells
            )
        )
        tandem = best if best >= 19 else 0
        yield record.rec_id, score, tandem, max(
            0, min(record.mapq, math.floor(6.02 * (score - tandem) + 0.499))
        )


def _is_bam_encodable(data, r):
    ref_names = {r.rname, r.rname if r.rnext == "=" else r.rnext} - {"*"}
    int_fields = [
        (r.flag, 16),
        (r.mapq, 8),
        (r.pos, 31),
        (r.pnext, 31),
        (r.tlen + 2**31, 32),
    ]
    return (
        re.fullmatch("[!-~]{1,254}", r.qname)
        and ref_names <= data.contigs.keys()
        and all(0 <= value < 2**bits for value, bits in int_fields)
        and (r.cigar == "*" or is_valid_cigar(r.cigar))
        and ("*" in (r.seq, r.cigar) or len(r.seq) == total(r.cigar, "MIS"))
        and (
            r.qual == "*"
            or re.fullmatch(f"[!-~]{{{len(r.seq) * (r.seq != '*')}}}", r.qual)
        )
    )


def bam_round_trip(data):
    encodable = [
        record for record in sorted(data.alignments) if _is_bam_encodable(data, record)
    ]
    for run_id, records in group_by(encodable, lambda record: record.run_id).items():
        for record_no, r in enumerate(records):
            seq = (
                "*"
                if r.seq in ("", "*")
                else re.sub(
                    "[^=ACMGRSVTWYHKDBN]", "N", r.seq, flags=re.I | re.A
                ).upper()
            )
            mate_rname = r.rname if r.rnext == "=" else r.rnext
            r = r._replace(
                seq=seq,
                qual=r.qual or "*",
                rnext="=" if mate_rname == r.rname != "*" else mate_rname,
            )
            yield run_id, record_no, *r[2:13], get_tag(r, "NM", int), get_tag(
                r, "pa", float
            ), get_tag(r, "XA")


def _outer_distance(a, b):
    return max(span(a).end, span(b).end) - min(a.pos, b.pos) + 1


def anomalous_pair_prior(data):
    ref_len = sum(map(len, data.genome.values()))
    same_contig_pairs = [
        (a, b)
        for a, b in _pairs(data)
        if is_mapped(a) and is_mapped(b) and a.rname == b.rname
    ]
    high_mapq_pairs = [
        (a, b) for a, b in same_contig_pairs if min(a.mapq, b.mapq) >= 20
    ]
    for run_id, n_pairs, *_, mean, std, _, _ in (
        row for row in insert_size_moments(data) if row[8] is not None
    ):
        z_scores = (hundredths / 100 for hundredths in range(100, 1000))
        z = next(
            (
                z
                for z in z_scores
                if math.erfc(z / 2**0.5) / 2 < 1e-5 * (mean + z * std) / ref_len
            ),
            10,
        )
        limit = math.floor(mean + z * std + 0.499)
        n_anomalous = sum(
            a.run_id == run_id and limit < _outer_distance(a, b) < 100_000
            for a, b in high_mapq_pairs
        )
        yield run_id, n_pairs, mean, std, ref_len, limit, n_anomalous, max(
            1e-5, 0.01 * (n_anomalous + 0.01) / n_pairs
        )


def _is_proper_pair(pair, max_size):
    a, b = sorted(pair, key=lambda record: record.flag & 16)
    same_contig = is_mapped(a) and is_mapped(b) and a.rname == b.rname
    return bool(
        same_contig
        and (a.flag ^ b.flag) & 16
        and a.pos <= b.pos
        and _outer_distance(a, b) <= max_size
    )


def carry_insert_models(data, batch_sizes=(262144, 28)):
    runs = group_by(sorted(_pairs(data), key=min), lambda pair: pair[0].run_id)
    for size, (run_id, pairs) in product(batch_sizes, runs.items()):
        model = None, None, None, 500, None
        for batch_no, batch in enumerate(batched(pairs, size)):
            batch_data = SimpleNamespace(
                alignments=[record for pair in batch for record in pair],
                genome=data.genome,
            )
            for _, _, mean, std, _, max_size, _, prior in anomalous_pair_prior(
                batch_data
            ):
                model = batch_no, mean, std, max_size, prior
            yield size, run_id, batch_no, len(batch), *model, sum(
                _is_proper_pair(pair, model[3]) for pair in batch
            )


def _recheck_mate(data, read, mate, mean, std):
    seq = normalise_bases(
        read.seq if (read.flag ^ mate.flag) & 16 else revcomp(read.seq)
    )
    size = len(read.seq)
    a, b = mate.pos - 1, span(mate).end
    if mate.flag & 16:
        start = max(round_nearest(b - mean - 4 * std), 0)
        end = max(min(b, round_nearest(b - mean + 4 * std + size)), 0)
    else:
        start = max(a, round_nearest(a + mean - 4 * std - size))
        end = round_nearest(a + mean + 4 * std)
    window = data.genome[mate.rname][start:end]
    reported_xs = get_tag(read, "XS", int) or 0
    old_score = rescore(
        normalise_bases(read.seq),
        data.genome[read.rname],
        read.pos,
        re.sub("[0-9]+H", "", read.cigar),
        (3, 5, 2),
    )[0]
    end_scores = np.max(list(score_matrix_rows(seq, window, (3, 5, 2), 0)), axis=0)
    score = int(end_scores.max())
    best_end = int(end_scores.argmax())
    if score < 30 or len(window) < size:
        return old_score, 0, None, 0, "absent", reported_xs
    pos = start + bisect_left(
        range(best_end),
        True,
        key=lambda i: best_local_score(seq, window[i:best_end], (3, 5, 2)) < score,
    )
    suboptimal_score = max(
        (
            int(s)
            for i, s in enumerate(end_scores)
            if abs(i - best_end) > score and s >= 30
        ),
        default=0,
    )
    if score > old_score:
        return (
            old_score,
            score,
            pos,
            suboptimal_score,
            "fixed",
            max(suboptimal_score, old_score),
        )
    if (read.rname, read.pos) == (mate.rname, pos) and (read.flag ^ mate.flag) & 16:
        return (
            old_score,
            score,
            pos,
            suboptimal_score,
            "confirmed",
            max(reported_xs, suboptimal_score),
        )
    return old_score, score, pos, suboptimal_score, "rival", max(reported_xs, score)


def recheck_mapped_mates(data):
    models = {
        row[0]: row[8:10] for row in insert_size_moments(data) if row[8] is not None
    }
    for pair in _pairs(data):
        if pair[0].run_id in models and all(
            _is_comparable(data, record) and len(record.seq) >= 70 for record in pair
        ):
            for read, mate in (pair, pair[::-1]):
                yield read.rec_id, *_recheck_mate(
                    data, read, mate, *models[read.run_id]
                )


def _edit_penalty(data, record):
    seq = normalise_bases(record.seq)
    contig = data.genome[record.rname]
    mismatches = sum(
        "N" != seq[q] != contig[r] != "N"
        for q, r in _get_aligned_positions(record).items()
    )
    gap_clip_penalty = sum(
        {"I": 11 + 2 * size, "D": 11 + 2 * size, "S": 3 * size}.get(op, 0)
        for size, op in parse_cigar(record.cigar)
    )
    return round(8 / 3 * (9 * mismatches + gap_clip_penalty))


def _check_judged_mate(data, row, read, mate, model):
    _, _, mean, std, ref_len, _, _, prior = model
    seq = normalise_bases(
        read.seq if (read.flag ^ mate.flag) & 16 else revcomp(read.seq)
    )
    size = len(read.seq)
    a, b = mate.pos - 1, span(mate).end
    start = math.floor(
        b - mean - 3 * std - 0.5 * size
        if mate.flag & 16
        else a + mean - 3 * std - 1.5 * size
    )
    end = start + math.floor(6 * std + 2 * size)
    start, end = (
        (max(start, 0), max(min(end, a), 0)) if mate.flag & 16 else (max(start, b), end)
    )
    end_scores = np.max(
        list(score_matrix_rows(seq, data.genome[mate.rname][start:end], (3, 5, 1), 0)),
        axis=0,
    )
    assert row.score == end_scores.max()
    if (
        row.score < 20
        or 4 * seq.count("N") >= size
        or np.ptp(np.flatnonzero(end_scores == row.score)) > row.score
    ):
        assert row[2:] == (None, None, None, False)
        return
    realigned = read._replace(
        rname=mate.rname, pos=row.new_pos, cigar=row.new_cigar, seq=seq
    )
    assert (
        rescore(
            seq, data.genome[mate.rname], realigned.pos, realigned.cigar, (3, 5, 1)
        )[0]
        == row.score
    )
    assert start < realigned.pos and span(realigned).end <= end
    margin = math.floor(
        _edit_penalty(data, read)
        - _edit_penalty(data, realigned)
        - 2
        - 4.343 * math.log(prior / ref_len)
    )
    assert (row.margin, row.accepted) == (margin, margin >= 0)


def check_judge_discordant_pairs(data, rows):
    models = {row[0]: row for row in anomalous_pair_prior(data)}
    unchecked_rows = {row.rec_id: row for row in rows}
    for a, b in (
        sorted(pair, key=lambda record: record.flag & 16) for pair in _pairs(data)
    ):
        if (
            a.run_id in models
            and _is_comparable(data, a)
            and _is_comparable(data, b)
            and max(a.mapq, b.mapq) >= 17
        ):
            is_fr_pair = (
                a.rname == b.rname and (a.flag ^ b.flag) & 16 and a.pos <= b.pos
            )
            if not is_fr_pair or _outer_distance(a, b) > models[a.run_id][5]:
                _check_judged_mate(
                    data, unchecked_rows.pop(a.rec_id), a, b, models[a.run_id]
                )
                _check_judged_mate(
                    data, unchecked_rows.pop(b.rec_id), b, a, models[a.run_id]
                )
    assert not unchecked_rows


def _extract_variants(data, record):
    seq = normalise_bases(record.seq)
    contig = data.genome[record.rname]
    for q, r in _get_aligned_positions(record).items():
        if "N" != seq[q] != contig[r] != "N":
            yield r + 1, contig[r], seq[q], "sub"
    for op, size, q, r in _steps(record):
        if op in "ID":
            yield (
                (r + 1, "", seq[q : q + size], "ins")
                if op == "I"
                else (r + 1, contig[r : r + size], "", "del")
            )


def pile_up_variants(data):
    eligible = [
        r
        for r in get_primary_records(data).values()
        if r.mapq >= 20 and not r.flag & 1536 and _is_comparable(data, r)
    ]
    for (sample, rname), records in group_by(
        eligible, lambda r: (data.runs[r.run_id].sample_name, r.rname)
    ).items():
        depth = Counter(
            pos for record in records for pos in range(record.pos, span(record).end + 1)
        )
        observations = [
            (variant, record.flag & 16 > 0)
            for record in records
            for variant in _extract_variants(data, record)
        ]
        for variant, support in (
            group_by(observations, lambda row: row[0]).items() if sample else []
        ):
            yield sample, rname, *variant, len(support), sum(
                is_rev for _, is_rev in support
            ), depth[variant[0]]


def lift_alt_hits(data):
    for record in filter(is_mapped, data.alignments):
        for hit_no, hit in enumerate(span(hit) for hit, _ in _parse_hits(record)):
            if lifted := lift_over(data, hit):
                yield record.rec_id, hit_no, *hit[:3], "lifted", lifted[0], *lifted[1]
            elif hit.contig in data.alt:
                status = (
                    "outside" if _get_alt_placements(data, hit.contig) else "unplaced"
                )
                yield record.rec_id, hit_no, *hit[:3], status, *[None] * 5


def alt_adjust_primary_quality(data):
    for records in group_by(
        sorted(filter(is_mapped, data.alignments)), read_key
    ).values():
        for i, record in enumerate(records):
            later_alts = [
                other
                for other in records[i + 1 :]
                if other.rname in data.alt and "H" not in other.cigar
            ]
            if record.rname in data.alt or not later_alts:
                continue
            record_span, (_, lifted) = span(record), lift_over(
                data, span(later_alts[0])
            ) or (None, None)
            if (
                lifted
                and lifted[::3] == record_span[::3]
                and overlap_length(*lifted[1:3], *record_span[1:3]) > 0
            ):
                yield record.rec_id, later_alts[0].rec_id, True, min(
                    record.mapq, later_alts[0].mapq
                ), None
            elif (
                get_tag(record, "pa", float) is not None
                and get_tag(record, "pa", float) < 1
            ):
                yield record.rec_id, later_alts[0].rec_id, False, 0, record.mapq
            else:
                yield record.rec_id, later_alts[0].rec_id, False, record.mapq, None


def _estimate_alignment_score(cigar, nm):
    return (
        total(cigar, "M")
        - 5 * max(0, nm - total(cigar, "ID"))
        - 6 * count_gaps(cigar)
        - total(cigar, "ID")
    )


def alt_postprocess(data):
    for record in (
        record
        for record in data.alignments
        if is_mapped(record) and "H" not in record.cigar
    ):
        hits = _parse_hits(record)
        if not any(hit.rname in data.alt for hit, _ in hits):
            continue
        loci = [(lift_over(data, span(hit)) or (None, span(hit)))[1] for hit, _ in hits]
        scores = [_estimate_alignment_score(hit.cigar, nm or 0) for hit, nm in hits]
        cluster = [0]
        for member in cluster:
            same_contig = (
                i for i, other in enumerate(loci) if other.contig == loci[member].contig
            )
            cluster += [
                i
                for i in same_contig
                if i not in cluster
                and overlap_length(*loci[i][1:3], *loci[member][1:3]) > 0
            ]
        other_scores = [score for i, score in enumerate(scores) if i not in cluster]
        cluster_mapq = (
            min(max(6 * (max(scores[i] for i in cluster) - max(other_scores)), 0), 60)
            if other_scores
            else 60
        )
        mapq = (
            record.mapq
            if len(cluster) == 1
            else (max if _get_alt_placements(data, record.rname) else min)(
                cluster_mapq, record.mapq
            )
        )
        for hit_no, hit in ((hit_no, hits[hit_no][0]) for hit_no in cluster):
            if hit_no == 0 or _get_alt_placements(data, hit.rname):
                yield record.rec_id, hit_no, hit.flag | 2048 * (
                    hit_no > 0
                ), hit.rname, hit.pos, hit.cigar, mapq


def check_learn_base_error_rates(data, rows):
    counts = defaultdict(Counter)
    for record in get_primary_records(data).values():
        if (
            _is_comparable(data, record)
            and record.mapq >= 20
            and len(record.qual) == len(record.seq)
        ):
            seq = normalise_bases(record.seq)
            contig = data.genome[record.rname]
            for op, size, q, r in _walk_cigar(record.pos, record.cigar):
                for index, base in enumerate(contig[r : r + size] * (op == "M"), q):
                    if "N" not in (base, seq[index]):
                        cycle = len(seq) - 1 - index if record.flag & 16 else index
                        covariates = (
                            record.run_id,
                            ord(record.qual[index]) - 33,
                            min(15, cycle // 10),
                        )
                        counts[covariates][
                            record.rec_id % 5 == 0, base != seq[index]
                        ] += 1
    expected = [
        (*covariates, n[0, 0] + n[0, 1], n[1, 0] + n[1, 1], n[1, 1])
        for covariates, n in counts.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(0 < row.p_error < 1 for row in rows)

    def log_loss(predict):
        return -sum(
            r.test_errors * math.log(predict(r))
            + (r.n_test - r.test_errors) * math.log1p(-predict(r))
            for r in rows
        )

    if sum(row.n_test for row in rows) >= 20_000:
        overall_rate = sum(n[0, 1] for n in counts.values()) / sum(
            row.n_train for row in rows
        )
        model_loss, baseline_loss, phred_loss = map(
            log_loss,
            [
                lambda r: r.p_error,
                lambda r: overall_rate,
                lambda r: min(0.75, 10 ** (-r.quality / 10)),
            ],
        )
        assert model_loss <= 0.85 * baseline_loss and model_loss < phred_loss, (
            model_loss,
            baseline_loss,
            phred_loss,
        )
