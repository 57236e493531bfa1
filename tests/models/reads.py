from collections import Counter
from itertools import batched

from tests.models.common import canonical_kmers, group_by, normalise_bases, revcomp


def decode_qualities(data, read):
    has_valid_qual = read.qual is not None and len(read.qual) == len(read.seq)
    return (
        [ord(char) - data.runs[read.run_id].qual_offset for char in read.qual]
        if has_valid_qual
        else None
    )


def encode(quals):
    return "".join(chr(quality + 33) for quality in quals)


def is_filtered(read):
    return (read.remark or "").partition(":")[2].startswith("Y")


def fastq_ingest(data):
    return [record[:-1] for record in data.records]


def fastq_pair_files(data):
    output_counts = Counter()
    for key, records in sorted(
        group_by(
            data.valid("paired"), lambda r: (r.run_id, r.chunk_no, r.record_no)
        ).items()
    ):
        a, b = (
            next((record for record in records if record.mate == mate), None)
            for mate in (1, 2)
        )
        status = (
            "only_1"
            if not b
            else (
                "only_2" if not a else "paired" if a.name == b.name else "name_mismatch"
            )
        )
        output_index = output_counts[key[:2]] if status == "paired" else None
        output_counts[key[:2]] += 2 * (status == "paired")
        yield *key, status, a and a.name, b and b.name, a and len(a.seq), b and len(
            b.seq
        ), output_index


def fastq_split_interleaved(data):
    for first, *rest in data.adjacent():
        if rest:
            yield *first[:4], first.name, 1, rest[0].record_no
            yield *rest[0][:4], first.name, 2, first.record_no
        else:
            yield *first[:4], first.name, 0, None


def check_shard_reads(data, rows):
    assert sorted(row[:2] for row in rows) == sorted(
        read[:2] for read in data.seq_reads
    )
    assert len({(row.frag_id, row.shard_no) for row in rows}) == len(
        {row.frag_id for row in rows}
    )
    shards = group_by(sorted(rows), lambda row: row.shard_no)
    sizes = [len({row.frag_id for row in shards[shard_no]}) for shard_no in range(16)]
    assert len(shards) == 16 and max(sizes) - min(sizes) <= 1
    assert all(
        [row.shard_pos for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )


def assign_read_batches(data, limits=(10_000_000, 10_000)):
    for limit in limits:
        for run_id, reads in group_by(data.seq_reads, lambda read: read.run_id).items():
            batches, batch_bases = [], limit
            for _, mates in sorted(group_by(reads, lambda read: read.frag_id).items()):
                if batch_bases >= limit:
                    batches.append([])
                    batch_bases = 0
                batches[-1] += mates
                batch_bases += sum(len(read.seq) for read in mates)
            for batch_no, batch in enumerate(batches):
                n_bases = sum(len(read.seq) for read in batch)
                yield limit, run_id, batch_no, batch[0].frag_id, batch[-1].frag_id, len(
                    batch
                ), n_bases


def batch_reads_by_count(data):
    for limit in (262_144, 256):
        for run_id, reads in group_by(
            sorted(data.seq_reads), lambda read: read.run_id
        ).items():
            for batch_no, fragments in enumerate(
                batched(group_by(reads, lambda read: read.frag_id).values(), limit)
            ):
                lengths = [len(read.seq) for mates in fragments for read in mates]
                yield limit, run_id, batch_no, fragments[0][0].frag_id, fragments[-1][
                    0
                ].frag_id, len(lengths), sum(lengths)


def prepare_reads(data):
    for read in data.seq_reads:
        name, barcode_len, quals = (
            read.read_name,
            data.runs[read.run_id].barcode_len,
            decode_qualities(data, read),
        )
        name = name[:-2] if len(name) > 2 and name[-2:] in ("/1", "/2") else name
        if is_filtered(read) or len(read.seq) <= barcode_len:
            yield *read[:2], name, (
                "filtered" if is_filtered(read) else "too_short"
            ), None, None, None, None
            continue
        barcode = "".join(
            b.lower() if quals and quals[i] < 13 else b.upper()
            for i, b in enumerate(read.seq[:barcode_len])
        )
        seq, quals = read.seq[barcode_len:], quals and quals[barcode_len:]
        trim_pos, running_sum, max_sum = len(seq), 0, 0
        for index in range(len(quals or []) - 1, 34, -1):
            running_sum += 15 - quals[index]
            if running_sum < 0:
                break
            if running_sum > max_sum:
                trim_pos, max_sum = index, running_sum
        yield *read[:2], name, "ok", barcode, normalise_bases(
            seq[:trim_pos]
        ), quals and encode(quals[:trim_pos]), len(seq) - trim_pos


def pair_barcode_counts(data):
    for run_id, reads in group_by(data.seq_reads, lambda read: read.run_id).items():
        barcode_len = data.runs[run_id].barcode_len
        fragments = group_by(sorted(reads), lambda read: read.frag_id).values()
        fragments = [
            mates
            for mates in fragments
            if barcode_len and all(len(read.seq) > barcode_len for read in mates)
        ]
        for barcode, group in group_by(
            fragments,
            lambda mates: "".join(normalise_bases(r.seq[:barcode_len]) for r in mates),
        ).items():
            n_low_quality = sum(
                any(
                    min((decode_qualities(data, read) or [13])[:barcode_len]) < 13
                    for read in mates
                )
                for mates in group
            )
            yield run_id, barcode, len(group), n_low_quality, len(group) / len(
                fragments
            )


def adapter_start(seq, adapter):
    seq = normalise_bases(seq)
    adapter = normalise_bases(adapter or "")
    for start in range(len(seq)):
        overlap = list(zip(seq[start : start + len(adapter)], adapter))
        if (
            len(overlap) >= 8
            and sum(a != b or a == "N" for a, b in overlap) <= len(overlap) // 10
        ):
            return start
    return None


def trim_adapters(data):
    for read in data.seq_reads:
        start = adapter_start(read.seq, data.runs[read.run_id].adapter)
        yield *read[:2], start, read.seq[:start], (
            None if decode_qualities(data, read) is None else read.qual[:start]
        )


def read_quality_report(data):
    for key, reads in group_by(
        data.seq_reads, lambda read: (read.run_id, read.mate)
    ).items():
        lengths, ambiguous_counts = [len(read.seq) for read in reads], [
            normalise_bases(read.seq).count("N") for read in reads
        ]
        quals = [
            quality for read in reads for quality in decode_qualities(data, read) or []
        ]
        yield (
            *key,
            len(reads),
            sum(lengths),
            sum(lengths) / len(reads),
            max(lengths),
            sum(ambiguous_counts),
            sum(length < 19 for length in lengths),
            sum(
                length > 0 and 4 * count >= length
                for length, count in zip(lengths, ambiguous_counts)
            ),
            sum(decode_qualities(data, read) is None for read in reads),
            sum(quals) / len(quals) if quals else None,
        )


def _merge(seq1, quals1, seq2, quals2):
    def score_overlap(length):
        return sum(
            -1 if "N" in (x, y) else 5 if x == y else -4
            for x, y in zip(seq1[-length:], seq2)
        )

    ranked = sorted(
        (-score_overlap(length), length)
        for length in range(1, min(len(seq1), len(seq2)))
    )
    if not ranked or -ranked[0][0] < 50:
        return "low_score", None, None, None
    (best_score, best_len), (second_score, second_len) = (
        (-neg_score, length) for neg_score, length in ranked[:2]
    )
    if second_len > best_len and 10 * second_score >= 9 * best_score:
        return "tandem", None, None, None
    if (
        second_len < best_len
        and second_score >= 50
        and 10 * (second_score + 5 * (best_len - second_len)) >= 9 * best_score
    ):
        return "tandem", None, None, None
    seq = seq1[:-best_len]
    quals = quals1[:-best_len]
    penalty = 0
    for x, qx, y, qy in zip(seq1[-best_len:], quals1[-best_len:], seq2, quals2):
        if "N" in (x, y):
            base, quality = (y, qy) if x == "N" else (x, qx)
        elif x == y:
            base, quality = x, max(qx, qy)
        else:
            base, quality = x if qx > qy else y, abs(qx - qy)
            penalty += 2 * min(qx, qy) if min(qx, qy) >= 3 else 1
        seq, quals = seq + base, [*quals, quality]
    return (
        ("errors", None, None, None)
        if penalty > 141
        else (
            "merged",
            best_len,
            seq + seq2[best_len:],
            encode(quals + quals2[best_len:]),
        )
    )


def _complete_pairs(data):
    return [
        mates
        for mates in group_by(
            sorted(data.seq_reads), lambda read: read.frag_id
        ).values()
        if len(mates) == 2
    ]


def merge_overlapping_pairs(data):
    for first, second in _complete_pairs(data):
        quals1, quals2 = (
            decode_qualities(data, read) or [20] * len(read.seq)
            for read in (first, second)
        )
        yield first.frag_id, *_merge(
            normalise_bases(first.seq),
            quals1,
            revcomp(normalise_bases(second.seq)),
            quals2[::-1],
        )


def check_pair_merge_outcomes(data, rows):
    rows_by_run = group_by(rows, lambda row: row.run_id)
    pair_counts = {
        run_id: sum(row.n_pairs for row in outcomes)
        for run_id, outcomes in rows_by_run.items()
    }
    assert pair_counts == Counter(first.run_id for first, _ in _complete_pairs(data))
    assert all(
        abs(sum(row.share for row in outcomes) - 1) < 1e-9
        for outcomes in rows_by_run.values()
    )


def check_approx_distinct_seeds(data, rows):
    seeds = [
        (str(read.run_id), seed)
        for read in data.seq_reads
        for _, seed in canonical_kmers(read.seq)
    ]
    seeds_by_scope = group_by(seeds, lambda pair: pair[0]) | {"all": seeds}
    assert {row.scope: row.n_seeds for row in rows} == {
        scope: len(group) for scope, group in seeds_by_scope.items()
    }
    for row in rows:
        exact_count = len({seed for _, seed in seeds_by_scope[row.scope]})
        assert abs(row.distinct_seeds - exact_count) <= max(2, 0.05 * exact_count)


def check_approx_frequent_seeds(data, rows):
    counts = Counter(
        seed for read in data.seq_reads for _, seed in canonical_kmers(read.seq)
    )
    threshold = max(20, counts.total() / 20_000)
    assert {seed for seed, count in counts.items() if count >= threshold} <= {
        row.seed for row in rows
    }
    for row in rows:
        assert row.n_total == counts.total() and counts[row.seed] >= threshold / 2
        assert abs(row.est_count - counts[row.seed]) <= threshold / 2
