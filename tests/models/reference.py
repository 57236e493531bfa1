import re
from bisect import bisect_left
from collections import Counter
from functools import cmp_to_key
from itertools import groupby

import numpy as np

from tests.models.common import canonical_kmers, group_by, normalise_bases, revcomp

_AMBIGUITY_RUN_PATTERN = re.compile(r"([^ACGTacgt])\1*")
_IUPAC_COMPLEMENT = str.maketrans("ATCGRYKMBVDH", "TAGCYRMKVBHD")


def build_reference_index(data):
    for assembly_id, records in group_by(
        data.fasta(), lambda record: record.assembly_id
    ).items():
        counts, offset = (
            Counter(
                seed for record in records for _, seed in canonical_kmers(record.seq)
            ),
            0,
        )
        for record in records:
            seeds = [seed for _, seed in canonical_kmers(record.seq)]
            metadata = (
                record.name,
                record.remark or "(null)",
                len(record.seq),
                offset,
                len(_AMBIGUITY_RUN_PATTERN.findall(record.seq)),
            )
            yield assembly_id, record.record_no, *metadata, len(seeds), sum(
                counts[seed] == 1 for seed in seeds
            )
            offset += len(record.seq)


def fasta_qual_to_fastq(data):
    assemblies_with_qual = {
        row.assembly_id for row in data.fasta_lines if row.file_kind == "qual"
    }
    quals_by_record = {
        record[:2]: " ".join(record.lines).split() for record in data.fasta("qual")
    }
    for record in (
        record for record in data.fasta() if record.assembly_id in assemblies_with_qual
    ):
        raw_quals, qual = quals_by_record.get(record[:2]), None
        if raw_quals is None:
            status = "no_qual"
        elif not all(
            re.fullmatch("[0-9]+", value) and int(value) <= 93 for value in raw_quals
        ):
            status = "bad_value"
        elif len(raw_quals) != len(record.seq):
            status = "length_mismatch"
        else:
            status = "ok"
            qual = "".join(chr(int(value) + 33) for value in raw_quals)
        yield *record[:2], "@" + record.header[1:], record.seq, qual, status


def compose_reference_sets(data):
    reference_sets = {
        "primary": "",
        "with_alt": "alt",
        "with_decoy": "decoy",
        "full": "alt decoy allele",
    }
    patterns = {"allele": "^HLA-", "alt": "_alt", "decoy": "_decoy$", "primary": ""}
    for set_name, extra_kinds in reference_sets.items():
        contig_no = offset = 0
        for contig, bases in data.genome.items():
            kind = next(
                kind for kind, pattern in patterns.items() if re.search(pattern, contig)
            )
            if kind in ["primary", *extra_kinds.split()]:
                yield set_name, contig, kind, contig_no, offset, bases.count(
                    "N"
                ), contig in data.alt
                contig_no = contig_no + 1
                offset = offset + len(bases)


def ambiguity_runs(data):
    offset = 0
    for contig, bases in data.stored.items():
        for run in _AMBIGUITY_RUN_PATTERN.finditer(bases):
            yield contig, run.start(), len(run[0]), run[1], offset + run.start()
        offset += len(bases)


def fetch_exon_sequences(data):
    for contig, start, end in {exon[:3] for exon in data.gene_exons}:
        if not data.stored.get(contig, "")[start:end]:
            yield contig, start, end, (
                "empty" if contig in data.stored else "unknown_contig"
            ), None, None, None
        else:
            seq = data.stored[contig][start:end].upper()
            status = "clipped" if end > len(data.stored[contig]) else "ok"
            yield contig, start, end, status, seq, seq.translate(_IUPAC_COMPLEMENT)[
                ::-1
            ], normalise_bases(seq).count("N")


def seed_index_upsert(data):
    existing_counts = Counter()
    new_counts = Counter()
    first_occurrence = {}
    for contig, bases in data.genome.items():
        for start, seed in canonical_kmers(bases):
            (
                new_counts
                if contig in data.alt or contig.endswith("_decoy")
                else existing_counts
            )[seed] += 1
            first_occurrence.setdefault(seed, (contig, start))
    for seed, count in new_counts.items():
        yield seed, "updated" if existing_counts[seed] else "inserted", existing_counts[
            seed
        ], existing_counts[seed] + count, *first_occurrence[seed]


def _capped_suffixes(bases):
    return [bases[start : start + 255].partition("N")[0] for start in range(len(bases))]


def _longest_match_per_base(bases, sorted_suffixes, skip_self):
    """Return the longest match length covering each base. `skip_self` is 1 if each suffix is in `sorted_suffixes`."""
    match_lengths = np.zeros(len(bases), np.int64)
    for start, suffix in enumerate(_capped_suffixes(bases)):
        index = bisect_left(sorted_suffixes, suffix)
        neighbours = (
            sorted_suffixes[max(index - 1, 0) : index]
            + sorted_suffixes[index + skip_self : index + skip_self + 1]
        )
        length = bisect_left(
            range(len(suffix)),
            True,
            key=lambda n: not any(x.startswith(suffix[: n + 1]) for x in neighbours),
        )
        match_lengths[start : start + length] = np.maximum(
            match_lengths[start : start + length], length
        )
    return match_lengths.tolist()


def _ordered_suffixes(data):
    strands = [
        strand for bases in data.genome.values() for strand in (bases, revcomp(bases))
    ]
    return sorted(suffix for strand in strands for suffix in _capped_suffixes(strand))


def reference_repeat_histogram(data):
    sorted_suffixes = _ordered_suffixes(data)
    counts = Counter(
        length
        for bases in data.genome.values()
        for length in _longest_match_per_base(bases, sorted_suffixes, 1)
    )
    return [(length, counts[length]) for length in range(256)]


def match_length_histogram(data):
    sorted_suffixes = _ordered_suffixes(data)
    for assembly_id, records in group_by(
        data.fasta(), lambda record: record.assembly_id
    ).items():
        counts = Counter(
            length
            for record in records
            for length in _longest_match_per_base(
                normalise_bases(record.seq), sorted_suffixes, 0
            )
        )
        yield from ((assembly_id, length, counts[length]) for length in range(256))


def reference_suffix_order(data, interval=32):
    suffixes = [
        (segment, offset, contig, is_rev, start + offset)
        for contig, bases in data.genome.items()
        for is_rev in (False, True)
        for start, segment in (
            (m.start(), m[0])
            for m in re.finditer("[ACGT]+", revcomp(bases) if is_rev else bases)
        )
        for offset in range(len(segment))
    ]

    def get_prefix(suffix):
        return suffix[0][suffix[1] : suffix[1] + 100]

    def compare_suffixes(a, b):
        length = 1000
        while (x := a[0][a[1] : a[1] + length]) == (
            y := b[0][b[1] : b[1] + length]
        ) and len(x) == length:
            length *= 8
        return (x > y) - (x < y)

    buckets = (
        sorted(bucket, key=cmp_to_key(compare_suffixes))
        for _, bucket in groupby(sorted(suffixes, key=get_prefix), get_prefix)
    )
    sorted_suffixes = [suffix for bucket in buckets for suffix in bucket]
    return [
        (rank, *sorted_suffixes[rank][2:])
        for rank in range(0, len(sorted_suffixes), interval)
    ]
