"""In-memory table access and simple, unoptimised helpers shared by the reference models."""

import math
import re
from collections import defaultdict, namedtuple
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import pytest

_COMPLEMENT = str.maketrans("ACGTacgt", "TGCAtgca")


def table_to_rows(table):
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected):
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-7, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def normalise_bases(seq):
    return re.sub("[^ACGTacgt]", "N", seq).upper()


def revcomp(seq):
    return seq.translate(_COMPLEMENT)[::-1]


def round_nearest(x):
    return math.floor(x + 0.499)


def overlap_length(a_start, a_end, b_start, b_end):
    return min(a_end, b_end) - max(a_start, b_start)


def canonical_kmers(seq, k=19):
    seq = normalise_bases(seq)
    kmers = ((start, seq[start : start + k]) for start in range(len(seq) - k + 1))
    return [
        (start, min(kmer, revcomp(kmer))) for start, kmer in kmers if "N" not in kmer
    ]


def max_differences(length):
    mean, k = 0.02 * length, 1
    while (
        1 - sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(k + 1))
        >= 0.04
    ):
        k += 1
    return k


def parse_cigar(cigar):
    return [(int(size), op) for size, op in re.findall("([0-9]+)([MIDSH])", cigar)]


def total(cigar, op_codes):
    return sum(size for size, op in parse_cigar(cigar) if op in op_codes)


def count_gaps(cigar):
    return cigar.count("I") + cigar.count("D")


def is_valid_cigar(cigar):
    match = re.fullmatch(
        "([0-9]+H)?([0-9]+S)?([0-9]+[MID])+([0-9]+S)?([0-9]+H)?", cigar or ""
    )
    return (
        bool(match)
        and "M" in cigar
        and all(1 <= size <= 10**8 for size, _ in parse_cigar(cigar))
    )


def clip_lengths(cigar, op_codes="SH"):
    ops = parse_cigar(cigar)
    first_aligned = next(i for i, (_, op) in enumerate(ops) if op in "MID")
    return tuple(
        sum(size for size, op in side if op in op_codes)
        for side in (ops[:first_aligned], ops[first_aligned:])
    )


def legacy_penalty(cigar, nm):
    gap_bases = total(cigar, "ID")
    return (
        3 * (nm - gap_bases)
        + 11 * count_gaps(cigar)
        + 4 * (gap_bases - count_gaps(cigar))
    )


def rescore(seq, contig, pos, cigar, scoring=(4, 6, 1)):
    """Return (score, nm) for an alignment. The CIGAR must cover all of `seq` and lie within the contig."""
    mismatch, gap_open, gap_extend = scoring
    assert is_valid_cigar(cigar) and total(cigar, "MISH") == len(seq), cigar
    assert 1 <= pos and pos - 1 + total(cigar, "MD") <= len(contig)
    score, nm, q, r = 0, 0, 0, pos - 1
    for size, op in parse_cigar(cigar):
        if op == "M":
            for a, b in zip(seq[q : q + size], contig[r : r + size]):
                score += -1 if "N" in (a, b) else 1 if a == b else -mismatch
                nm += a != b or a == "N"
        elif op in "ID":
            score = score - gap_open - size * gap_extend
            nm = nm + size
        q = q + size * (op != "D")
        r = r + size * (op in "MD")
    return score, nm


def score_matrix_rows(query, target, scoring=(4, 6, 1), clip=None, barred=()):
    """Yield the rows of the full alignment matrix. Without `clip`, both sequences are anchored at their first base.

    `barred` maps query positions to the target position that each must not be aligned with.
    """
    mismatch, gap_open, gap_extend = scoring
    codes = np.frombuffer(target.encode(), np.uint8)
    extend_costs = np.arange(len(target) + 1) * gap_extend
    base_scores = {
        base: np.where(
            codes == ord("N"), -1, np.where(codes == ord(base), 1, -mismatch)
        )
        for base in "ACGT"
    }
    row = (
        0 * extend_costs
        if clip is not None
        else np.where(extend_costs > 0, -gap_open - extend_costs, 0)
    )
    insertion_scores = np.full(len(extend_costs), -(10**9))
    yield row
    for query_pos, base in enumerate(query):
        insertion_scores = np.maximum(insertion_scores, row - gap_open) - gap_extend
        match_scores = row[:-1] + base_scores.get(base, -1)
        if query_pos in barred:
            match_scores[barred[query_pos]] = -(10**9)
        row = np.append(
            insertion_scores[0], np.maximum(insertion_scores[1:], match_scores)
        )
        if clip is not None:
            row = np.maximum(row, -clip)
        row = np.maximum(
            row, np.maximum.accumulate(row + extend_costs) - extend_costs - gap_open
        )
        yield row


def best_local_score(query, target, scoring=(4, 6, 1), clip=0):
    row_maxima = [
        int(row.max()) for row in score_matrix_rows(query, target, scoring, clip)
    ]
    return max(max(row_maxima) - clip, row_maxima[-1])


Record = namedtuple(
    "Record", "run_id chunk_no mate record_no status name remark seq qual written_at"
)
Fasta = namedtuple("Fasta", "assembly_id record_no header name remark lines seq")
_RUN_DEFAULTS = {"qual_offset": 33, "barcode_len": 0}


def split_header(header):
    name, *comment = re.split("[ \t]", header[1:], maxsplit=1)
    return name, (comment[0] or None) if comment else None


class Dataset:
    """A directory of Parquet tables, each lazily loaded as an attribute holding a list of rows."""

    def __init__(self, path):
        self.path, self._seeds = path, {}

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        setattr(self, name, table_to_rows(pq.read_table(f"{self.path}/{name}.parquet")))
        return getattr(self, name)

    @cached_property
    def runs(self):
        default_run = self.seq_runs[0]._make(
            map(_RUN_DEFAULTS.get, self.seq_runs[0]._fields)
        )
        return defaultdict(
            lambda: default_run, {run.run_id: run for run in self.seq_runs}
        )

    @cached_property
    def contigs(self):
        return {row.contig: row for row in sorted(self.ref_contigs)}

    @cached_property
    def stored(self):
        tiles = group_by(sorted(self.ref_tiles), lambda tile: tile.contig)
        return {
            name: "".join(tile.bases for tile in tiles[name]) for name in self.contigs
        }

    @cached_property
    def genome(self):
        return {name: normalise_bases(bases) for name, bases in self.stored.items()}

    @cached_property
    def alt(self):
        return {row.alt_contig for row in self.alt_placements}

    def kmer_index(self, k):
        if k not in self._seeds:
            self._seeds[k] = index = defaultdict(list)
            for name, bases in self.genome.items():
                for start in range(len(bases) - k + 1):
                    index[bases[start : start + k]].append((name, start))
        return self._seeds[k]

    def occurrences(self, query, k=17):
        """Return (contig, start, is_rev) for every exact match of a normalised query on either strand."""
        if not query or "N" in query:
            return []
        matches = []
        for is_rev, strand in ((False, query), (True, revcomp(query))):
            if len(query) >= k:
                seed_hits = self.kmer_index(k).get(strand[:k], [])
                matches += [
                    (name, pos, is_rev)
                    for name, pos in seed_hits
                    if self.genome[name].startswith(strand, pos)
                ]
            else:
                for name, bases in self.genome.items():
                    matches += [
                        (name, hit.start(), is_rev)
                        for hit in re.finditer(f"(?={strand})", bases)
                    ]
        return matches

    @cached_property
    def records(self):
        fastq_records = []
        for key, rows in sorted(
            group_by(self.fastq_lines, lambda row: (*row[:3], row.line_no // 4)).items()
        ):
            lines = {row.line_no % 4: row.line.removesuffix("\r") for row in rows}
            parsed = [None] * 4
            if len(lines) < 4:
                status = "incomplete"
            elif not lines[0].startswith("@"):
                status = "bad_header"
            elif not lines[2].startswith("+"):
                status = "bad_plus"
            elif len(lines[1]) != len(lines[3]):
                status = "length_mismatch"
            else:
                name, comment = split_header(lines[0])
                status = "ok"
                parsed = [
                    name[:-2] if re.fullmatch(".+/[0-9]", name) else name,
                    comment,
                    lines[1],
                    lines[3],
                ]
            fastq_records.append(
                Record(*key, status, *parsed, max(row.written_at for row in rows))
            )
        return fastq_records

    def valid(self, layout=None, *platforms):
        valid_records = [record for record in self.records if record.status == "ok"]
        valid_records = [
            record
            for record in valid_records
            if layout in (None, self.runs[record.run_id].layout)
        ]
        return [
            record
            for record in valid_records
            if not platforms or self.runs[record.run_id].platform in platforms
        ]

    def pairs(self, *platforms):
        by_position = group_by(
            self.valid("paired", *platforms),
            lambda r: (r.run_id, r.chunk_no, r.record_no),
        )
        return [
            mates
            for _, mates in sorted(by_position.items())
            if len(mates) == 2 and mates[0].name == mates[1].name
        ]

    def adjacent(self, *platforms):
        """Group consecutive valid records of interleaved runs by name into fragments of one or two reads."""
        fragments = []
        for record in self.valid("interleaved", *platforms):
            previous = fragments[-1] if fragments else []
            if (
                len(previous) == 1
                and previous[0][:3] == record[:3]
                and previous[0].name == record.name
            ):
                previous.append(record)
            else:
                fragments.append([record])
        return fragments

    def fasta(self, kind="fasta"):
        fasta_records = []
        files = group_by(
            sorted(row for row in self.fasta_lines if row.file_kind == kind),
            lambda row: row.assembly_id,
        )
        for assembly_id, rows in files.items():
            raw_records = []
            for line in (row.line.removesuffix("\r") for row in rows):
                if line.startswith(">"):
                    raw_records.append((line, []))
                elif raw_records:
                    raw_records[-1][1].append(line)
            for record_no, (header, lines) in enumerate(raw_records):
                fasta_records.append(
                    Fasta(
                        assembly_id,
                        record_no,
                        header,
                        *split_header(header),
                        lines,
                        "".join(lines),
                    )
                )
        return fasta_records
