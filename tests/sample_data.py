"""Generate small sample tables with a high proportion of edge cases.

All sequences, names and malformed lines are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from strandline.sources.tables import SCHEMAS
from tests.models.common import parse_cigar, revcomp, total

ADAPTER = "AGATCGGTTCAGCAGGAATGCCGAGTC"
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
RUNS = [
    (1, "s1", "lib1", "short", "paired", 33, 0, ADAPTER, 300, r"@RG\tID:a\tSM:s1"),
    (
        2,
        "s1",
        "lib1",
        "short",
        "paired",
        33,
        4,
        ADAPTER.lower(),
        130,
        r"@RG\tSM:s1\tID:b c\tDS:x\\ty\q" + "\\",
    ),
    (3, "s 2", None, "short", "paired", 64, 0, None, None, None),
    (4, "s 2", None, "short", "single", 33, 6, ADAPTER, None, "@RG\tID:tab"),
    (5, "s3", "lib3", "short", "interleaved", 33, 0, None, 300, r"@RG\tID:e"),
    (6, "s3", "lib3", "legacy", "single", 64, 0, None, None, r"ID:f"),
    (7, "s3", None, "legacy", "paired", 33, 0, None, 200, r"@RG\tSM:none"),
    (8, "s4", None, "long", "single", 33, 0, None, None, r"@RG\tID:" + "x" * 256),
    (9, "s4", None, "long", "paired", 33, 0, None, 700, None),
    (10, "s4", None, "noisy", "single", 33, 0, None, None, None),
    (11, "s4", None, "pore", "single", 33, 0, None, None, None),
]
UNLISTED_RUN = (99, None, None, "short", "paired", 33, 0, None, None, None)
ALT_PLACEMENTS = [
    ("chr1_a_alt", 0, "chr1", 301, "50S300M5I200M7D293M40S"),
    ("chr1_a_alt", 0, "chr1", 301, "50S300M5I200M7D293M40S"),
    ("chr2_b_alt", 16, "chr2", 1501, "300M400H"),
    ("chr2_b_alt", 2064, "chr2", 1751, "250H450M"),
    ("lost_alt", 4, "*", 0, "*"),
    ("absent_alt", 0, "chr1", 1, "10M"),
    ("HLA-XA*01:01", 0, "chr3", 1001, "700M"),
    ("HLA-XA*02:01", 0, "chr3", 1001, "700M"),
    ("HLA-XA*x", 0, "chr1", 1, "5000M"),
]
_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path, name, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        f"{path}/{name}.parquet",
    )


class SampleGenerator(random.Random):
    def bases(self, size):
        return "".join(self.choices("ACGT", k=size))

    def mutate(self, seq, substitution_rate, indel_rate=0.0):
        pieces = []
        for base in seq:
            if self.random() < indel_rate:
                pieces.append(
                    self.choice(["", base + self.bases(self.choice([1, 1, 2]))])
                )
            else:
                pieces.append(
                    self.choice("ACGTACGTACGTN")
                    if self.random() < substitution_rate
                    else base
                )
        return "".join(pieces)

    def rarely(self, default, *edge_cases, share=0.04):
        return self.choice(edge_cases) if self.random() < share else default

    def time(self):
        return START_TIME + timedelta(seconds=self.randrange(20_000))

    def make_genome(self):
        repeat_unit = self.bases(150)
        duplication = self.bases(600)
        palindrome_arm = self.bases(30)
        repeat_family = "".join(
            self.mutate(repeat_unit, 0.03).replace("N", "A") + self.bases(20)
            for _ in range(24)
        )
        chr1 = (
            self.bases(1900)
            + "N" * 1200
            + "nnRRY"
            + self.bases(500).lower()
            + duplication
            + repeat_family
            + "A" * 130
        )
        chr2 = (
            self.bases(2500)
            + revcomp(duplication)
            + palindrome_arm
            + revcomp(palindrome_arm)
            + self.bases(838)
            + "NN"
        )
        chr3 = self.bases(9000)
        alt = (
            self.bases(50)
            + chr1[300:600]
            + "TTTTT"
            + chr1[600:800]
            + chr1[807:1100]
            + self.bases(40)
        )
        self.genome = {
            "chr2": chr2,
            "chr1": chr1,
            "chr3": chr3,
            "satellite": "N"
            + self.bases(60)
            + "ACG" * 1100
            + "T"
            + "ACG" * 450
            + self.bases(80)
            + "CA" * 60,
            "dot": "G",
            "chr1_a_alt": self.mutate(alt, 0.01),
            "chr2_b_alt": revcomp(chr2[1500:2200]),
            "lost_alt": self.bases(400),
            "HLA-XA*01:01": chr3[1000:1700],
            "HLA-XA*02:01": self.mutate(chr3[1000:1700], 0.04).replace("N", "C"),
            "tail_decoy": chr3[-510:],
        }

    def fragment(self, size):
        names = [name for name, bases in self.genome.items() if len(bases) >= size]
        [name] = self.choices(
            names,
            [
                min(len(self.genome[name]), 1200 if name == "satellite" else 9000)
                for name in names
            ],
        )
        max_start = len(self.genome[name]) - size
        start = self.rarely(self.randint(0, max_start), 0, max_start)
        return name, start, self.genome[name][start : start + size]

    def molecule(self, run):
        """Simulate a single read or a read pair from one molecule."""
        platform = run[3]
        layout = run[4]
        adapter = run[7]
        insert_size = run[8]
        read_len = {
            "short": 100,
            "legacy": self.rarely(self.choice([36, 50]), 25, 76),
            "long": 280,
        }.get(platform, 1500)
        fragment_len = (
            read_len
            if layout == "single"
            else max(int(self.gauss(insert_size or 300, 25)), 40)
        )
        seq = self.choice([str, revcomp])(self.fragment(fragment_len)[2])
        if self.random() < 0.08:
            seq = (
                seq[: read_len // 2]
                + self.fragment(max(fragment_len - read_len // 2, 1))[2]
            )
        error_rates = (
            (0.06, 0.06) if read_len == 1500 else (self.rarely(0.015, 0.12), 0.002)
        )
        ends = [seq] if layout == "single" else [seq, revcomp(seq)]
        reads = [
            self.mutate(
                end + (adapter or "").upper() + self.bases(read_len), *error_rates
            )[:read_len]
            for end in ends
        ]
        edge_cases = [
            "",
            "ACGT",
            "A",
            "N" * read_len,
            self.bases(read_len),
            "acg" * 20,
            "T" * 60,
        ]
        return [
            self.rarely(read, read.lower(), read[:12], read[:-3] + ".Ré", *edge_cases)
            for read in reads
        ]

    def quality(self, seq, phred_offset):
        tail_len = self.choice([0, 0, 10, 80])
        return "".join(
            chr(phred_offset + self.randint(0, 20 if len(seq) - i <= tail_len else 41))
            for i in range(len(seq))
        )

    def seq_reads(self):
        for frag_id in self.sample(range(-50, 10**12), 170):
            run = self.rarely(
                self.choice([*RUNS[:9], RUNS[1], RUNS[1], UNLISTED_RUN]),
                RUNS[9],
                share=0.02,
            )
            for mate, seq in enumerate(
                self.rarely(self.molecule(run), ["AC" * 40, "GT" * 30]), 1
            ):
                name = self.choice(["r", f"r/{mate}", "/1", "r/3"])
                qual = self.quality(seq, run[5])
                comment = self.rarely(
                    "1:N:0", None, "1:Y:0", ":Y", "1:y", "a:b:Y", share=0.2
                )
                if self.random() > 0.04:
                    yield frag_id, mate, run[0], name, comment, seq, self.rarely(
                        qual, None, qual + "I"
                    ), self.time()

    def fastq_lines(self):
        for run, chunk_no, count in [
            (run, 0, 40) for run in [*RUNS[:9], UNLISTED_RUN]
        ] + [(RUNS[0], 3, 90)]:
            molecules = [self.molecule(run) for _ in range(count)]
            yield from self.delivery(run, chunk_no, molecules + molecules[:3])
        for run in RUNS[9:]:
            yield from self.delivery(run, 0, [self.molecule(run) for _ in range(8)])

    def delivery(self, run, chunk_no, molecules):
        lines_by_mate = {1: [], 2: []}
        for i, reads in enumerate(molecules):
            name = f"m{self.rarely(i, i - 1, share=0.15)}"
            for mate, seq in enumerate(reads, 1):
                header = f"@{self.rarely(name, 'M', '/1', share=0.02)}"
                header += self.choice([f"/{mate}", " 1:N", "\tµ  ", " ", ""])
                lines = [header, seq, "+", self.quality(seq, run[5])]
                malformed = [
                    lines[1:] + [""],
                    [*lines[:2], "-", lines[3]],
                    [*lines[:3], lines[3] + "@"],
                ]
                lines_by_mate[mate if run[4] == "paired" else 1] += self.rarely(
                    lines, *malformed, share=0.02
                )
        for mate, lines in lines_by_mate.items():
            for i, line in enumerate(lines[: len(lines) - self.choice([0, 1, 6])]):
                row = (
                    run[0],
                    chunk_no,
                    mate,
                    i,
                    line + "\r" * (run[0] == 2),
                    self.time(),
                )
                yield from [row] * self.rarely(1, 0, 2, 2, 2, share=0.02)

    def candidate_hits(self):
        ids = iter(self.sample(range(10**6), 10**4))
        contigs = ["chr1", "chr1", "chr2", "chr1_a_alt", "lost_alt", "no such"]
        for frag_id in range(260):
            run_id = self.choice([1, 1, 1, 2, 7, 7, 8, 99])
            start = self.randrange(5000)
            size = {7: 36, 8: 400}.get(run_id, 100)
            for mate in self.rarely([1, 2], [1], [2], share=0.1):
                is_rev = self.rarely((frag_id + mate) % 2 == 0, True, False, share=0.15)
                pos = start + is_rev * self.randint(120, 280)
                for hit_no in range(self.choice([1, 1, 1, 1, 2, 3, 12])):
                    q_start, q_end = sorted(
                        self.sample([0, 1, size // 4, size // 2, size - 2, size], 2)
                    )
                    q_start, q_end = (
                        (q_start, q_end)
                        if hit_no and self.random() < 0.5
                        else (0, size)
                    )
                    contig = self.choice(contigs) if hit_no else "chr1"
                    ref_start = (
                        pos
                        + q_start
                        + (self.choice([0, 0, 0, 1, 2, 30, 3000]) if hit_no else 0)
                    )
                    score = max(q_end - q_start - self.choice([0, 0, 5, 7, 20, 60]), 1)
                    cigar = self.choice(
                        [f"{size}M"] * 4
                        + [
                            f"9M2D{size - 9}M",
                            f"2S{size - 2}M",
                            f"5M1I5M1D{size - 11}M",
                        ]
                    )
                    placement = (
                        contig,
                        is_rev,
                        ref_start,
                        ref_start + q_end - q_start,
                        q_start,
                        q_end,
                    )
                    anchors = self.randint(0, 3)
                    tandem_score = self.rarely(None, 40, 99, share=0.1)
                    extras = anchors, tandem_score, self.choice([None, 0.0, 0.0, 0.37])
                    nm = total(cigar, "ID") + self.randint(0, 2)
                    label = self.choice([None, hit_no == 0])
                    yield next(
                        ids
                    ), run_id, frag_id, mate, size, *placement, score, cigar, nm, *extras, label

    def record(self, flag, contig, start):
        cigars = ["60M"] * 5 + [
            "8S52M",
            "20M3D30M10S",
            "5H4S20M2I34M",
            "2I30M1D1I27M3H",
            "10M40D50M",
            "3D57M2D",
        ]
        cigar = self.choice(cigars)
        seq = ""
        ref_pos = start
        for size, op in parse_cigar(cigar):
            ref_bases = self.genome[contig][ref_pos : ref_pos + size].ljust(size, "A")
            seq += {
                "M": ref_bases,
                "I": self.bases(size),
                "S": self.choice([ref_bases, self.bases(size)]),
            }.get(op, "")
            ref_pos += size * (op in "MD")
        seq = self.mutate(seq, 0.04)
        xa_entries = [
            f"chr1_a_alt,+{max(start - 249, 1)},60M,1",
            "chr2_b_alt,-380,30M2D30M,4",
            "chr1,-310,5S55M,0",
        ]
        xa_entries += [
            "lost_alt,+3,60M,9",
            "chr1,7,60M,0",
            "chr1,+7,60S,0",
            "",
            "chr1_a_alt,-20,60M,0",
        ]
        tags = [
            self.rarely(
                f"NM:i:{self.randint(0, 6)}", "NM:i:x", "NM:i:", "nm:i:1", share=0.1
            ),
            self.choice(["AS:i:50", "AS:i:60", "AS:i:-3", "ZZ:Z:a:b c"]),
            self.choice(["XS:i:50", "XS:i:0", "NM:i:9"]),
            self.choice(["pa:f:0.5", "pa:f:1.0", "pa:f:low", "RG:Z:a", "RG:Z:old"]),
            *["XA:Z:" + "".join(f"{entry};" for entry in self.choices(xa_entries, k=3))]
            * (self.random() < 0.3),
        ]
        return (
            flag | self.rarely(0, 4, 4, 512, 1024, 16, share=0.15),
            self.rarely(contig, "*", contig.upper()),
            self.rarely(start + 1, 0, share=0.01),
            self.choice([0, 19, 20, 60, 60, 60, 60, 60]),
            self.rarely(
                cigar,
                "*",
                "M",
                "0M60M",
                "30M5S30M",
                "60S",
                "100000001M",
                "9" * 25 + "M",
            ),
            self.choice(["=", "=", "*"]),
            self.randrange(500),
            self.randint(-400, 400),
            self.rarely(seq, "*", seq.lower(), seq[1:], share=0.08),
            self.rarely(self.quality(seq, 33), "*", "II", share=0.08),
            self.rarely(tags, None, []),
        )

    def alignments(self):
        records, prev_fragment = [], self.fragment(400)
        for template_no in range(200):
            run_id = self.choice([1, 1, 1, 1, 1, 2, 3, 99])
            prev_fragment = contig, start, _ = self.rarely(
                self.fragment(400), prev_fragment, ("chr1", 330, ""), share=0.3
            )
            template = [self.record(self.rarely(65, 0, share=0.1), contig, start)]
            mate = self.record(
                145, contig, start + self.rarely(self.randint(200, 280), 0, 900)
            )
            template += [mate] * (template_no % 9 > 0)
            for _ in range(self.choice([0, 0, 1, 2])):
                other_locus = self.choice(
                    [
                        ("chr1_a_alt", self.choice([10, 80, 300, 350])),
                        ("chr2_b_alt", 380),
                        ("chr2", 3965),
                    ]
                )
                template.append(
                    self.record(self.choice([2113, 2129, 321, 2048]), *other_locus)
                )
            records += [
                (run_id, f"t{template_no}", *record)
                for record in template * self.rarely(1, 2, share=0.1)
            ]
        ids = self.sample(range(10**4), len(records))
        return [
            (rec_id, *record, self.rarely(self.time(), START_TIME, share=0.5))
            for rec_id, record in zip(ids, records)
        ]

    def longer_pairs(self):
        """Yield paired 100-base records, some clipped, shifted or strand-flipped to simulate aligner errors."""
        for pair_no in range(70):
            contig, start, _ = self.fragment(720)
            for mate, (flag, ref_start) in enumerate(
                [(65, start), (145, start + self.randint(520, 620))]
            ):
                seq = self.rarely(
                    self.mutate(self.genome[contig][ref_start : ref_start + 100], 0.02),
                    self.bases(100),
                )
                flag, seq = self.rarely((flag, seq), (flag ^ 16, revcomp(seq)))
                pos = self.rarely(ref_start + 1, ref_start + 4, 1, share=0.1)
                placement = (
                    contig,
                    pos,
                    60 * (pair_no < 60),
                    self.rarely("100M", "70M30S"),
                )
                tags = self.choice([None, ["XS:i:45"]])
                yield 10**4 + 2 * pair_no + mate, 9, f"l{pair_no}", flag, *placement, "=", 0, 0, seq, "*", tags, self.time()

    def sam_lines(self):
        headers = [
            "@SQ\tSN:chr2\tLN:4000",
            "@SQ\tLN:5\tSN:chr1\tSN:dot",
            "@SQ\tSN:chr2\tLN:9",
            "@SQ\tSN:other\tLN:x",
        ]
        headers += ["@SQ\tLN:3", "@SQx\tSN:dot", "@SQ\tSN:dot\tLN:1\r", "@PG\tID:é"]
        for shard in [(1, 2), (1, 10), (1, 3), (7, 0)]:
            lines = self.sample(headers, 6)
            for _ in range(40 * (shard != (1, 2))):
                *fields, tags = self.record(0, "chr2", 5)
                fields = [
                    "q",
                    *map(str, fields),
                    *(tags or []),
                    *self.rarely([], ["1A:i:1", "AB:q:1", ""], share=0.3),
                ]
                if self.random() < 0.3:
                    fields[self.choice([1, 3, 4, 7, 8])] = self.choice(
                        ["-5", "+5", "007", "256", "2147483648", "9" * 30, ""]
                    )
                lines.append(
                    "\t".join(self.rarely(fields, fields[:10], [], share=0.1))
                    + self.rarely("", "\r", share=0.2)
                )
            yield from ((*shard, line_no, line) for line_no, line in enumerate(lines))

    def fasta_lines(self):
        chr3 = self.genome["chr3"]
        misjoined = (
            chr3[2000:3500]
            + revcomp(chr3[3500:3750])
            + chr3[3750:5000]
            + self.genome["chr2"][200:900]
        )
        records = [
            misjoined,
            "",
            revcomp(self.mutate(chr3[5000:8400], 0.004, 0.002)),
            "nnNNR" + "acg" * 120,
            "ACGT",
        ]
        records += [
            self.bases(300),
            self.genome["satellite"],
            self.genome["chr1"][1500:3700],
        ]
        for assembly_id, width, line_ending in [
            (1, 60, ""),
            (2, 10**6, "\r"),
            (5, 77, ""),
        ]:
            fasta, qual = ["stray text", ""], []
            for record_no, seq in enumerate(self.sample(records, len(records))):
                fasta += [
                    self.choice(
                        [">same", f">c{record_no} remark  here", f">c{record_no}\t"]
                    )
                ]
                fasta += [
                    seq[start : start + width] for start in range(0, len(seq), width)
                ] + [""] * (record_no % 2)
                scores = [f"{self.randint(0, 93):0{record_no % 4}d}" for _ in seq]
                scores += {2: ["94"], 3: ["1"], 4: ["-1"]}.get(record_no, [])
                score_lines = [
                    " \t"[record_no % 2].join(scores[i : i + 25])
                    for i in range(0, len(scores), 25)
                ]
                qual += [">q", *score_lines] * (record_no < 7)
            for kind, lines in [("fasta", fasta), ("qual", qual * (assembly_id > 1))]:
                yield from (
                    (assembly_id, kind, line_no, line + line_ending)
                    for line_no, line in enumerate(lines)
                )
        yield 8, "fasta", 0, ">nothing"

    def gene_exons(self):
        for contig, offset in [
            ("chr3", 1000),
            ("HLA-XA*01:01", 0),
            ("HLA-XA*02:01", 0),
        ]:
            yield from (
                (contig, offset + start, offset + start + 200, "HLA-XA")
                for start in (100, 400)
            )
        for _ in range(60):
            contig, start, _ = self.fragment(300)
            end = start + self.rarely(
                self.randint(20, 400), 0, -min(start, 9), 20_000, 10**15, share=0.2
            )
            exon = (
                self.rarely(contig, "other"),
                start,
                end,
                self.choice(["g1", "g2", ".", None]),
            )
            yield from [exon] * self.rarely(1, 2)

    def exon_hits(self):
        alleles = [
            "HLA-XA*01:01",
            "HLA-XA*01:02N",
            "HLA-XA*02:10",
            "HLA-XA*02:9",
            "HLA-XA*03",
            "HLA-XA*04:01:02",
        ]
        for donor_id in range(30):
            genotype = self.choices(alleles, k=2)
            for allele in alleles:
                for exon in self.rarely([1, 2, 3, 4], [2, 3], [2, 3], [2], share=0.4):
                    yield donor_id, "HLA-XA", allele, exon, 4, None, None, None, None, None
                    for unitig, source_allele in enumerate(
                        [*genotype, None][: 1 + donor_id % 3]
                    ):
                        cigar = self.rarely(
                            "100M",
                            "60M40S",
                            "50H50M",
                            "30M70S",
                            "40M2I58M",
                            "x",
                            share=0.15,
                        )
                        nm = (
                            self.choice([0, None])
                            if allele == source_allele
                            else self.rarely(self.randint(1, 7), 300)
                        )
                        hit = (
                            self.choice([0, 16]),
                            f"u{unitig}",
                            self.choice([60, 400]),
                            self.choice([1, 5]),
                            cigar,
                            nm,
                        )
                        yield from [
                            (donor_id, "HLA-XA", allele, exon, *hit)
                        ] * self.rarely(1, 0, 2, share=0.1)

    def write(self, path):
        self.make_genome()
        tables = {
            "seq_runs": RUNS,
            "ref_contigs": [
                (7 * i - 3, name, None, len(bases))
                for i, (name, bases) in enumerate(self.genome.items())
            ],
            "ref_tiles": [
                (name, i, seq[i : i + 1000])
                for name, seq in self.genome.items()
                for i in range(0, len(seq), 1000)
            ],
            "alt_placements": [(i, *row) for i, row in enumerate(ALT_PLACEMENTS)],
        }
        pair_generator = SampleGenerator(0)
        pair_generator.genome = self.genome
        extra_rows = {"alignments": list(pair_generator.longer_pairs())}
        for name in SCHEMAS:
            rows = tables.get(name) or list(getattr(self, name)())
            write_table(
                path, name, self.sample(rows, len(rows)) + extra_rows.get(name, [])
            )
