import math
import re
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

from tests.models.alignments import (
    is_mapped,
    get_primary_records,
    lift_over,
    read_key,
    span,
    get_tag,
)
from tests.models.common import (
    best_local_score,
    canonical_kmers,
    clip_lengths,
    group_by,
    normalise_bases,
    parse_cigar,
    overlap_length,
    rescore,
    revcomp,
    total,
    is_valid_cigar,
)


def exon_overlap_join(data):
    exons = group_by(
        {
            (*exon[:3], "." if exon.gene is None else exon.gene)
            for exon in data.gene_exons
        },
        lambda e: e[0],
    )
    for record in filter(is_mapped, data.alignments):
        _, start, end, _ = span(record)
        for exon in exons[record.rname]:
            if (overlap := overlap_length(start, end, *exon[1:3])) > 0:
                yield record.rec_id, *exon, overlap, overlap == end - start


def gene_coverage(data):
    depth = defaultdict(Counter)
    for record in get_primary_records(data).values():
        ref_pos, sample = record.pos - 1, data.runs[record.run_id].sample_name
        for size, op in (
            parse_cigar(record.cigar)
            if sample and is_mapped(record) and not record.flag & 512
            else []
        ):
            depth[sample].update(
                (record.rname, position)
                for position in range(ref_pos, ref_pos + size * (op == "M"))
            )
            ref_pos += size * (op in "MD")
    max_pos = max(
        (position for coverage in depth.values() for _, position in coverage), default=0
    )
    for gene, exons in group_by(
        (exon for exon in data.gene_exons if exon.gene is not None), lambda e: e.gene
    ).items():
        size, max_end = 0, Counter()
        for contig, start, end, _ in sorted(exons):
            if end > start:
                size, max_end[contig] = size + max(
                    end - max(start, max_end[contig]), 0
                ), max(max_end[contig], end)
        target = {
            (contig, pos)
            for contig, start, end, _ in exons
            for pos in range(start, min(end, max_pos + 1))
        }
        for sample, coverage in depth.items():
            if target_depths := [
                coverage[position] for position in target if position in coverage
            ]:
                yield sample, gene, size, len(target_depths), max(target_depths), sum(
                    target_depths
                ) / size


def extract_gene_reads(data):
    regions = [
        (gene[1], span(row))
        for row in data.alt_placements
        if is_mapped(row) and (gene := re.match(r"(HLA-[^*]*)\*[0-9]", row.alt_contig))
    ]
    gene_reads = set()
    primary_records = get_primary_records(data)
    for record in filter(is_mapped, data.alignments):
        for locus in [span(record), *(lift_over(data, span(record)) or [])[1:]]:
            genes = (
                gene
                for gene, region in regions
                if region.contig == locus.contig
                and overlap_length(*region[1:3], *locus[1:3]) > 0
            )
            gene_reads |= {(gene, read_key(record)) for gene in genes}
    for gene, key in gene_reads:
        if primary := primary_records.get(key):
            yield gene, *key, f"{primary.qname}/{key[2]}{'-' if primary.flag & 16 else '+'}", primary.seq, primary.qual


def select_gene_sequences(data):
    exons = group_by(
        (exon for exon in data.gene_exons if exon.gene is not None),
        lambda e: (e.contig, e.gene),
    )
    genes_by_contig = group_by(exons, lambda key: key[0])
    for key, records in group_by(
        sorted(filter(is_mapped, data.alignments)), read_key
    ).items():
        scored = [
            (get_tag(record, "AS", int) or 0, span(record), record)
            for record in records
        ]
        for gene in {
            gene for record in records for _, gene in genes_by_contig[record.rname]
        }:
            candidates = [item for item in scored if (item[1].contig, gene) in exons]
            best_score = max(score for score, _, _ in candidates)
            top_hits = [item for item in candidates if item[0] == best_score]
            _, locus, record = top_hits[0]
            overlap = max(
                overlap_length(*locus[1:3], *exon[1:3])
                for exon in exons[locus.contig, gene]
            )
            if overlap >= 30 and all(
                get_tag(other, "XS", int) != best_score for _, _, other in top_hits
            ):
                yield gene, *key, record.rec_id, overlap


def check_align_exons_to_assemblies(data, rows):
    records = {record[:2]: normalise_bases(record.seq) for record in data.fasta()}
    missed = []
    for hits in group_by(rows, lambda row: row[:4]).values():
        scores = sorted((row.score for row in hits), reverse=True)
        assert (
            sorted((row.hit_no, row.score) for row in hits) == list(enumerate(scores))
            and scores[-1] >= 30
        )
    hits_by_key = group_by(
        rows, lambda row: (row[1:4], row.is_rev, (row.assembly_id, row.record_no))
    )
    occurrences = (
        (seq[pos : pos + 19], key)
        for key, seq in records.items()
        for pos in range(len(seq))
    )
    seed_index = group_by(occurrences, lambda occurrence: occurrence[0])
    for exon in {
        row[:3]
        for row in data.gene_exons
        if row[1] < row[2] <= len(data.genome.get(row.contig, ""))
    }:
        forward = data.genome[exon[0]][exon[1] : exon[2]]
        for is_rev, bases in enumerate([forward, revcomp(forward)]):
            seeds = [
                seed
                for pos in range(len(bases) - 18)
                if "N" not in (seed := bases[pos : pos + 19])
            ]
            for key in {
                key
                for seed in seeds
                if len(seed_index.get(seed, [])) <= 500
                for _, key in seed_index.get(seed, [])
            }:
                hits = hits_by_key[exon, is_rev, key]
                assert all(
                    rescore(bases, records[key], row.pos, row.cigar)
                    == (row.score, row.nm)
                    for row in hits
                )
                best_score = max(
                    (row.score - 5 * row.cigar.count("S") for row in hits), default=29
                )
                missed += [exon] * (
                    best_score < len(bases)
                    and best_score < best_local_score(bases, records[key], clip=5)
                )
    assert len(missed) <= math.ceil(0.02 * len({row[:4] for row in rows})), missed


def _count_errors(hit):
    left_clip, right_clip = clip_lengths(hit.cigar)
    right_flank = hit.unitig_len - hit.pos + 1 - total(hit.cigar, "MD")
    return (
        (hit.nm or 0)
        + min(left_clip, max(hit.pos - 1, 0))
        + min(right_clip, max(right_flank, 0))
    )


class _GeneTyper:
    def __init__(self, rows):
        self.rows = rows
        self.hits = [
            row
            for row in rows
            if None not in (row.unitig, row.unitig_len, row.pos)
            and is_valid_cigar(row.cigar)
        ]
        allele_counts = Counter(
            exon for exon, _ in {(row.exon_no, row.allele) for row in rows}
        )
        self.primary = {
            exon
            for exon, count in allele_counts.items()
            if count == max(allele_counts.values())
        }
        self.perfect_exons = defaultdict(set)
        for (allele, exon), hits in group_by(
            self.hits, lambda hit: (hit.allele, hit.exon_no)
        ).items():
            starts = [
                (clip_lengths(hit.cigar)[bool(hit.flag & 16)], hit)
                for hit in hits
                if _count_errors(hit) == 0
            ]
            covered = {
                start + i
                for start, hit in starts
                for i in range(total(hit.cigar, "MI"))
            }
            if len(covered) == max(total(hit.cigar, "MISH") for hit in hits):
                self.perfect_exons[allele].add(exon)
        self.perfect = {
            allele
            for allele, exons in self.perfect_exons.items()
            if exons >= self.primary
        }
        self.weights, self.consistent = Counter(), set()
        primary_exon_hits = [hit for hit in self.hits if hit.exon_no in self.primary]
        for (unitig, _), hits in group_by(
            primary_exon_hits, lambda hit: (hit.unitig, hit.exon_no)
        ).items():
            self.weights[unitig] += max(
                max(1, total(hit.cigar, "MD") - _count_errors(hit)) for hit in hits
            )
            self.consistent |= {
                unitig
                for hit in hits
                if hit.allele in self.perfect and _count_errors(hit) == 0
            }
        self.inconsistent = set(self.weights) - self.consistent
        self.try_perfect = (
            100 * sum(self.weights[name] for name in self.inconsistent)
            < 33 * self.weights.total()
        )

    def genotypes(self, hits):
        """Return the genotypes with the lowest cost on the primary exons.

        Each is a tuple of (primary cost, total cost, number of exons used, allele1, allele2).
        """
        costs = {}
        for exon, exon_hits in group_by(hits, lambda hit: hit.exon_no).items():
            unitigs, max_span = group_by(exon_hits, lambda hit: hit.unitig), max(
                total(hit.cigar, "MD") for hit in exon_hits
            )
            valid_unitigs = [
                group_by(unitig_hits, lambda hit: hit.allele)
                for unitig_hits in unitigs.values()
                if min(map(_count_errors, unitig_hits)) <= 5
                and (
                    (size := max(total(hit.cigar, "MD") for hit in unitig_hits)) >= 50
                    or 5 * size >= 4 * max_span
                )
            ]
            alleles = {hit.allele for hit in exon_hits}
            costs[exon] = {
                allele: [
                    min(map(_count_errors, unitig[allele]), default=255)
                    for unitig in valid_unitigs
                ]
                for allele in alleles
            }

        def exon_cost(exon, a, b):
            pairs = list(zip(costs[exon][a], costs[exon][b]))
            return (
                sum(map(min, pairs))
                if a == b or 0 < sum(x < y for x, y in pairs) < len(pairs)
                else 255
            )

        alleles = sorted(
            set.intersection(*(set(costs.get(exon, ())) for exon in self.primary))
        )
        pairs = combinations_with_replacement(alleles, 2)
        primary_costs = {
            pair: min(255, sum(exon_cost(exon, *pair) for exon in self.primary))
            for pair in pairs
        }
        min_cost = min(primary_costs.values(), default=0)
        secondary_costs = {
            pair: [] for pair, cost in primary_costs.items() if cost == min_cost
        }
        for exon in set(costs) - self.primary:
            pair_costs = {
                pair: exon_cost(exon, *pair)
                for pair in secondary_costs
                if set(pair) <= set(costs[exon])
            }
            for pair in (
                pair_costs if min(pair_costs.values(), default=255) < 255 else []
            ):
                secondary_costs[pair].append(pair_costs[pair])
        return [
            (
                min_cost,
                min(255, min_cost + sum(extra_costs)),
                len(self.primary) + len(extra_costs),
                *pair,
            )
            for pair, extra_costs in secondary_costs.items()
        ]


def _build_gene_typers(data):
    return [
        (key, _GeneTyper(rows))
        for key, rows in group_by(data.exon_hits, lambda row: row[:2]).items()
    ]


def _allele_sort_key(*alleles):
    matches = (re.match("[^:]*:([0-9]+)", allele) for allele in alleles)
    return (
        sum(allele[-1].isupper() for allele in alleles),
        sum(int(m[1]) for m in matches if m),
        *alleles[::-1],
    )


def perfect_alleles(data):
    for key, typer in _build_gene_typers(data):
        for allele in {row.allele for row in typer.rows}:
            exons = typer.perfect_exons[allele]
            primary = typer.primary
            yield *key, allele, len(primary), len(exons & primary), len(
                exons - primary
            ), allele in typer.perfect


def unitig_consistency(data):
    for key, typer in _build_gene_typers(data):
        if typer.weights:
            sizes = (
                sum(typer.weights[name] for name in names)
                for names in (typer.consistent, typer.inconsistent)
            )
            yield *key, *sizes, len(typer.inconsistent), typer.try_perfect


def genotype_primary_exons(data):
    for key, typer in _build_gene_typers(data):
        for rank, call in enumerate(
            sorted(typer.genotypes(typer.hits), key=lambda c: _allele_sort_key(*c[3:])),
            1,
        ):
            yield *key, *call[3:], call[0], rank


def check_genotype_ambiguity(data, rows):
    expected = group_by(genotype_primary_exons(data), lambda row: row[:2])
    actual = group_by(rows, lambda row: row[:2])
    assert expected.keys() == actual.keys() and len({row[:5] for row in rows}) == len(
        rows
    )
    for key, genotypes in expected.items():
        counts = Counter()
        for row in actual[key]:
            counts[row.homozygous, row.total_cost] += row.n_genotypes
        assert counts == Counter(
            (allele1 == allele2, cost) for _, _, allele1, allele2, cost, _ in genotypes
        )


def build_solid_unitigs(sequences, k=31, min_count=2):
    counts = Counter(kmer for seq in sequences for _, kmer in canonical_kmers(seq, k))
    solid = {
        strand: kmer
        for kmer, n in counts.items()
        if n >= min_count
        for strand in (kmer, revcomp(kmer))
    }

    def successors(kmer):
        return [kmer[1:] + base for base in "ACGT" if kmer[1:] + base in solid]

    def extend_path(path):
        while (
            len(next_kmers := successors(path[-1]))
            == 1
            == len(successors(revcomp(next_kmers[0])))
            and solid[next_kmers[0]] in unvisited
        ):
            unvisited.remove(solid[next_kmers[0]])
            path += next_kmers
        return path

    unvisited, unitigs = set(solid.values()), []
    for seed in sorted(unvisited):
        if seed in unvisited:
            unvisited.remove(seed)
            path = extend_path(
                [revcomp(kmer) for kmer in reversed(extend_path([seed]))]
            )
            bases = path[0] + "".join(kmer[-1] for kmer in path[1:])
            unitigs.append(
                (min(bases, revcomp(bases)), sum(counts[solid[kmer]] for kmer in path))
            )
    return [
        (rank, *unitig)
        for rank, unitig in enumerate(sorted(unitigs, key=lambda u: (-len(u[0]), u)), 1)
    ]


def assemble_gene_unitigs(data):
    reads = group_by(
        extract_gene_reads(data), lambda read: (data.runs[read[1]].sample_name, read[0])
    )
    return [
        (*key, *unitig)
        for key in reads
        if key[0]
        for unitig in build_solid_unitigs(read[5] for read in reads[key])
    ]


def genotype_genes(data):
    for key, typer in _build_gene_typers(data):
        mode, calls = "imperfect", typer.genotypes(typer.hits)
        if typer.try_perfect:
            consistent_hits = [
                h
                for h in typer.hits
                if h.allele in typer.perfect and h.unitig not in typer.inconsistent
            ]
            if (
                min(perfect_calls := typer.genotypes(consistent_hits))[:2]
                < min(calls)[:2]
            ):
                mode, calls = "perfect", perfect_calls
        top_calls = [call for call in calls if call[1] <= min(calls)[1] + 1]
        for rank, call in enumerate(
            sorted(top_calls, key=lambda c: (c[1], -c[2], *_allele_sort_key(*c[3:]))), 1
        ):
            yield *key, mode, *call[3:], *call[:3], rank


def check_genotype_from_reads(data, rows):
    keys_with_reads = {
        (data.runs[row[1]].sample_name, row[0]) for row in extract_gene_reads(data)
    }
    for key, calls in group_by(rows, lambda row: (row.sample_name, row.gene)).items():
        assert key in keys_with_reads
        assert sorted(call.rank_no for call in calls) == list(range(1, len(calls) + 1))
        for allele in (
            allele for call in calls for allele in (call.allele1, call.allele2)
        ):
            assert allele in data.contigs and allele.startswith(f"{key[1]}*")
