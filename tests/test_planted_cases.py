"""Known-answer tests on synthetic input for operators that have no fixed expected result on real data."""

from pyspark.sql.functions import col, lit, spark_partition_id

from strandline.jobs.alignments import export_reads
from strandline.operators import (
    assembly,
    batching,
    genotyping,
    learning,
    merging,
    pairing,
)
from strandline.operators.inserts import build_fixed_insert_size_model
from strandline.operators.reference import with_alt_flag
from strandline.sources.tables import SCHEMAS
from tests.helpers import collect
from tests.models.common import group_by, revcomp
from tests.sample_data import SampleGenerator


def test_diagnose_pairs_detects_each_merge_failure_reason(spark, load):
    generator = SampleGenerator(5)
    a, b, c, d = (generator.bases(60) for _ in range(4))
    mutated = "".join(
        revcomp(base) if i in (15, 30, 45) else base for i, base in enumerate(b)
    )
    cases = {
        "merged": (a + b, b + c),
        "low_score": ("A" * 80, "C" * 80),
        "left_overhang": (b + c, a + b + c),
        "right_overhang": (a + b + c, b + d[:10]),
        "second_best": (b + a + c + b, b + d + d + d),
        "gapped": (a + b, b[:30] + b[31:] + c),
        "inconsistent": (b, b),
        "tandem": (a + "ACGGT" * 4, "ACGGT" * 4 + c),
        "errors": (a + b, mutated + c),
    }
    rows = [
        (1, outcome, mate, seq, "I" * len(seq))
        for outcome, (first, second) in cases.items()
        for mate, seq in ((1, first), (2, revcomp(second)))
    ]
    reads = spark.createDataFrame(
        rows, "run_id long, frag_id string, mate int, seq string, qual string"
    )
    actual = collect(merging.diagnose_pairs(reads, load("seq_runs")))
    assert {row.frag_id: row.outcome for row in actual} == {
        outcome: outcome for outcome in cases
    }


def test_mate_breaks_tie_between_hits(spark, load):
    placements = [(1, 1, False, 1000), (2, 2, True, 9000), (3, 2, True, 1200)]
    rows = [
        (
            hit_id,
            1,
            1,
            mate,
            100,
            "chr1",
            is_rev,
            pos,
            pos + 100,
            0,
            100,
            100,
            "100M",
            0,
            1,
            None,
            None,
            None,
        )
        for hit_id, mate, is_rev, pos in placements
    ]
    hits = with_alt_flag(spark.createDataFrame(rows, SCHEMAS["candidate_hits"]), None)
    selected = sorted(
        collect(
            pairing.select_mate_hits(
                hits, build_fixed_insert_size_model(load("seq_runs"), lit(300))
            )
        )
    )
    assert [(r.hit_id, r.proper, r.single_mapq, r.mapq) for r in selected] == [
        (1, True, 60, 60),
        (3, True, 0, 40),
    ]


def test_true_genotype_is_called_from_reads_with_errors(spark, load, sample):
    generator = SampleGenerator(7)
    alleles = ("HLA-XA*01:01", "HLA-XA*02:01")
    genotypes_by_donor = {"mixed": alleles, "pure": (alleles[1], alleles[1])}
    rows = [
        (
            donor,
            "HLA-XA",
            generator.choice([str, revcomp])(
                generator.mutate(sample.genome[allele][start : start + 100], 0.003)
            ),
        )
        for donor, genotype in genotypes_by_donor.items()
        for allele in genotype
        for start in range(0, 601, 5)
    ]
    unitigs = assembly.assemble(
        spark.createDataFrame(rows, "donor_id string, gene string, seq string")
    )
    exons = assembly.allele_exons(
        load("gene_exons"), load("ref_contigs"), load("ref_tiles")
    )
    calls = collect(
        genotyping.call_genotypes(
            genotyping.with_hit_metrics(assembly.align_exons(exons, unitigs))
        )
    )
    assert {
        call.donor_id: (call.allele1, call.allele2)
        for call in calls
        if call.rank_no == 1
    } == genotypes_by_donor


def test_labels_do_not_leak_into_features(load):
    hits = with_alt_flag(load("candidate_hits"), load("alt_placements"))
    flipped_hits = hits.withColumn("is_origin", ~col("is_origin"))
    expected, actual = (
        sorted(collect(learning.hit_features(df).drop("label")))
        for df in (hits, flipped_hits)
    )
    assert expected == actual


def test_repartition_keeps_mates_colocated_and_sorted(load, sample):
    repartitioned = batching.repartition_fragments(
        load("seq_reads"), ["frag_id"], partitions=3, sort=True
    )
    partitions = group_by(
        collect(repartitioned.select(spark_partition_id(), "frag_id", "mate")),
        lambda row: row[0],
    ).values()
    assert len(partitions) == 3 and all(rows == sorted(rows) for rows in partitions)
    assert sum(len({row.frag_id for row in rows}) for rows in partitions) == len(
        {r.frag_id for r in sample.seq_reads}
    )


def test_export_reads_filters_by_mate_number(load, tmp_path):
    reads = collect(export_reads(load("alignments"), str(tmp_path), mates=[2]))
    assert {(read.mate, read.bucket) for read in reads} == {(2, "unpaired")}
