"""Tests that exercise large-input code paths on small data by lowering the size limits."""

import pytest
from pyspark.sql import functions as F

from strandline.operators import (
    batching,
    genotyping,
    match_lengths,
    multimapping,
    suffixes,
)
from strandline.queries.shared import read_assemblies
from tests.helpers import collect
from tests.models import genes, hits, reads, reference
from tests.models.common import assert_same_rows


def test_batch_assignment_continues_across_range_boundaries(load, sample):
    batches = batching.batches_by_bases(
        load("seq_reads"), [1, 450, 3000], stretch_bases=1000
    )
    assert_same_rows(
        collect(batches), reads.assign_read_batches(sample, [1, 450, 3000])
    )


def test_tied_suffixes_are_ranked_across_tasks(load, sample):
    ranks = suffixes.suffix_ranks(
        load("ref_contigs"), load("ref_tiles"), per_task=1000, look_ahead=4
    )
    ranks_with_contig = ranks.join(load("ref_contigs"), "contig_id").select(
        "rank", "contig", "is_rev", "strand_offset"
    )
    assert_same_rows(
        collect(ranks_with_contig), reference.reference_suffix_order(sample, interval=1)
    )


def test_longest_matches_are_found_across_task_boundaries(spark, load, sample):
    repeats = match_lengths.repeat_histogram(load("ref_tiles"), per_task=2000)
    assert_same_rows(collect(repeats), reference.reference_repeat_histogram(sample))
    fasta = read_assemblies(spark, sample.path)
    assembly_sizes = (
        fasta.records().groupBy("assembly_id").agg(F.sum("seq_len").alias("total"))
    )
    matches = match_lengths.match_histogram(
        fasta.tiles(), fasta.key, assembly_sizes, load("ref_tiles"), per_task=2000
    )
    assert_same_rows(collect(matches), reference.match_length_histogram(sample))


def test_contig_abundance_supports_custom_iteration_count(load, sample):
    abundance = multimapping.estimate_contig_abundance(
        load("candidate_hits"), load("ref_contigs"), iterations=3
    )
    assert_same_rows(collect(abundance), hits.share_multi_hits(sample, iterations=3))


def test_genotypes_are_found_across_allele_blocks(load, sample):
    genotypes = genotyping.genotype_on_primary_exons(
        genotyping.with_hit_metrics(load("exon_hits")), block_size=2
    )
    assert_same_rows(collect(genotypes), genes.genotype_primary_exons(sample))
