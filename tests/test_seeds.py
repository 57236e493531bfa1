"""Tests comparing seed hits, filtered to match endpoints, with a naive search."""

from collections import Counter

import pytest

from strandline.align import seeding
from strandline.operators import seeds
from strandline.operators.reads import READ_KEY, prepare_search_reads
from strandline.sources.tables import table
from tests.helpers import collect
from tests.models.common import assert_same_rows, canonical_kmers, normalise_bases


@pytest.mark.parametrize("k, n_read_seeds", [(12, None), (19, 1), (29, None)])
def test_match_endpoints_bound_hit_runs_after_excluding_frequent_seeds(
    load, sample, k, n_read_seeds
):
    ref_seeds = seeds.tile_seeds(load("ref_tiles"), k)
    frequent_seeds = seeds.expand_reverse_complements(
        ref_seeds.groupBy("seed").count().where("count > 5"), k
    ).checkpoint()
    read_seeds = seeds.read_seeds(
        prepare_search_reads(load("seq_reads")), [*READ_KEY, "read_len"], k
    )
    endpoints = seeds.filter_match_endpoints(
        seeds.seed_hits(
            read_seeds,
            seeds.exclude_seeds(ref_seeds, frequent_seeds, k),
            k,
            n_read_seeds,
        )
    )

    counts = Counter(
        kmer
        for bases in sample.genome.values()
        for _, kmer in canonical_kmers(bases, k)
    )
    hits = {
        (read[:2], contig, is_rev, len(read.seq) - k - start if is_rev else start, pos)
        for read in sample.seq_reads
        for start, kmer in canonical_kmers(read.seq, k)
        if counts[kmer] <= 5
        for contig, pos, is_rev in sample.occurrences(
            normalise_bases(read.seq[start : start + k]), k
        )
    }
    flagged_hits = [
        (
            *read,
            *strand,
            q,
            pos,
            (read, *strand, q - 1, pos - 1) not in hits,
            (read, *strand, q + 1, pos + 1) not in hits,
        )
        for read, *strand, q, pos in hits
    ]
    actual = collect(
        endpoints.select(*READ_KEY, "contig", "is_rev", "q", "pos", "opens", "closes")
    )
    assert_same_rows(actual, [row for row in flagged_hits if any(row[-2:])])


def test_index_tracks_repetitive_seeds(index, sample):
    counts = Counter(
        kmer for bases in sample.genome.values() for _, kmer in canonical_kmers(bases)
    )
    actual = collect(
        index.repetitive.select(
            seeds.decode_seed().alias("text"), "occurrences", "copy_no"
        )
    )
    expected = [
        (kmer, n, copy_no)
        for kmer, n in counts.items()
        if n > seeds.MAX_OCCURRENCES
        for copy_no in range(n)
    ]
    assert_same_rows(actual, expected)
    assert (
        index.n_repetitive == len(expected) > 0
        and index.seeds.count() == counts.total()
    )


def test_bucketed_seed_join_shuffles_only_reads(spark, index, sample, capsys):
    session = spark.newSession()
    for name, value in seeding.BUCKET_JOIN_SETTINGS.items():
        session.conf.set(name, value)
    reads = table(session, sample.path, "seq_reads")
    reads = reads.selectExpr(
        "frag_id AS read_id", "seq AS bases", "length(seq) AS read_len"
    )
    seeding.join_bucketed_seeds(reads, index).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
