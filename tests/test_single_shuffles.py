"""Tests that seeds and single-end read hits are shuffled only once. All sequences are synthetic."""

from collections import Counter

from strandline.align import segments
from strandline.align.index import Index
from strandline.operators import seed_runs, seeds
from tests.helpers import collect, measure_shuffle_rows
from tests.models.alignments import get_tag
from tests.models.common import revcomp
from tests.planted import create_reference_tables
from tests.sample_data import SampleGenerator

GENERATOR = SampleGenerator(71)
REPEAT_UNIT = GENERATOR.bases(100)
N_COPIES = 60
REPEAT_FAMILY = "".join(GENERATOR.bases(200) + REPEAT_UNIT for _ in range(N_COPIES))


def test_index_build_shuffles_runs_once(spark, tmp_path):
    contigs, tiles = create_reference_tables(spark, {"main": REPEAT_FAMILY})
    n_runs = seed_runs.pack_tile_runs(tiles, ["contig"], 19).count()
    _, shuffle_sizes = measure_shuffle_rows(
        spark, lambda: Index.of_reference(contigs, tiles, None, str(tmp_path))
    )
    assert [size for size in shuffle_sizes if size >= n_runs] == [n_runs]


def test_frequent_seed_counts_are_exact_with_reduced_lane_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "N_LANES", 64)
    bases = REPEAT_FAMILY + revcomp(REPEAT_UNIT[:50])
    index = Index.of_reference(
        *create_reference_tables(spark, {"main": bases}),
        None,
        str(tmp_path),
        max_occurrences=N_COPIES
    )
    counts = Counter(
        min(kmer, revcomp(kmer))
        for kmer in (bases[pos : pos + 19] for pos in range(len(bases) - 18))
    )
    expected = sorted((kmer, n) for kmer, n in counts.items() if n > N_COPIES)
    assert (
        sorted(
            collect(
                index.frequent.select(seeds.decode_seed().alias("text"), "occurrences")
            )
        )
        == expected
    )
    assert (
        index.copies.count() == 32 * (N_COPIES + 1)
        and index.seeds.count() == counts.total()
    )
