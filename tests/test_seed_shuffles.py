"""Tests that seeds are shuffled as packed runs rather than one row per base. All sequences are synthetic."""

import pytest

from strandline.align.index import Index
from strandline.jobs.seed_store import SeedStore
from tests.helpers import collect, data_files, measure_shuffle_rows
from tests.planted import create_reference_tables, mutate_bases
from tests.sample_data import SampleGenerator

BASES = SampleGenerator(41).bases(30_000)
STARTS = range(0, len(BASES), 100)
ROW_THRESHOLD = len(BASES) / 3


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (start, 1, mutate_bases(BASES[start : start + 100], 40)) for start in STARTS
    ]
    reads = spark.createDataFrame(rows, "frag_id long, mate int, seq string")
    return reads, *create_reference_tables(spark, {"main": BASES, "added": BASES[:30]})


def test_index_build_shuffles_packed_runs(spark, tables, tmp_path):
    index, shuffle_sizes = measure_shuffle_rows(
        spark, lambda: Index.of_reference(*tables[1:], None, str(tmp_path))
    )
    assert (
        index.seeds.count() == len(BASES) - 18 + 12
        and len(data_files(tmp_path / "ordinary")) == index.n_buckets
    )
    assert 0 < max(shuffle_sizes) < ROW_THRESHOLD


def test_merge_shuffles_only_runs_and_affected_stored_seeds(spark, tables, tmp_path):
    (_, contigs, tiles), store = tables, SeedStore(spark, str(tmp_path))
    _, initial_sizes = measure_shuffle_rows(
        spark, lambda: store.merge(contigs.where("contig = 'main'"), tiles)
    )
    _, incremental_sizes = measure_shuffle_rows(
        spark, lambda: store.merge(contigs, tiles)
    )
    assert sorted(row[1:] for row in collect(store.totals(version=1))) == [
        (1, 2, 0, pos) for pos in range(12)
    ]
    assert 0 < max(initial_sizes) < ROW_THRESHOLD and 0 < max(incremental_sizes) < 100
