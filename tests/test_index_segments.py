"""Tests for incrementally adding contigs to a persisted index and querying it."""

import shutil

import pytest
from strandline.align.index import Index
from strandline.jobs.reference import add_files, index_files
from strandline.options import preset
from tests.helpers import collect, data_files, read_output_table
from tests.models.alignments import get_tag
from tests.planted import FAMILY, FLANKS, UNIQUE, UNIT, create_reference_tables

# With max_occurrences=5, UNIT is frequent in the initial build, and FAMILY only after the second contig is added.
GENOME = {
    "first": UNIQUE[:3000]
    + "".join(
        UNIT + flank + FAMILY[: 100 * (n < 4)] for n, flank in enumerate(FLANKS[:7])
    ),
    "second": UNIQUE[3000:5000]
    + "".join(FAMILY + flank + UNIT for flank in FLANKS[7:10]),
    "third": UNIQUE[5000:6000] + FAMILY + UNIQUE[:50],
}


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in data_files(directory)}


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Return an index built one contig at a time, its directory, and the file mtimes of the initial build."""
    (contigs_df, tiles_df), index_dir = create_reference_tables(
        spark, GENOME
    ), tmp_path_factory.mktemp("grown")
    first_contig_df = contigs_df.where("contig = 'first'")
    index = Index.of_reference(
        first_contig_df,
        tiles_df,
        None,
        str(index_dir),
        max_occurrences=5,
        piece_keys=True,
    )
    initial_mtimes = get_modification_times(index_dir)
    index.with_contigs(contigs_df.where("contig != 'third'"), tiles_df)
    return index.with_contigs(contigs_df, tiles_df), index_dir, initial_mtimes


def test_incremental_index_matches_full_rebuild(spark, grown, tmp_path):
    index = grown[0].verify()
    tables = create_reference_tables(spark, GENOME)
    rebuilt = Index.of_reference(
        *tables, None, str(tmp_path), max_occurrences=5, piece_keys=True
    )
    for name in (
        "contigs",
        "tiles",
        "pages",
        "ordinary",
        "frequent",
        "seeds",
        "piece_keys",
    ):
        expected_df = getattr(rebuilt, name)
        assert sorted(
            collect(getattr(index, name).select(expected_df.columns))
        ) == sorted(collect(expected_df)), name
    repetitive_rows = [
        sorted(collect(build.repetitive.select("seed", "copy_no", "occurrences")))
        for build in (index, rebuilt)
    ]
    assert (
        repetitive_rows[0] == repetitive_rows[1]
        and index.n_repetitive == rebuilt.n_repetitive
    )


def test_adding_contigs_writes_only_new_seeds_and_is_idempotent(spark, grown):
    index, index_dir, initial_mtimes = grown
    mtimes = get_modification_times(index_dir)
    assert initial_mtimes.items() <= mtimes.items()
    [last_segment] = index_dir.glob("added/*/2")
    assert (
        len(read_output_table(last_segment / "ordinary"))
        + len(read_output_table(last_segment / "copies"))
        == len(GENOME["third"]) - 18
    )
    assert (
        len(index.with_contigs(*create_reference_tables(spark, GENOME)).segments) == 3
        and get_modification_times(index_dir) == mtimes
    )


def test_ignores_incomplete_and_stale_segments(spark, grown, tmp_path):
    index_dir, (contigs_df, tiles_df) = shutil.copytree(
        grown[1], tmp_path / "index"
    ), create_reference_tables(spark, GENOME)
    incomplete_dir = shutil.copytree(
        grown[1],
        tmp_path / "stopped",
        ignore=lambda directory, names: names * directory.endswith("/2"),
    )
    assert Index.load(spark, str(incomplete_dir)).contigs.count() == 2
    assert (
        Index.of_reference(
            contigs_df.where("contig = 'third'"), tiles_df, None, str(index_dir), None
        ).contigs.count()
        == 1
    )


def test_add_files_appends_only_new_contigs(spark, tmp_path):
    (tmp_path / "base.fa").write_text(f">a\n{UNIQUE[:300]}\n")
    (tmp_path / "more.fa").write_text(
        f">b decoy\n{UNIQUE[300:500]}\n>a\nACGT\n>b\nAC\n>c\n{UNIQUE[500:600]}\n"
    )
    index_files(spark, str(tmp_path / "base.fa"), str(tmp_path / "index"))
    index = add_files(spark, str(tmp_path / "more.fa"), str(tmp_path / "index"))
    expected = [(0, "a", None, 300), (1, "b", "decoy", 200), (2, "c", None, 100)]
    assert [row[:4] for row in sorted(collect(index.contigs))] == expected
