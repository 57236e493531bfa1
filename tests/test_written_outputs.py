"""Tests for the files that jobs write to their output directories."""

from collections import Counter

import pytest

from strandline.align.index import Index
from strandline.operators.validation import with_validation_errors
from strandline.sources.sam import read_sam
from tests.helpers import (
    data_files,
    read_output_json,
    read_output_lines,
    read_output_fastx,
    read_output_sam,
    read_output_table,
)
from tests.models import alignments as models
from tests.models.common import group_by, normalise_bases, revcomp


def test_ingest_writes_valid_records_and_quarantines_invalid_ones(run, sample):
    output = run("fastq_ingest").output
    assert Counter(row.seq for row in read_output_table(output / "reads")) == Counter(
        record.seq for record in sample.valid()
    )
    quarantine = read_output_table(output / "quarantine")
    assert Counter(row.reason for row in quarantine) == Counter(
        r.status for r in sample.records if r.status != "ok"
    )
    assert all(len(row.lines) == 4 for row in quarantine)


def test_interleaved_files_alternate_mates(run, sample):
    rows, output = run("fastq_pair_files")
    expected = [
        record.seq
        for mates in sample.pairs()
        if mates[0][:2] == (1, 3)
        for record in mates
    ]
    assert [
        seq
        for _, seq, _ in read_output_fastx(output / "interleaved/run_id=1/chunk_no=3")
    ] == expected
    assert {row.status for row in read_output_table(output / "quarantine")} == {
        "only_1",
        "only_2",
        "name_mismatch",
    }


def test_split_mate_files_are_in_matching_order(run, sample):
    fastq_dir = (
        run("fastq_split_interleaved").output / "fastq/run_id=5/chunk_no=0/mate=1"
    )
    first, second = (
        [seq for _, seq, _ in read_output_fastx(fastq_dir / f"end_no={end}")]
        for end in (1, 2)
    )
    assert list(zip(first, second)) == [
        (a.seq, b[0].seq) for a, *b in sample.adjacent() if b
    ]


def test_each_shard_is_one_sorted_file(run, sample):
    rows, output = run("shard_reads")
    reads_by_key = {read[:2]: read for read in sample.seq_reads}
    for shard_no, shard_rows in group_by(
        sorted(rows), lambda row: row.shard_no
    ).items():
        shard_dir, shard_reads = output / f"shards/shard_no={shard_no}", [
            reads_by_key[row[:2]] for row in shard_rows
        ]
        assert len(data_files(shard_dir)) == 1
        expected = [
            (read.seq, read.qual if len(read.qual or "") == len(read.seq) else None)
            for read in shard_reads
        ]
        assert [read[1:] for read in read_output_fastx(shard_dir)] == expected


@pytest.mark.parametrize("query", ["prepare_reads", "trim_adapters"])
def test_cleaned_reads_are_written_and_reported(run, query):
    rows, output = run(query)
    written = Counter(read[1:] for read in read_output_fastx(output / "fastq"))
    assert written == Counter(
        (row.seq, row.qual) for row in rows if row.seq is not None
    )
    assert sum(line["n_reads"] for line in read_output_json(output / "report")) == len(
        rows
    )


def test_merged_and_unmerged_pairs_are_written_separately(run):
    rows, output = run("merge_overlapping_pairs")
    outcome_counts = Counter(row.outcome for row in rows)
    assert [read[1] for read in read_output_fastx(output / "fastq/kind=merged")] == [
        row.seq for row in sorted(rows) if row.seq
    ]
    assert len(read_output_fastx(output / "fastq/kind=unmerged")) == 2 * (
        len(rows) - outcome_counts["merged"]
    )
    assert {
        line["outcome"]: line["count"] for line in read_output_json(output / "report")
    } == outcome_counts


def test_fasta_qual_to_fastq_preserves_input_order(run):
    rows, output = run("fasta_qual_to_fastq")
    assert read_output_fastx(output / "fastq") == [
        (r.header[1:], r.seq, r.qual) for r in sorted(rows) if r.status == "ok"
    ]
    assert {row.status for row in read_output_table(output / "quarantine")} == {
        "no_qual",
        "bad_value",
        "length_mismatch",
    }


def test_reference_sets_are_written_as_fasta(run, sample):
    output = run("compose_reference_sets").output
    records = [
        text.split("\n")
        for text in "\n".join(read_output_lines(output / "fasta/set_name=full")).split(
            ">"
        )[1:]
    ]
    assert [(name, "".join(lines)) for name, *lines in records] == list(
        sample.stored.items()
    )
    alt_contigs = {
        line.split("\t")[0]
        for line in read_output_lines(output / "alt/set_name=with_alt")
    }
    assert alt_contigs == {"chr1_a_alt", "chr2_b_alt", "lost_alt"}


def test_single_assembly_can_be_loaded_from_stored_index(spark, run, sample):
    index = Index.load(spark, str(run("build_reference_index").output)).only(
        assembly_id=2
    )
    stored_bases = "".join(
        tile.bases for tile in index.tiles.orderBy("contig_id", "tile_start").collect()
    )
    assert stored_bases == "".join(
        normalise_bases(record.seq)
        for record in sample.fasta()
        if record.assembly_id == 2
    )


def test_sampled_suffixes_are_stored_by_rank(run):
    rows, output = run("reference_suffix_order")
    assert read_output_table(output / "order") == sorted(rows)


def test_shards_are_merged_into_one_file_per_job(run):
    rows, output = run("merge_sam_shards")
    for job_id, job_rows in group_by(sorted(rows), lambda row: row.job_id).items():
        job_dir = output / f"merged/job_id={job_id}"
        assert [path.name for path in data_files(job_dir)] == ["all.sam"]
        assert read_output_lines(job_dir) == [row.line for row in job_rows]


def test_ingested_tags_are_keyed_by_name(run):
    rows, output = run("sam_ingest")
    tags_by_record = {
        row[:3]: dict(row.tags) for row in read_output_table(output / "records")
    }
    assert all(
        int(tags_by_record[row[:3]]["NM"]["value"]) == row.nm
        for row in rows
        if row.nm is not None
    )
    assert len(tags_by_record) + len(read_output_table(output / "quarantine")) == len(
        rows
    )
    assert all(
        row.line.startswith("@") for row in read_output_table(output / "headers")
    )


def test_headers_end_with_program_line(run):
    rows, output = run("sam_header_build")
    *lines, program_line = read_output_lines(output / "headers/run_id=1")
    assert lines == [
        row.line for row in sorted(rows) if row.run_id == 1
    ] and program_line.startswith("@PG")
    assert not (output / "headers/run_id=4").exists()


def test_sorted_export_writes_header_first(run, sample):
    rows, output = run("sam_sorted_export")
    lines = read_output_lines(output / "sam/run_id=1")
    assert [line[:3] for line in lines[: len(sample.contigs) + 2]] == [
        "@HD",
        *["@SQ"] * len(sample.contigs),
        "@PG",
    ]
    run_rows = sorted(
        (row for row in rows if row.run_id == 1), key=lambda row: row.sort_no
    )
    assert lines[len(sample.contigs) + 2 :] == [row.line for row in run_rows]


def test_sam_to_fastq_writes_mates_in_matching_order(run):
    fastq_dir = run("sam_to_fastq").output / "fastq/run_id=1"
    first, second = (
        [
            header.split()[0]
            for header, _, _ in read_output_fastx(fastq_dir / f"bucket=read{n}")
        ]
        for n in (1, 2)
    )
    assert first == second != []


def test_alternative_records_are_written_after_source_record(run):
    rows, output = run("expand_alternative_hits")
    assert [record[:11] for record in read_output_sam(output / "sam")[1]] == [
        row[2:13] for row in sorted(rows)
    ]


def test_validation_splits_records_into_clean_and_quarantine(run, sample):
    rows, output = run("validate_alignments")
    invalid_ids = {row.rec_id for row in rows}
    assert {
        row.rec_id for row in read_output_table(output / "quarantine")
    } == invalid_ids
    assert len(read_output_table(output / "clean")) == len(sample.alignments) - len(
        invalid_ids
    )
    assert sum(row.count for row in read_output_table(output / "report")) == len(rows)


def test_duplicate_flags_are_stored_and_reported_per_library(run):
    rows, output = run("mark_duplicates")
    assert {r.rec_id: r.flag for r in read_output_table(output / "records")} == {
        row.rec_id: row.new_flag for row in rows
    }
    libraries = {
        (row.library_name, row.run_id) for row in read_output_table(output / "report")
    }
    assert libraries == {("lib1", None), (None, 3), (None, 9), (None, 99)}


def test_fixed_mates_are_reported_per_run(run):
    rows, output = run("recheck_mapped_mates")
    assert {row.status for row in rows} == {"absent", "fixed", "confirmed", "rival"}
    assert read_output_table(output / "report") == [
        (9, len(rows), sum(row.status == "fixed" for row in rows))
    ]


def test_every_record_is_written_to_bam_or_quarantined(run, sample):
    rows, output = run("bam_round_trip")
    assert len(rows) + len(read_output_table(output / "quarantine")) == len(
        sample.alignments
    )
    assert data_files(output / "bam") == sorted(
        {output / f"bam/run_id={r.run_id}/all.bam" for r in sample.alignments}
    )


def test_alt_processing_writes_every_record(run, sample):
    rows, output = run("alt_postprocess")
    changed_rows = {row[:2]: row for row in rows}
    keys = sorted(
        {(record.rec_id, 0) for record in sample.alignments} | set(changed_rows)
    )
    written = dict(zip(keys, read_output_sam(output / "sam")[1], strict=True))
    mapq_adjustments = {
        row[0]: row for row in models.alt_adjust_primary_quality(sample)
    }
    for record in sample.alignments:
        actual = written[record.rec_id, 0]
        if (
            record.rec_id in mapq_adjustments
            and mapq_adjustments[record.rec_id][-1] is not None
        ):
            assert (actual.mapq, models.get_tag(actual, "om", int)) == (0, record.mapq)
        elif (
            record.rec_id not in mapq_adjustments
            and (record.rec_id, 0) not in changed_rows
        ):
            assert actual == (*record[2:13], record.tags or [])
    for rec_id, hit_no in changed_rows:
        added = written[rec_id, hit_no]
        source = written[rec_id, 0]
        assert added.seq == (
            revcomp(source.seq) if (added.flag ^ source.flag) & 16 else source.seq
        )
    assert any(
        models.get_tag(record, "lt") for record in written.values()
    ) and read_output_fastx(output / "genes")


@pytest.mark.parametrize("query", ["learn_hit_confidence", "learn_base_error_rates"])
def test_models_are_saved_with_a_report(run, query):
    output = run(query).output
    [report] = read_output_json(output / "report")
    assert data_files(output / "model") and report["log_loss"] > 0


def assert_coordinate_sorted(records, contigs):
    sort_keys = [
        (0, contigs[r.rname].contig_id, r.pos) if r.rname != "*" else (1,)
        for r in records
    ]
    assert sort_keys == sorted(sort_keys)
