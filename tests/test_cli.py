"""End-to-end CLI tests, from synthetic FASTA and FASTQ input to SAM output."""

import gzip

import pytest

from strandline.cli import main
from tests.helpers import (
    data_files,
    read_output_lines,
    read_output_fastx,
    read_output_sam,
    read_output_table,
)
from tests.models.alignments import get_tag
from tests.models.common import revcomp
from tests.sample_data import ALT_PLACEMENTS

STARTS = [5000, 1100, 3000, 3000]


@pytest.fixture(scope="module")
def files(spark, sample, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("cli")
    chr3 = sample.genome["chr3"]
    (work_dir / "ref.fa").write_text(
        "".join(f">{name} text\n{bases}\n" for name, bases in sample.stored.items())
    )
    (work_dir / "ref.alt").write_text(
        "@CO\tmade up\n"
        + "".join("{}\t{}\t{}\t{}\t255\t{}\n".format(*row) for row in ALT_PLACEMENTS)
    )
    for mate, orient in ((1, str), (2, revcomp)):
        fastq = "".join(
            f"@p{n}/{mate}\n{orient(chr3[start : start + 160])[:100]}\n+\n{'I' * 100}\n"
            for n, start in enumerate(STARTS)
        )
        (work_dir / f"r{mate}.fq.gz").write_bytes(gzip.compress(fastq.encode()))
    return work_dir


@pytest.fixture(scope="module")
def command(files):
    def run(command_line, output):
        main(
            [
                "--master",
                "local[*]",
                *command_line.replace("~", f"{files}/").split(),
                "--output",
                str(files / output),
            ]
        )
        return files / output

    return run


@pytest.fixture(scope="module")
def aligned(command):
    command("index ~ref.fa --alt ~ref.alt", "index")
    options = r"--insert-size 160 20 --read-group @RG\tID:x --set rescue_mates=false --score mismatch=3"
    return command(
        f"align ~r1.fq.gz ~r2.fq.gz --index ~index --partitions 2 --merge {options}",
        "aligned",
    )


def test_align_writes_shards_and_merged_file(aligned):
    header, records = read_output_sam(aligned / "merged")
    assert len(data_files(aligned / "shards")) == 2 and {
        "@RG\tID:x",
        "@SQ\tSN:lost_alt\tLN:400\tAH:*",
    } <= set(header)
    expected = [
        (f"p{n}", flag, start + offset)
        for n, start in enumerate(STARTS)
        for flag, offset in ((99, 1), (147, 61))
    ]
    assert [(record.qname, record.flag, record.pos) for record in records] == expected


def test_merge_sam_is_idempotent(command, aligned):
    first, second = (
        read_output_lines(command("merge-sam ~aligned/shards/*/*", "joined"))
        for _ in range(2)
    )
    assert first == second and sorted(first) == sorted(
        read_output_lines(aligned / "merged")
    )


def test_expands_alternative_hits_into_records(command, aligned):
    header, expanded = read_output_sam(
        command("expand-hits ~aligned/merged", "expanded") / "sam"
    )
    _, processed = read_output_sam(
        command("process-alt ~aligned/merged --alt ~ref.alt", "processed") / "sam"
    )
    assert header == read_output_sam(aligned / "merged")[0]
    for records, flag_bit in ((expanded, 256), (processed, 2048)):
        assert ("p1", "HLA-XA*01:01", 101) in {
            (r.qname, r.rname, r.pos) for r in records if r.flag & flag_bit
        }
    assert "chr3,1100,1200,+;" in {get_tag(record, "lt") for record in processed}


def test_remap_from_bam_preserves_positions(command, aligned):
    command("to-bam ~aligned/merged --index ~index", "packed")
    _, remapped = read_output_sam(
        command("remap ~packed/bam --index ~index --insert-size 160 20", "remapped")
        / "sam"
    )
    assert sorted(record[:4] for record in remapped) == sorted(
        record[:4] for record in read_output_sam(aligned / "merged")[1]
    )


def test_recipe_runs_on_single_end_reads_without_sorting(command, index_path):
    _, records = read_output_sam(
        command(f"recipe ~r1.fq.gz --index {index_path} --no-sort", "recipe") / "sam"
    )
    assert [(record.pos - 1, record.flag) for record in records] == list(
        zip(STARTS, [0, 0, 0, 1024])
    )


def test_merges_overlapping_mates(command, sample):
    merged = read_output_fastx(
        command("merge-pairs ~r1.fq.gz ~r2.fq.gz --write merged", "overlaps") / "fastq"
    )
    assert [seq for _, seq, _ in merged] == [
        sample.genome["chr3"][start : start + 160] for start in STARTS
    ]


def test_reports_exact_matches_for_fasta_input(command, files, sample, index_path):
    (files / "probe.fa").write_text(f">probe\n{sample.genome['chr3'][4000:4030]}\n")
    report = read_output_lines(
        command(f"matches ~probe.fa --index {index_path}", "matches")
    )
    assert report == ["SQ\tprobe\t30", "EM\t0\t30\t1\tchr3:+4001", "//"]


def test_query_writes_result_table(command, sample):
    result = read_output_table(
        command(f"query mapping_summary {sample.path}", "summary") / "result"
    )
    assert sum(row.n_records for row in result) == len(sample.alignments)


@pytest.mark.parametrize(
    "mistake",
    ["--index ~nowhere", "--set colour=1", "--read-group ID:x", "--partitions -1"],
)
def test_invalid_arguments_exit_with_usage_error(command, index_path, mistake):
    with pytest.raises(SystemExit):
        command(f"align ~r1.fq.gz --index {index_path} {mistake}", "refused")
