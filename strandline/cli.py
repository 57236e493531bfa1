"""Command-line interface: `python -m strandline <command> --help`."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from strandline.align.index import Index
from strandline.jobs import alignments, mapping, reads, recipe, reference
from strandline.operators.seeds import MAX_OCCURRENCES, SEED_LEN
from strandline.options import PRESETS, InsertSize, MappingOptions, preset
from strandline.plans.workspace import materialize
from strandline.queries import catalog
from strandline.session import create_session
from strandline.sources import fastq, sam
from strandline.sources.tables import SCHEMAS, empty_table


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_mapping_options(arguments: argparse.Namespace) -> MappingOptions:
    options = preset(arguments.preset, **dict(arguments.set))
    if arguments.insert_size:
        options = replace(options, insert_size=InsertSize(*arguments.insert_size))
    return replace(options, scoring=options.scoring.changed(**dict(arguments.score)))


def _build_run_sheet(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    names = ["read_group", "qual_offset", "adapter", "sample_name"]
    return mapping.single_run(
        spark, **{name: getattr(arguments, name) for name in names if name in arguments}
    )


def _load_reads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    records = fastq.valid_records(mapping.read_inputs(spark, paths)[0])
    return materialize(records.withColumn("frag_id", struct("chunk_no", "record_no")))


def _run_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a reference given as FASTA."""
    seed_options = arguments.seed_len, arguments.max_occurrences, arguments.piece_keys
    reference.index_files(
        spark, arguments.fasta, arguments.output, arguments.alt, *seed_options
    )


def _run_add_contigs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add the new contigs of a FASTA file to the index in the output folder, without rebuilding it."""
    reference.add_files(spark, arguments.fasta, arguments.output, arguments.alt)


def _run_align(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Map FASTQ or FASTA files and write SAM."""
    output = mapping.Output(
        arguments.output,
        arguments.partitions,
        arguments.sort,
        arguments.merge,
        arguments.header,
    )
    input_options = {
        name: getattr(arguments, name)
        for name in ["interleaved", "read_group", "qual_offset"]
    }
    mapping.map_files(
        spark,
        arguments.index,
        arguments.inputs,
        output,
        _build_mapping_options(arguments),
        **input_options,
    )


def _run_recipe(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Trim, map, mark duplicates, process ALT hits and sort one sample."""
    index = Index.load(spark, arguments.index, verify=False)
    records, layout = mapping.read_inputs(
        spark, arguments.inputs, arguments.interleaved
    )
    empty_placements = empty_table(spark, SCHEMAS["alt_placements"])
    placements = materialize(
        sam.read_placements(spark, arguments.alt) if arguments.alt else empty_placements
    )
    stages = recipe.Recipe(
        _build_mapping_options(arguments),
        layout,
        bool(arguments.adapter),
        arguments.duplicates,
        arguments.sort,
    )
    recipe.map_samples(
        records,
        _build_run_sheet(spark, arguments),
        lambda: index,
        placements,
        arguments.output,
        stages,
    )


def _run_matches(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report the super-maximal exact matches of reads."""
    index = Index.load(spark, arguments.index)
    (tiles, seeds), sequences = index.by_name(), _load_reads(spark, arguments.inputs)
    reads.report_matches(
        sequences, index.contigs, tiles, arguments.output, arguments.min_len, seeds
    )


def _run_merge_pairs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the overlapping mates of two FASTQ files."""
    reads.merge_pairs(
        _load_reads(spark, arguments.inputs),
        _build_run_sheet(spark, arguments),
        arguments.output,
        arguments.write,
    )


def _run_merge_sam(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Join SAM files into one with the first one's header."""
    alignments.merge_shard_files(spark, arguments.inputs, arguments.output)


def _run_expand_hits(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn the XA tags of SAM files into secondary records."""
    header = sam.read_header(spark, arguments.inputs)
    alignments.expand_alternatives(
        sam.read_sam(spark, arguments.inputs), arguments.output, header
    )


def _run_process_alt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Re-rate the ALT hits of SAM files and extract the reads of typed genes."""
    records = sam.read_sam(spark, arguments.inputs)
    header = sam.read_header(spark, arguments.inputs)
    placements = materialize(sam.read_placements(spark, arguments.alt))
    alignments.postprocess_alt(
        materialize(records), placements, arguments.output, header
    )


def _run_to_bam(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn SAM files into one BAM file over the contigs of an index."""
    records = sam.read_sam(spark, arguments.inputs)
    index = Index.load(spark, arguments.index, verify=False)
    alignments.export_bam(records, index.contigs, arguments.output)


def _run_remap(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recover the reads of a BAM file, or a folder of them, and map them afresh."""
    records = alignments.load_bam(spark, arguments.bam)
    options = _build_mapping_options(arguments)
    load_index = partial(Index.load, spark, arguments.index)
    mapping.remap(
        records,
        _build_run_sheet(spark, arguments),
        load_index,
        arguments.output,
        options,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query over a folder of Parquet tables and store its result."""
    query = catalog.all_queries()[arguments.name]
    result = query(
        spark,
        arguments.data_dir,
        *([arguments.output] if catalog.writes_files(query) else []),
    )
    result.write.mode("overwrite").parquet(f"{arguments.output}/result")


def _add_mapping_arguments(
    command: argparse.ArgumentParser, from_fastq: bool = True
) -> None:
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    command.add_argument("--index", required=True)
    command.add_argument(
        "--preset",
        choices=PRESETS,
        default="short",
        help="the kind of read; picks the algorithm",
    )
    command.add_argument(
        "--set",
        help="change an option of the preset, such as all_hits=true",
        **setting_kwargs,
    )
    command.add_argument(
        "--score", help="change the scoring, such as mismatch=6", **setting_kwargs
    )
    command.add_argument(
        "--insert-size",
        type=json.loads,
        nargs="+",
        metavar="N",
        help="mean [std [high [low]]]",
    )
    command.add_argument(
        "--read-group", help=r"a header line such as '@RG\tID:a\tSM:b'"
    )
    if from_fastq:
        command.add_argument(
            "--interleaved",
            action="store_true",
            help="adjacent reads of equal name are mates",
        )
        command.add_argument("--qual-offset", type=int, choices=[33, 64], default=33)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strandline", description="Map DNA reads and process alignments on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, with_inputs: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("--output", required=True, help="the folder to write into")
        if with_inputs:
            command.add_argument("inputs", nargs="+")
        return command

    command = add_command("index", _run_index, with_inputs=False)
    command.add_argument("fasta")
    command.add_argument("--alt", help="SAM text that places the ALT contigs")
    command.add_argument("--seed-len", type=int, default=SEED_LEN)
    command.add_argument(
        "--max-occurrences",
        type=int,
        default=MAX_OCCURRENCES,
        help="of a seed that is followed",
    )
    command.add_argument(
        "--piece-keys",
        action="store_true",
        help="also store what the legacy preset looks up",
    )

    command = add_command("add-contigs", _run_add_contigs, with_inputs=False)
    command.add_argument("fasta")
    command.add_argument("--alt", help="SAM text that places the ALT contigs")

    command = add_command("align", _run_align)
    _add_mapping_arguments(command)
    command.add_argument("--partitions", type=int, default=0)
    command.add_argument("--sort", choices=["input", "coordinate"], default="input")
    command.add_argument(
        "--merge", action="store_true", help="also write one merged file"
    )
    command.add_argument(
        "--header", action="append", default=[], help="a further header line"
    )

    command = add_command("recipe", _run_recipe)
    _add_mapping_arguments(command)
    command.add_argument("--alt", help="SAM text that places the ALT contigs")
    command.add_argument("--adapter", help="trim this adapter")
    command.add_argument("--sample-name", default="sample")
    command.add_argument(
        "--duplicates",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="mark duplicates",
    )
    command.add_argument("--sort", action=argparse.BooleanOptionalAction, default=True)

    command = add_command("matches", _run_matches)
    command.add_argument("--index", required=True)
    command.add_argument("--min-len", type=int, default=17)

    command = add_command("merge-pairs", _run_merge_pairs)
    command.add_argument(
        "--write", choices=["merged", "unmerged", "both"], default="both"
    )
    command.add_argument("--qual-offset", type=int, choices=[33, 64], default=33)

    add_command("merge-sam", _run_merge_sam)
    add_command("expand-hits", _run_expand_hits)
    add_command("process-alt", _run_process_alt).add_argument("--alt", required=True)
    add_command("to-bam", _run_to_bam).add_argument("--index", required=True)

    command = add_command("remap", _run_remap, with_inputs=False)
    command.add_argument("bam")
    _add_mapping_arguments(command, from_fastq=False)

    command = add_command("query", _query, with_inputs=False)
    command.add_argument("name", choices=catalog.all_queries(), metavar="name")
    command.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        spark_conf = dict(setting.split("=", 1) for setting in arguments.conf)
        arguments.run(create_session(arguments.master, spark_conf), arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
