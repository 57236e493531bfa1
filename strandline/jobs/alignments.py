"""Jobs that load, validate, repair and export alignments."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
)

from strandline.functions import sam
from strandline.jobs.genes import write_gene_reads
from strandline.operators import (
    alt,
    discordant,
    duplicates,
    rechecking,
    validation,
    variants,
)
from strandline.operators import records as record_ops
from strandline.operators.genes import typed_gene_reads
from strandline.operators.reference import with_alt_flag
from strandline.operators.repairs import apply_repairs, mate_repairs
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import run_concurrently, materialize
from strandline.sources import sam as sam_files
from strandline.sources.bam import read_bam, write_bam
from strandline.sources.fastq import format_record
from strandline.sources.files import scratch_folder
from strandline.sources.text import (
    read_lines,
    round_trip_through_files,
    write_files,
    write_parts,
)

SHARD_KEY = ["job_id", "shard_no"]


def _write_tables(output_path: str, **tables: DataFrame) -> None:
    write_tasks = [
        partial(df.write.parquet, f"{output_path}/{name}", "overwrite")
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def ingest(lines: DataFrame, output: str) -> DataFrame:
    """Parse SAM lines into the `records` (tags as a map keyed by name), `headers` and `quarantine` tables."""
    lines = materialize(lines)
    parsed = sam_files.parse_records(lines)
    _write_tables(
        output,
        records=parsed.where("status = 'ok'")
        .withColumn("tags", sam_files.tag_map())
        .drop("line", "status"),
        headers=lines.where(col("line").startswith("@")),
        quarantine=parsed.where("status != 'ok'").select(
            *lines.columns, col("status").alias("reason")
        ),
    )
    return parsed


def merge_shards(lines: DataFrame, output: str) -> DataFrame:
    """Merge each job's shards into one SAM file, keeping only the first shard's header. Adds `out_line_no`."""
    lines = materialize(lines)
    first_shards = lines.groupBy("job_id").agg(F.min("shard_no").alias("first_shard"))
    output_lines = lines.join(first_shards, "job_id").where(
        "shard_no = first_shard OR NOT startswith(line, '@')"
    )
    numbered, _ = run_concurrently(
        lines.sparkSession,
        partial(
            number_rows,
            output_lines,
            ["job_id"],
            ["shard_no", "line_no"],
            "out_line_no",
        ),
        partial(
            write_files,
            output_lines,
            f"{output}/merged",
            "all.sam",
            ["job_id"],
            ["shard_no", "line_no"],
        ),
    )
    return numbered


def merge_shard_files(spark: SparkSession, paths: list[str], output: str) -> DataFrame:
    """Merge SAM files in file name order. The input files are left in place."""
    lines = read_lines(spark, paths).selectExpr(
        "0L AS job_id", "file AS shard_no", "line_no", "line"
    )
    return merge_shards(lines, output)


def merge_archived_shards(lines: DataFrame, output: str) -> DataFrame:
    """Extract and merge archived shards. The extracted files are deleted only after the merge completes."""
    with scratch_folder(lines.sparkSession, "shards") as shard_dir:
        return merge_shards(
            round_trip_through_files(lines, SHARD_KEY, shard_dir), output
        )


def build_headers(
    runs: DataFrame, contigs: DataFrame, placements: DataFrame, output: str
) -> DataFrame:
    """Write a SAM header for each run with a valid read group. Returns (run_id, line_no, line, error)."""
    validated_runs = sam_files.with_read_group(runs)
    valid_runs = validated_runs.where("error IS NULL")
    sequence_dictionary = number_rows(
        with_alt_flag(contigs, placements), [], ["contig_id"], "line_no"
    )
    contig_lines = sequence_dictionary.select(
        "line_no", sam_files.contig_line().alias("line")
    )
    runs_with_offset = valid_runs.withColumn(
        "line_no", contigs.agg(count("*")).scalar()
    )
    read_groups = runs_with_offset.where("group_line IS NOT NULL").selectExpr(
        "run_id", "line_no", "group_line AS line"
    )
    lines = read_groups.unionByName(
        sam_files.replicate_header(contig_lines, valid_runs, "run_id")
    )
    program_lines = runs_with_offset.select(
        "run_id", col("line_no") + 1, lit(sam_files.PROGRAM_LINE)
    )
    write_parts(
        lines.union(program_lines), f"{output}/headers", ["run_id"], ["line_no"]
    )
    errors = validated_runs.where("error IS NOT NULL").selectExpr(
        "run_id", "0L AS line_no", "error"
    )
    return lines.unionByName(errors, allowMissingColumns=True)


def export_sorted(
    records: DataFrame, contigs: DataFrame, output: str, by_name: bool = False
) -> DataFrame:
    """Write one SAM file per run, sorted by coordinate or query name. Returns the records with `sort_no`."""
    sort_order = record_ops.name_order() if by_name else record_ops.coordinate_order()
    header = sam_files.header_lines(
        with_alt_flag(contigs, None), sorted_by="queryname" if by_name else "coordinate"
    )
    run_headers = sam_files.replicate_header(header, records, "run_id")
    records_with_contig = record_ops.with_contig(records, contigs, "contig_id")
    numbered, _ = run_concurrently(
        records.sparkSession,
        partial(number_rows, records_with_contig, ["run_id"], sort_order, "sort_no"),
        partial(
            sam_files.write_sam,
            records_with_contig,
            run_headers,
            f"{output}/sam",
            sort_order,
            ["run_id"],
        ),
    )
    return numbered


def export_bam(records: DataFrame, contigs: DataFrame, output: str) -> None:
    """Write one BAM file per run under `bam`. Records that cannot be encoded as BAM go to `quarantine`."""
    _write_tables(output, quarantine=write_bam(records, contigs, f"{output}/bam"))


def read_exported_bam(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `export_bam`, including each record's `run_id` and its `record_no` within the run."""
    run_id = (
        regexp_extract("file", r"run_id=(-?[0-9]+)/[^/]*$", 1)
        .cast("long")
        .alias("run_id")
    )
    return read_bam(spark, f"{output}/bam").select(
        run_id, "record_no", *sam.FIELDS, "tags"
    )


def load_bam(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """Load BAM files as an alignment table, assigning `rec_id` in file and record order."""
    numbered = number_rows(
        materialize(read_bam(spark, path)), [], ["file", "record_no"], "rec_id"
    )
    return numbered.select(
        "rec_id", lit(run_id).cast("long").alias("run_id"), *sam.FIELDS, "tags"
    )


def export_reads(
    records: DataFrame, output: str, mates: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Write recovered reads as FASTQ partitioned by run and `bucket`: read1, read2 (in matching order) and unpaired.

    `mates` selects first mates (1), second mates (2) and reads that are neither (0).
    """
    recovered = record_ops.recover_reads(records.where(sam.mate_number().isin(*mates)))
    reads = materialize(
        recovered.withColumn("bucket", expr("if(paired, 'read' || mate, 'unpaired')"))
    )
    fastq_record = format_record("qname", "seq", "qual", expr("'RG:Z:' || read_group"))
    write_parts(
        reads, f"{output}/fastq", ["run_id", "bucket"], ["qname", "mate"], fastq_record
    )
    return reads


def expand_alternatives(
    records: DataFrame, output: str, header: DataFrame | None = None
) -> DataFrame:
    """Write SAM in which each record is followed by its XA entries as secondary records."""
    expanded = materialize(record_ops.expand_alternatives(records))
    sam_files.write_sam(expanded, header, f"{output}/sam", ["rec_id", "hit_no"])
    return expanded


def validate(records: DataFrame, contigs: DataFrame, output: str) -> DataFrame:
    """Validate records and write the `clean`, `quarantine` and `report` tables.

    Returns one row per record and `problem`.
    """
    validated = materialize(validation.with_validation_errors(records, contigs))
    errors = validated.withColumn("problem", explode("problems"))
    _write_tables(
        output,
        clean=validated.where("size(problems) = 0").drop("problems"),
        quarantine=validated.where("size(problems) > 0"),
        report=errors.groupBy("run_id", "problem").count(),
    )
    return errors


def mark_duplicates(records: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Write all `records` with recomputed duplicate flags, and a `report` of the duplicate rate per library."""
    marked = materialize(duplicates.mark_duplicates(records, runs))
    updated_records = marked.withColumn("flag", col("new_flag")).select(
        *records.columns
    )
    _write_tables(
        output, records=updated_records, report=duplicates.duplicate_rates(marked, runs)
    )
    return marked


def repair_mate_fields(records: DataFrame, output: str) -> DataFrame:
    """Write a copy of the table with corrected mate fields to `records`, and return the repairs."""
    repairs = materialize(mate_repairs(records))
    _write_tables(output, records=apply_repairs(records, repairs))
    return repairs


def evaluate_discordant_pairs(
    records: DataFrame, contigs: DataFrame, tiles: DataFrame, output: str
) -> DataFrame:
    """Realign the mates of discordant pairs, and write a `report` of attempted and accepted pairs per run."""
    realigned = materialize(
        discordant.realign_discordant_pairs(records, contigs, tiles)
    )
    pairs = realigned.groupBy(*record_ops.TEMPLATE_KEY).agg(
        bool_or("accepted").alias("accepted")
    )
    report = pairs.groupBy("run_id").agg(
        count("*").alias("n_tried"), count_if("accepted").alias("n_accepted")
    )
    _write_tables(output, report=report)
    return realigned


def recheck_mates(
    records: DataFrame, contigs: DataFrame, tiles: DataFrame, output: str
) -> DataFrame:
    """Rerun the alignment search for mapped mates, and write a `report` of checked and fixed records per run."""
    rechecked = materialize(rechecking.recheck_mates(records, contigs, tiles))
    count_exprs = count("*").alias("n_checked"), expr(
        "count_if(status = 'fixed') AS n_fixed"
    )
    _write_tables(output, report=rechecked.groupBy("run_id").agg(*count_exprs))
    return rechecked


def write_variants(pileup: DataFrame, contigs: DataFrame, output: str) -> DataFrame:
    """Write the result of `pile_up` as TSV, partitioned by sample and sorted in reference order."""
    pileup = materialize(pileup)
    joined = record_ops.with_contig(pileup, contigs, "contig_id")
    tsv_line = concat_ws("\t", *pileup.columns[1:])
    write_parts(
        joined,
        f"{output}/variants",
        ["sample_name"],
        ["contig_id", "pos", *variants.VARIANT],
        tsv_line,
    )
    return pileup


def postprocess_alt(
    records: DataFrame,
    placements: DataFrame,
    output: str,
    header: DataFrame | None = None,
) -> DataFrame:
    """Write all records as SAM with ALT-aware mapping qualities, and the reads of each typed gene as FASTQ.

    Returns the records that have an ALT hit, plus the records generated from them.
    """

    def write_records() -> DataFrame:
        regrouped = materialize(alt.regroup_alt_hits(records, placements))
        merged = alt.merge_regrouped(records, regrouped, placements)
        sam_files.write_sam(merged, header, f"{output}/sam", ["rec_id", "hit_no"])
        return regrouped

    def write_genes() -> None:
        write_gene_reads(
            typed_gene_reads(records, placements, alternatives=True), output
        )

    return run_concurrently(records.sparkSession, write_records, write_genes)[0]
