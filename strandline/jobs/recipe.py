"""End-to-end pipeline from FASTQ to one analysis-ready SAM file per sample."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from strandline.align import mapper
from strandline.functions import sam
from strandline.jobs.genes import write_gene_reads
from strandline.jobs.mapping import (
    INPUT_ORDER,
    IndexSource,
    arrange_reads,
    coordinate_order,
    quarantine,
)
from strandline.operators import alt
from strandline.operators.duplicates import mark_duplicates
from strandline.operators.genes import typed_gene_reads
from strandline.operators.reads import with_adapter_start
from strandline.operators.records import TEMPLATE_KEY, with_contig
from strandline.options import MappingOptions, SeededOptions
from strandline.plans.workspace import run_concurrently, materialize
from strandline.sources import sam as sam_files
from strandline.sources.tables import with_run_columns


@dataclass(frozen=True)
class Recipe:
    """Pipeline configuration: enabled stages and mapping options."""

    options: MappingOptions = SeededOptions()
    layout: str = "paired"
    trim: bool = True
    mark_duplicates: bool = True
    sort: bool = True


def _stage_counts(stage: str, df: DataFrame, **conditions: str) -> DataFrame:
    map_entries = ", ".join(
        f"'{name}', count_if({condition})" for name, condition in conditions.items()
    )
    return df.groupBy("run_id").agg(
        lit(stage).alias("stage"), expr(f"map({map_entries}) AS counts")
    )


def _write_samples(
    records: DataFrame, contigs: DataFrame, runs: DataFrame, output: str, sort: bool
) -> None:
    shared_header = sam_files.header_lines(
        contigs, sorted_by="coordinate" if sort else None
    )
    read_groups = sam_files.read_group_lines(
        sam_files.with_read_group(runs), "sample_name"
    )
    header = sam_files.replicate_header(shared_header, runs, "sample_name").unionByName(
        read_groups
    )
    sort_order = (
        coordinate_order(["rec_id", "hit_no"]) if sort else ["rec_id", "hit_no"]
    )
    # Look up contig_id again: records added for ALT hits are on a different contig than their source record.
    records_with_contig = with_contig(records.drop("contig_id"), contigs, "contig_id")
    sam_files.write_sam(
        records_with_contig,
        header,
        f"{output}/sam",
        sort_order,
        ["sample_name"],
        "aligned.sam",
    )


def _write_genes(mapped: DataFrame, placements: DataFrame, output: str) -> None:
    read_names = mapped.where("line_no = 0 AND mate < 2").select(
        *TEMPLATE_KEY, "read_name"
    )
    gene_reads = typed_gene_reads(mapped, placements, alternatives=True).join(
        read_names, TEMPLATE_KEY
    )
    renamed_reads = gene_reads.withColumn(
        "fastq_name", expr("read_name || substr(fastq_name, length(qname) + 1)")
    )
    write_gene_reads(materialize(renamed_reads), output)


def map_samples(
    records: DataFrame,
    runs: DataFrame,
    index_source: IndexSource,
    placements: DataFrame,
    output: str,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Trim adapters, map reads, mark duplicates, rescore ALT hits and write one SAM file per sample.

    Also writes the reads of each typed gene, the quarantined records and a log of counts per stage and run.
    Returns the final records.
    """
    spark = records.sparkSession

    def prepare_reads() -> tuple[DataFrame, DataFrame]:
        reads, rejected = arrange_reads(records, runs, recipe.layout)
        if recipe.trim:
            reads = with_adapter_start(reads, runs).withColumnRenamed(
                "adapter_start", "usable_len"
            )
        return mapper.prepare(reads, recipe.options), materialize(rejected)

    index, (reads, rejected) = run_concurrently(
        spark, lambda: index_source().verify(), prepare_reads
    )
    # Read names may not be unique, so downstream stages identify a template by its input position.
    id_cols = {
        "rec_id": struct(*INPUT_ORDER),
        "read_name": col("qname"),
        "qname": col("frag_id").cast("string"),
    }
    aligned = with_run_columns(
        mapper.align_prepared(reads, index, recipe.options), runs, "sample_name"
    )
    mapped = materialize(aligned.withColumns(id_cols))

    def postprocess_and_write() -> DataFrame:
        marked = mapped
        if recipe.mark_duplicates:
            updated_records = mark_duplicates(mapped, runs).withColumn(
                "flag", col("new_flag")
            )
            marked = materialize(updated_records.select(*mapped.columns))
        regrouped = materialize(
            alt.regroup_alt_hits(marked, placements, recipe.options.scoring)
        )
        result = materialize(
            alt.merge_regrouped(marked, regrouped, placements).withColumn(
                "qname", col("read_name")
            )
        )
        primary = marked.where("line_no = 0")
        stage_metrics = [
            _stage_counts("quarantine", rejected, records="true"),
            _stage_counts("trim", reads, reads="true", trimmed="read_len < full_len"),
            _stage_counts(
                "map",
                primary,
                mapped=f"flag & {sam.UNMAPPED} = 0",
                proper=f"flag & {sam.PROPER_PAIR} > 0",
            ),
            _stage_counts(
                "duplicates", primary, duplicates=f"flag & {sam.DUPLICATE} > 0"
            ),
            _stage_counts("alt", regrouped, rerated="hit_no = 0", added="hit_no > 0"),
        ]
        metrics = reduce(DataFrame.union, stage_metrics)
        write_log = partial(
            metrics.write.partitionBy("stage").json, f"{output}/log", "overwrite"
        )
        run_concurrently(
            spark,
            partial(_write_samples, result, index.contigs, runs, output, recipe.sort),
            write_log,
        )
        return result

    side_output_tasks = [
        partial(_write_genes, mapped, placements, output),
        partial(quarantine, rejected, output),
    ]
    return run_concurrently(spark, postprocess_and_write, *side_output_tasks)[0]
