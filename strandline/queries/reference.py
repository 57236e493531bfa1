"""Queries on the reference genome and on draft assemblies."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strandline.jobs import reference as jobs
from strandline.jobs.reads import fasta_to_fastq
from strandline.jobs.seed_store import SeedStore
from strandline.operators import match_lengths, reference, suffixes
from strandline.operators.seeds import decode_seed
from strandline.plans.workspace import materialize, new_temp_path
from strandline.queries.shared import read_assemblies, assembly_lines
from strandline.sources.fasta import Fasta
from strandline.sources.tables import table, tables
from strandline.sources.text import round_trip_through_files, strip_carriage_return


def build_reference_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a searchable index of each assembly and return contig metadata from the stored tables."""
    index = jobs.index_assemblies(
        read_assemblies(spark, data_dir), output or new_temp_path(spark, "index")
    )
    return jobs.describe_index(index).selectExpr(
        "assembly_id",
        "contig_id AS record_no",
        "contig",
        "nvl(anno, '(null)') AS anno",
        "contig_len",
        "base_offset",
        "n_holes",
        "n_seeds",
        "n_unique_seeds",
    )


def fasta_qual_to_fastq(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine FASTA and QUAL files into FASTQ for the assemblies that have both."""
    lines = table(spark, data_dir, "fasta_lines")
    file_key = ["assembly_id", "file_kind"]
    ids_with_qual = lines.where("file_kind = 'qual'").select("assembly_id").distinct()
    parsed = Fasta.parse(
        round_trip_through_files(lines.join(ids_with_qual, "assembly_id"), file_key),
        file_key,
    )
    fasta_and_qual = [
        replace(parsed, lines=parsed.lines.where(col("file_kind") == kind))
        for kind in ("fasta", "qual")
    ]
    return fasta_to_fastq(
        *fasta_and_qual, ["assembly_id"], output or new_temp_path(spark, "fastq")
    )


def compose_reference_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reference with and without alternate loci, decoys and gene alleles, and list each set's contigs."""
    inputs = tables(spark, data_dir, "ref_contigs", "ref_tiles", "alt_placements")
    set_contigs = jobs.write_reference_sets(
        *inputs, output or new_temp_path(spark, "sets")
    )
    return set_contigs.select(
        "set_name",
        "contig",
        "kind",
        "contig_no",
        "base_offset",
        "n_ambiguous",
        "is_alt",
    )


def ambiguity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and other runs of ambiguous bases in the reference."""
    contigs, tiles = tables(spark, data_dir, "ref_contigs", "ref_tiles")
    runs = reference.ambiguity_runs(tiles)
    runs_with_offsets = runs.join(reference.with_offsets(contigs), "contig")
    return runs_with_offsets.selectExpr(
        *runs.columns, "base_offset + run_start AS global_start"
    )


def fetch_exon_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference sequence of each exon on both strands."""
    exons, contigs, tiles = tables(
        spark, data_dir, "gene_exons", "ref_contigs", "ref_tiles"
    )
    return reference.interval_sequences(
        exons, ("exon_start", "exon_end"), contigs, tiles
    )


def seed_index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the primary assembly's seeds, upsert those of ALT contigs and decoys, and return the changes."""
    contigs, tiles, placements = tables(
        spark, data_dir, "ref_contigs", "ref_tiles", "alt_placements"
    )
    flagged_contigs = reference.with_alt_flag(contigs, placements)
    is_alt_or_decoy = expr("is_alt OR endswith(contig, '_decoy')")
    store = SeedStore(spark, output or new_temp_path(spark, "seeds"))
    store.merge(flagged_contigs.where(~is_alt_or_decoy), tiles, version=0)
    store.merge(flagged_contigs.where(is_alt_or_decoy), tiles, version=1)
    changed_seeds = store.totals(version=1).join(contigs, "contig_id")
    return changed_seeds.select(
        decode_seed().alias("seed"),
        expr("if(n_before = 0, 'inserted', 'updated') AS action"),
        "n_before",
        "n_after",
        col("contig").alias("first_contig"),
        col("pos").alias("first_start"),
    )


def reference_repeat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reference bases by longest covering repeat, which indicates the read length needed to map uniquely."""
    histogram = match_lengths.repeat_histogram(table(spark, data_dir, "ref_tiles"))
    return histogram.withColumnRenamed("length", "repeat_len")


def match_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each assembly's bases by the length of the longest exact reference match covering them."""
    lines = assembly_lines(spark, data_dir).withColumn(
        "line", strip_carriage_return("line")
    )
    fasta = Fasta.parse(lines, ["assembly_id"])
    assembly_sizes = (
        fasta.records().groupBy("assembly_id").agg(F.sum("seq_len").alias("total"))
    )
    histogram = match_lengths.match_histogram(
        fasta.tiles(), fasta.key, assembly_sizes, table(spark, data_dir, "ref_tiles")
    )
    return histogram.withColumnRenamed("length", "match_len")


def reference_suffix_order(
    spark: SparkSession, data_dir: str, output: str | None = None, interval: int = 32
) -> DataFrame:
    """Write and return the suffix array of both reference strands, sampled at every `interval`-th rank."""
    contigs, tiles = tables(spark, data_dir, "ref_contigs", "ref_tiles")
    sampled = suffixes.suffix_ranks(contigs, tiles, interval=interval).join(
        contigs, "contig_id"
    )
    suffix_array = materialize(
        sampled.selectExpr("rank AS suffix_rank", "contig", "is_rev", "strand_offset")
    )
    suffix_array.orderBy("suffix_rank").write.mode("overwrite").parquet(
        f"{output or new_temp_path(spark, 'suffixes')}/order"
    )
    return suffix_array
