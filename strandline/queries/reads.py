"""Queries on FASTQ text and parsed reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.functions.bases import normalise
from strandline.jobs import reads as jobs
from strandline.operators import batching, merging, reads, seeds, sketches
from strandline.plans.workspace import ensure_min_parallelism, new_temp_path
from strandline.sources.fastq import FILE_KEY, RECORD_KEY, frame_records
from strandline.sources.tables import table, tables
from strandline.sources.text import round_trip_through_files, strip_carriage_return


def _load_reads_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "seq_reads", "seq_runs")


def _load_layout_records(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    lines, runs = tables(spark, data_dir, "fastq_lines", "seq_runs")
    layout_lines = lines.join(runs.where(col("layout") == layout), "run_id", "semi")
    return frame_records(layout_lines.withColumn("line", strip_carriage_return("line")))


def _read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    sequences = ensure_min_parallelism(
        table(spark, data_dir, "seq_reads").select("run_id", "seq")
    )
    return seeds.read_seeds(sequences.withColumn("bases", normalise("seq")), ["run_id"])


def fastq_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all input FASTQ files, load the valid records, and return every record with its status."""
    records = frame_records(
        round_trip_through_files(table(spark, data_dir, "fastq_lines"), FILE_KEY)
    )
    ingested = jobs.ingest(records, output or new_temp_path(spark, "reads"))
    return ingested.select(*RECORD_KEY, "status", "read_name", "remark", "seq", "qual")


def fastq_pair_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the R1 and R2 files of paired-end runs by record number and write the pairs interleaved."""
    pairs = jobs.interleave(
        _load_layout_records(spark, data_dir, "paired"),
        output or new_temp_path(spark, "pairs"),
    )
    return pairs.selectExpr(
        "run_id",
        "chunk_no",
        "record_no",
        "status",
        "first.read_name AS name1",
        "second.read_name AS name2",
        "length(first.seq) AS len1",
        "length(second.seq) AS len2",
        "out_record_no",
    )


def fastq_split_interleaved(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split interleaved files into first mates, second mates and unpaired reads."""
    records = _load_layout_records(spark, data_dir, "interleaved")
    deinterleaved = jobs.split_interleaved(
        records, output or new_temp_path(spark, "split")
    )
    return deinterleaved.select(*RECORD_KEY, "read_name", "end_no", "partner_no")


def shard_reads(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Partition reads into evenly sized, sorted shards, keeping mates in the same shard."""
    sharded = jobs.write_shards(
        table(spark, data_dir, "seq_reads"),
        n_shards,
        output or new_temp_path(spark, "shards"),
    )
    return sharded.select("frag_id", "mate", "shard_no", "shard_pos")


def assign_read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each run's reads deterministically, at batch sizes of 10,000,000 and 10,000 bases."""
    return batching.batches_by_bases(
        table(spark, data_dir, "seq_reads"), [batching.DEFAULT_BATCH_BASES, 10_000]
    )


def batch_reads_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each run's reads deterministically, at batch sizes of 262,144 and 256 fragments."""
    return batching.batches_by_count(
        table(spark, data_dir, "seq_reads"), [batching.DEFAULT_BATCH_FRAGMENTS, 256]
    )


def prepare_reads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop instrument-filtered reads, convert legacy quality encodings, and trim barcodes and low-quality tails."""
    return jobs.prepare(
        *_load_reads_and_runs(spark, data_dir),
        output or new_temp_path(spark, "prepared"),
    ).drop("run_id")


def pair_barcode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fragments by run and by the combined barcode of both mates."""
    return reads.barcode_counts(*_load_reads_and_runs(spark, data_dir))


def trim_adapters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trim each read at the position where its run's adapter sequence starts."""
    trimmed = jobs.trim_adapters(
        *_load_reads_and_runs(spark, data_dir),
        output or new_temp_path(spark, "trimmed"),
    )
    return trimmed.select("frag_id", "mate", "adapter_start", "seq", "qual")


def read_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise read length, ambiguous bases and base quality per run and mate."""
    return reads.quality_report(*_load_reads_and_runs(spark, data_dir))


def merge_overlapping_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping mates into one read with consensus bases and qualities."""
    return jobs.merge_pairs(
        *_load_reads_and_runs(spark, data_dir), output or new_temp_path(spark, "merged")
    ).drop("run_id")


def pair_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged pairs per run, and unmerged pairs for each of the eight failure reasons."""
    return merging.count_outcomes(
        merging.diagnose_pairs(*_load_reads_and_runs(spark, data_dir))
    )


def approx_distinct_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct seed count per run and overall, as a measure of library complexity."""
    return sketches.count_distinct_seeds(_read_seeds(spark, data_dir), "run_id")


def approx_frequent_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-represented seeds in the reads, such as those from adapters and satellite repeats."""
    return sketches.frequent_seeds(_read_seeds(spark, data_dir)).withColumn(
        "seed", seeds.decode_seed()
    )
