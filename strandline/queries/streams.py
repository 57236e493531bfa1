"""Queries that replay a table as a file stream and return the resulting output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from strandline.operators.batch_models import BATCH_PAIRS, batch_summaries
from strandline.options import preset
from strandline.plans.workspace import new_temp_path
from strandline.queries.shared import to_alignment_table, build_reference_index
from strandline.sources.tables import table, tables
from strandline.streaming.arrivals import replay
from strandline.streaming.insert_models import InsertModels
from strandline.streaming.tables import (
    CurrentAlignments,
    FastqPairs,
    MappedReads,
    RunYield,
)


def _replay(
    spark: SparkSession, data_dir: str, name: str, time: str, output: str
) -> DataFrame:
    return replay(
        table(spark, data_dir, name), unix_seconds(time), f"{output}/arrivals"
    )


def stream_fastq_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and pair records from an out-of-order stream of paired-end FASTQ lines, and report unpaired records."""
    pairs = FastqPairs(spark, output or new_temp_path(spark, "pairs"))
    runs = table(spark, data_dir, "seq_runs").where("layout = 'paired'")
    lines = _replay(spark, data_dir, "fastq_lines", "written_at", pairs.path)
    pairs.follow(lines.join(runs, "run_id", "semi")).awaitTermination()
    pairs.unpaired().write.mode("overwrite").json(f"{pairs.path}/unpaired")
    return pairs.current()


def stream_align_reads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align a stream of short reads against an index that is built once."""
    mapped = MappedReads(spark, output or new_temp_path(spark, "mapped"))
    options = preset("short", alt_aware=False)
    runs = table(spark, data_dir, "seq_runs").where("platform = 'short'")
    reads = _replay(spark, data_dir, "seq_reads", "called_at", mapped.path).join(
        runs, "run_id", "semi"
    )
    mapped.follow(
        reads, runs, build_reference_index(spark, data_dir, options), options
    ).awaitTermination()
    primary = to_alignment_table(mapped.current().where("line_no = 0"))
    return primary.select(
        "frag_id", "mate", "rname", "is_rev", "pos", "cigar", "score", "nm"
    )


def stream_run_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate each run's hourly yield and base quality from a stream of reads."""
    run_yield = RunYield(spark, output or new_temp_path(spark, "yield"))
    reads = _replay(spark, data_dir, "seq_reads", "called_at", run_yield.path)
    run_yield.follow(reads, table(spark, data_dir, "seq_runs")).awaitTermination()
    return run_yield.current()


def stream_alignment_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one current alignment per read, deduplicating records redelivered by task retries."""
    alignments = CurrentAlignments(spark, output or new_temp_path(spark, "alignments"))
    alignments.follow(
        _replay(spark, data_dir, "alignments", "aligned_at", alignments.path)
    ).awaitTermination()
    return alignments.current()


def stream_insert_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_sizes: Sequence[int] = (BATCH_PAIRS, 28),
) -> DataFrame:
    """Track insert-size models per run and batch, forward-filling the last valid one as batches arrive out of order."""
    models = InsertModels(spark, output or new_temp_path(spark, "insert-models"))
    summaries = batch_summaries(
        *tables(spark, data_dir, "alignments", "ref_contigs"), batch_sizes
    )
    models.follow(
        replay(summaries, col("batch_no"), f"{models.path}/arrivals")
    ).awaitTermination()
    return models.current()
