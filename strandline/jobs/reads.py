"""Jobs that ingest, restructure and clean read files."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit, struct

from strandline.functions.quality import usable_qual
from strandline.operators import batching, merging, seeding
from strandline.operators import reads as read_ops
from strandline.operators.matches import ExactMatches
from strandline.operators.reads import READ_KEY
from strandline.operators.seeds import StoredSeeds
from strandline.plans.ordering import with_prefix_aggregates
from strandline.plans.workspace import run_concurrently, materialize, parallelism
from strandline.sources import fastq
from strandline.sources.fasta import Fasta, join_qualities
from strandline.sources.files import HadoopFolder
from strandline.sources.text import write_parts

log = logging.getLogger(__name__)

_CHUNK_KEY = ["run_id", "chunk_no"]


def _format_fastq_record() -> Column:
    return fastq.format_record("read_name", "seq", "qual", "remark")


def _write_report(report: DataFrame, output: str) -> None:
    report.write.mode("overwrite").json(f"{output}/report")


def ingest(records: DataFrame, output: str) -> DataFrame:
    """Load parsed FASTQ records into the `reads` table, routing invalid records to `quarantine`.

    Both tables are partitioned by source file, and each file overwrites only its own partition. Loads are
    therefore idempotent, reloading a corrected file clears its quarantined rows, and other files are unaffected.
    """
    spark, records = records.sparkSession, materialize(records)

    def overwrite_partitions(df: DataFrame, table: str) -> None:
        if HadoopFolder(spark, output).glob(f"{table}/run_id=*"):
            existing_keys = (
                spark.read.schema(df.schema)
                .parquet(f"{output}/{table}")
                .select(fastq.FILE_KEY)
            )
            # Dynamic overwrite skips partitions with no incoming rows, so clear those of reloaded files explicitly.
            stale_keys = existing_keys.intersect(
                records.select(fastq.FILE_KEY)
            ).subtract(df.select(fastq.FILE_KEY))
            for row in materialize(stale_keys).toLocalIterator():
                partition_path = "/".join(
                    f"{key}={value}" for key, value in row.asDict().items()
                )
                df.drop(*fastq.FILE_KEY).limit(0).write.parquet(
                    f"{output}/{table}/{partition_path}", "overwrite"
                )
        rebalanced = df.hint("rebalance", parallelism(spark), *fastq.FILE_KEY)
        rebalanced.write.option("partitionOverwriteMode", "dynamic").parquet(
            f"{output}/{table}", "overwrite", fastq.FILE_KEY
        )

    tables = {
        "reads": fastq.valid_records(records),
        "quarantine": fastq.invalid_records(records),
    }
    run_concurrently(
        spark,
        *[partial(overwrite_partitions, df, table) for table, df in tables.items()],
    )
    return records


def _warn_of_short_files(records: DataFrame) -> None:
    count_exprs = [
        expr(f"max(if(mate = {mate}, record_no + 1, 0)) AS records{mate}")
        for mate in (1, 2)
    ]
    mismatched_chunks = (
        records.groupBy(*_CHUNK_KEY).agg(*count_exprs).where("records1 != records2")
    )
    n_chunks, example = mismatched_chunks.agg(count("*"), F.min(struct("*"))).first()
    if n_chunks:
        log.warning(
            "one mate file is shorter than the other in %d chunks, such as %s",
            n_chunks,
            example.asDict(),
        )


def interleave(records: DataFrame, output: str) -> DataFrame:
    """Join mate files on record number and write each chunk's pairs as interleaved FASTQ. Adds `out_record_no`."""
    records = materialize(records)
    joined = read_ops.join_mate_files(fastq.valid_records(records))
    output_counts = {"written": expr("if(status = 'paired', 2, 0)")}
    numbered = with_prefix_aggregates(
        joined, _CHUNK_KEY, ["record_no"], output_counts, dense=True
    )
    pairs = materialize(
        numbered.selectExpr(
            *joined.columns, "if(status = 'paired', written, NULL) AS out_record_no"
        )
    )
    paired, rejected = (
        read_ops.explode_mates(pairs.where(f"status {op} 'paired'"))
        for op in ("=", "!=")
    )
    run_concurrently(
        records.sparkSession,
        partial(
            write_parts,
            paired,
            f"{output}/interleaved",
            _CHUNK_KEY,
            ["record_no", "mate"],
            _format_fastq_record(),
        ),
        partial(rejected.write.parquet, f"{output}/quarantine", "overwrite"),
        partial(_warn_of_short_files, records),
    )
    return pairs


def split_interleaved(records: DataFrame, output: str) -> DataFrame:
    """Deinterleave each file into `end_no` partitions: first mates (1), second mates (2) and singletons (0)."""
    paired = materialize(
        read_ops.pair_interleaved(materialize(fastq.valid_records(records)))
    )
    write_parts(
        paired,
        f"{output}/fastq",
        [*fastq.FILE_KEY, "end_no"],
        ["record_no"],
        _format_fastq_record(),
    )
    return paired


def write_shards(reads: DataFrame, n_shards: int, output: str) -> DataFrame:
    """Write `n_shards` evenly sized, sorted FASTQ files, keeping mates in the same shard."""
    sharded = materialize(batching.shard(reads, n_shards))
    sorted_reads = sharded.repartitionById(n_shards, "shard_no").sortWithinPartitions(
        "shard_no", "shard_pos"
    )
    formatted = sorted_reads.withColumn("qual", usable_qual()).select(
        "shard_no", _format_fastq_record().alias("value")
    )
    formatted.write.partitionBy("shard_no").mode("overwrite").text(f"{output}/shards")
    return sharded


def prepare(
    reads: DataFrame, runs: DataFrame, output: str, trim_quality: int = 15
) -> DataFrame:
    """Write reads that pass preprocessing, with barcodes in the FASTQ comment, and report losses per run."""
    prepared = materialize(read_ops.prepare(reads, runs, trim_quality))
    fastq_record = fastq.format_record(
        "read_name", "seq", "qual", expr("'BC:Z:' || nullif(barcode, '')")
    )
    run_concurrently(
        reads.sparkSession,
        partial(
            write_parts,
            prepared.where("status = 'ok'"),
            f"{output}/fastq",
            [],
            ["run_id", *READ_KEY],
            fastq_record,
        ),
        partial(_write_report, read_ops.preparation_report(prepared), output),
    )
    return prepared


def trim_adapters(reads: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Trim adapter read-through, write the reads as FASTQ and report the number trimmed per run."""
    trimmed = materialize(read_ops.trim_adapters(reads, runs))
    report = trimmed.groupBy("run_id").agg(
        count("*").alias("n_reads"), count("adapter_start").alias("n_trimmed")
    )
    run_concurrently(
        reads.sparkSession,
        partial(
            write_parts,
            trimmed,
            f"{output}/fastq",
            [],
            ["run_id", *READ_KEY],
            _format_fastq_record(),
        ),
        partial(_write_report, report, output),
    )
    return trimmed


def merge_pairs(
    reads: DataFrame, runs: DataFrame, output: str, output_kind: str = "both"
) -> DataFrame:
    """Merge overlapping mates and report counts per outcome.

    `output_kind` selects what to write: 'merged' reads, 'unmerged' pairs or 'both'.
    """
    if output_kind not in ("merged", "unmerged", "both"):
        raise ValueError("write must be 'merged', 'unmerged' or 'both'")
    pairs = materialize(merging.merge_pairs(reads, runs))
    merge_results = pairs.selectExpr(
        "frag_id",
        "if(outcome = 'merged', 'merged', 'unmerged') AS kind",
        "struct(seq, qual) AS joined",
    )
    output_reads = (
        read_ops.with_standard_qual(reads, runs)
        .join(
            (
                merge_results
                if output_kind == "both"
                else merge_results.where(col("kind") == output_kind)
            ),
            "frag_id",
        )
        .where("kind = 'unmerged' OR mate = 1")
        .withColumns(
            {name: coalesce(f"joined.{name}", name) for name in ["seq", "qual"]}
        )
    )
    run_concurrently(
        reads.sparkSession,
        partial(
            write_parts,
            output_reads,
            f"{output}/fastq",
            ["kind"],
            READ_KEY,
            _format_fastq_record(),
        ),
        partial(_write_report, pairs.groupBy("outcome").count(), output),
    )
    return pairs


def report_matches(
    reads: DataFrame,
    contigs: DataFrame,
    tiles: DataFrame,
    output: str,
    min_len: int = 17,
    stored_seeds: StoredSeeds | None = None,
) -> DataFrame:
    """Write each read's name, length and super-maximal exact matches (SMEMs) as text, and return the matches."""
    report = materialize(
        seeding.match_report(
            ExactMatches.search(reads, tiles, min_len, stored=stored_seeds), contigs
        )
    )
    write_parts(
        seeding.match_report_text(report, reads), f"{output}/report", [], READ_KEY
    )
    return report


def fasta_to_fastq(
    sequences: Fasta, qualities: Fasta, join_keys: list[str], output: str
) -> DataFrame:
    """Join FASTA records to their decimal quality scores and write FASTQ, quarantining mismatched records."""
    joined = materialize(join_qualities(sequences, qualities, join_keys))
    fastq_record = concat_ws("\n", "header", "seq", lit("+"), "qual")
    run_concurrently(
        joined.sparkSession,
        partial(
            write_parts,
            joined.where("status = 'ok'"),
            f"{output}/fastq",
            join_keys,
            ["record_no"],
            fastq_record,
        ),
        partial(
            joined.where("status != 'ok'").write.parquet,
            f"{output}/quarantine",
            "overwrite",
        ),
    )
    return joined
