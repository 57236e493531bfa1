"""Helpers for streaming Parquet files from a directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strandline.sources.files import HadoopFolder
from strandline.sources.tables import SCHEMAS


def _read_file_stream(
    spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive under `path`, using the declared schema of `table`."""
    return _read_file_stream(spark, path, SCHEMAS[table], files_per_batch)


def replay(
    df: DataFrame, partition_key: Column, path: str, n_batches: int = 3
) -> DataFrame:
    """Replay stored rows as a stream of about `n_batches` micro-batches, for a backfill.

    Rows are partitioned by `partition_key` (e.g. event time in seconds) modulo `n_batches`, so every batch
    mixes early and late rows. An interrupted backfill resumes from the files it has already staged.
    """
    folder = HadoopFolder(df.sparkSession, path)
    if not folder.has("_SUCCESS"):
        df.withColumn("delivery", pmod(partition_key, lit(n_batches))).write.parquet(
            path, "overwrite", ["delivery"]
        )
    return _read_file_stream(
        df.sparkSession,
        path,
        df.schema,
        max(-(-len(folder.glob("*/*.parquet")) // n_batches), 1),
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch.

    The query triggers every `interval`. Without one, it processes all available files and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{path}/progress"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
