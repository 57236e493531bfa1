"""Parquet directories bucketed and sorted by a key, so that joins on that key shuffle only the other side.

Spark tracks bucketing only in its catalog. A directory is registered as an external table just
long enough to write or open it; dropping the table leaves the files intact.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from strandline.plans.workspace import COMPRESSION, new_temp_path
from strandline.sources.files import HadoopFolder

# Parquet v2 delta-encodes integers, which keeps sorted columns compact.
_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": COMPRESSION}
# Config for `planned_with`: each task reads one whole bucket, even if no join or aggregation requires it.
FORCE_BUCKETED_SCAN = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


class BucketLayout(NamedTuple):
    keys: Sequence[str]
    order: Sequence[str] = ()
    presort: bool = False
    """Presort by the first `order` column. Much faster for numeric columns, but uses twice the memory."""


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"strandline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, layout: BucketLayout, n_buckets: int
) -> None:
    """Overwrite `path` with one sorted file per bucket."""
    df = df.repartition(n_buckets, *layout.keys)
    if layout.presort:
        # The writer's sort compares whole rows unless they are presorted. A single numeric key uses radix sort.
        # The always-true filter stops the optimizer from eliminating this sort as redundant.
        df = df.sortWithinPartitions(layout.order[0]).where(
            monotonically_increasing_id() >= 0
        )
    writer = df.write.bucketBy(n_buckets, *layout.keys)
    if layout.order:
        writer = writer.sortBy(*layout.order)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=HadoopFolder(df.sparkSession, path).path,
            **_PARQUET_OPTIONS,
        )


def read_bucketed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    layout: BucketLayout,
    n_buckets: int,
) -> DataFrame:
    """Read directories sharing a file system and layout as one table. A task reads its bucket's file from each."""
    first_path, *other_paths = [HadoopFolder(spark, path).path for path in paths]
    root = os.path.commonprefix([first_path, *other_paths]).rpartition("/")[0]
    glob_alternatives = ",".join(
        path[len(root) + 1 :] for path in [first_path, *other_paths]
    )
    location = (
        (f"{root}/{{{glob_alternatives}}}" if other_paths else first_path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    sort_clause = f"SORTED BY ({', '.join(layout.order)})" if layout.order else ""
    bucket_clause = f"CLUSTERED BY ({', '.join(layout.keys)}) {sort_clause} INTO {n_buckets} BUCKETS"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


class BucketPartitioning(NamedTuple):
    """A partitioning shared by a series of steps, so that large rows are shuffled only once."""

    keys: Sequence[str]
    n_buckets: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys. Data that is already partitioned this way is not shuffled."""
        return df.repartition(self.n_buckets, *self.keys)

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` to the shared workspace once and read it back with its bucketing preserved."""
        spark = df.sparkSession
        path = new_temp_path(df.sparkSession, label)
        layout = BucketLayout(self.keys)
        write_bucketed(df, path, layout, self.n_buckets)
        bucketed = read_bucketed(
            spark, [path], df.schema.toNullable().toDDL(), layout, self.n_buckets
        )
        # A union preserves its inputs' bucketing only if their columns are not qualified by the table name.
        return bucketed.toDF(*bucketed.columns)
