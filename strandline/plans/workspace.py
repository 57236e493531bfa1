"""Shared storage for intermediate results, and control over parallelism and broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_ROWS = 1_000_000
# A task can group and sort this many narrow rows several times over without spilling.
ROWS_PER_TASK = 500_000
# For `materialize_with`: skip the shuffle when co-partitioned on a subset of the join keys. Elsewhere, this would undo salting.
CO_PARTITIONED = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# DNA has a four-letter alphabet but few long repeats, so only a codec with entropy coding reaches about two bits per base.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="strandline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to the shared directory, so they are computed once and survive executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Like `materialize`, but as Parquet: better for many narrow rows that are filtered later."""
    path = new_temp_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compact(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `materialize_table`, but with stronger compression for large rows of bases or seeds."""
    return materialize_table(rows, label, partition_by, COMPRESSION)


@contextmanager
def planned_with(rows: DataFrame, settings: dict[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in an isolated session, with SQL settings that must not affect other queries."""
    spark = rows.sparkSession
    view = f"strandline_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - isolated_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(name) or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def materialize_with(
    rows: DataFrame, label: str, settings: dict[str, str]
) -> DataFrame:
    """Like `materialize_compact`, but with the given SQL settings applied through `planned_with`."""
    path = new_temp_path(rows.sparkSession, label)
    with planned_with(rows, settings) as isolated_df:
        isolated_df.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: the larger of default parallelism and configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return `parallelism`, or a higher task count if `n_rows` narrow rows would otherwise spill."""
    return max(parallelism(spark), n_rows // ROWS_PER_TASK)


def spread(rows: DataFrame, *keys: str | Column, n_rows: int = 0) -> DataFrame:
    """Repartition for work with a high compute cost per byte, which adaptive execution would coalesce into few tasks.

    Given an `n_rows` estimate, use more tasks than cores if the rows would otherwise spill.
    """
    return rows.repartition(task_count_for_rows(rows.sparkSession, n_rows), *keys)


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan over all cores if it has fewer files than cores; otherwise skip the shuffle."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if len(scan.inputFiles()) >= cores else scan.repartition(cores)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for narrow rows if `n_rows` is within the limit, otherwise a sort-merge join."""
    return broadcast(rows) if n_rows <= BROADCAST_ROWS else prevent_broadcast(rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for reuse in several joins, with a broadcast hint if it is small."""
    materialized = materialize(rows)
    return broadcast_if_small(materialized, materialized.count())


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so exploded rows are not broadcast: Spark estimates their size from before the explode."""
    return rows.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable) -> Iterator[Callable]:
    """Run a Spark action in a background thread and yield a function that waits for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action)).result
