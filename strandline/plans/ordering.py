"""Running totals and row numbers that never send a whole group to one task.

A group is split into consecutive blocks. Each block is scanned independently, and the window across
the group sees only one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from strandline.plans.workspace import materialize

BLOCK_BITS = 18
# monotonically_increasing_id stores the partition ID above this many bits.
SERIAL_BITS = 33


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_prefix_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    dense: bool = False,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over the preceding rows of each group.

    With `dense`, the first order column is a row counter, such as a line number, and blocks are computed
    directly from it. Otherwise they come from range partitioning.
    """
    sums, maxima = sums or {}, maxima or {}
    if dense:
        with_blocks = rows.withColumn("_block", shiftright(order[0], BLOCK_BITS))
    else:
        partitioned = rows.repartitionByRange(*group, *order)
        with_blocks = materialize(
            partitioned.withColumn("_block", spark_partition_id())
        )
    keys = [*group, "_block"]
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}

    across_blocks = preceding_frame(Window.partitionBy(*group).orderBy("_block"))
    block_prefixes = (
        with_blocks.groupBy(*keys)
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        .select(
            *keys,
            *[
                agg_fn(name).over(across_blocks).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ],
        )
    )
    within_block = preceding_frame(Window.partitionBy(*keys).orderBy(*order))
    results = {
        name: zeroifnull(name) + zeroifnull(F.sum(value).over(within_block))
        for name, value in sums.items()
    }
    results |= {
        name: greatest(name, F.max(value).over(within_block))
        for name, value in maxima.items()
    }
    return with_blocks.join(block_prefixes, keys).withColumns(results).drop("_block")


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number each group's rows from 0 in the given order, with a single range shuffle."""
    sorted_df = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    with_ids = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    with_blocks = with_ids.withColumn("_block", shiftright("_serial", SERIAL_BITS))
    keys = [*group, "_block"]
    across_blocks = preceding_frame(Window.partitionBy(*group).orderBy("_block"))
    block_offsets = (
        with_blocks.groupBy(*keys)
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            (zeroifnull(F.sum("_size").over(across_blocks)) - col("_first")).alias(
                "_shift"
            ),
        )
    )
    return with_blocks.join(block_offsets, keys).select(
        *rows.columns, expr("_serial + _shift").alias(name)
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(f"_position <= {n}")
        .drop("_position")
    )
