"""Joins and unions of half-open intervals, expressed as equi-joins and windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from strandline.plans.ordering import preceding_frame

BIN_BITS = 13
# No contig is longer than 2^31 - 1, so larger positions are clamped to one overflow bin.
LAST_BIN = 2**31 >> BIN_BITS

Bounds = tuple[str, str]


def _bin(position: Column) -> Column:
    return least(shiftright(position.cast("long"), BIN_BITS), lit(LAST_BIN))


def explode_bins(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Explode each non-empty interval into one row per `bin` that it overlaps."""
    start, end = (col(name) for name in bounds)
    return df.withColumn(
        "bin", explode(when(start < end, sequence(_bin(start), _bin(end - 1))))
    )


def split_at_bins(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Split intervals at bin boundaries, so that each `bin` can be processed independently."""
    start, end = bounds
    bin_end = when(col("bin") < LAST_BIN, shiftleft(col("bin") + 1, BIN_BITS))
    return explode_bins(df, bounds).withColumns(
        {start: greatest(start, shiftleft("bin", BIN_BITS)), end: least(end, bin_end)}
    )


def overlap_join(
    left: DataFrame,
    left_bounds: Bounds,
    right: DataFrame,
    right_bounds: Bounds,
    on: Sequence[str],
) -> DataFrame:
    """Join overlapping intervals, adding the length of their intersection as `overlap`.

    A pair matches in every bin it shares, so it is deduplicated by keeping only the bin where the overlap starts.
    """
    start = greatest(left_bounds[0], right_bounds[0])
    end = least(left_bounds[1], right_bounds[1])
    return (
        explode_bins(left, left_bounds)
        .join(explode_bins(right, right_bounds), [*on, "bin"])
        .where((start < end) & (_bin(start) == col("bin")))
        .withColumn("overlap", (end - start).cast("long"))
        .drop("bin")
    )


def incremental_coverage(
    group: Sequence[str], bounds: Bounds, condition: Column | None = None
) -> Column:
    """Return the number of positions a row adds to its group's union; summing this gives the union's size."""
    start, end = bounds
    filtered_end = col(end) if condition is None else when(condition, col(end))
    max_preceding_end = F.max(filtered_end).over(
        preceding_frame(Window.partitionBy(*group).orderBy(start, end))
    )
    return greatest(filtered_end - greatest(start, max_preceding_end), lit(0))


def with_islands(df: DataFrame, group: Sequence[str], bounds: Bounds) -> DataFrame:
    """Add `island`, the start position of each row's cluster of transitively overlapping intervals."""
    start, end = bounds
    window = Window.partitionBy(*group).orderBy(start, end)
    overlaps_preceding = col(start) < F.max(end).over(preceding_frame(window))
    with_island_starts = df.withColumn(
        "island", when(overlaps_preceding, None).otherwise(col(start))
    )
    return with_island_starts.withColumn("island", F.max("island").over(window))
