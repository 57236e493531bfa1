"""Exact quartiles and moments of bounded integers, computed from a histogram instead of sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, try_divide, when

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def with_quartiles(
    histogram: DataFrame, group: Sequence[str], value_col: str, rounding_offset: float
) -> DataFrame:
    """Add each group's `total`, `p25`, `p50` and `p75` to rows of (group, value, count).

    A quartile is the sorted value at the 0-based index floor(p * total + rounding_offset).
    """
    group_window = Window.partitionBy(*group)
    with_totals = histogram.withColumns(
        {
            "total": F.sum("count").over(group_window),
            "_through": F.sum("count").over(group_window.orderBy(value_col)),
        }
    )
    quartiles = {
        name: F.min(
            when(
                col("_through") > floor(col("total") * p + rounding_offset),
                col(value_col),
            )
        ).over(group_window)
        for name, p in QUARTILES.items()
    }
    return with_totals.withColumns(quartiles).drop("_through")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate for the weighted mean of histogram values; null if the total weight is zero."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def with_mean(
    histogram: DataFrame, group: Sequence[str], value_col: str, condition: Column
) -> DataFrame:
    """Add `weight` (the count where `condition` holds, otherwise 0) and the group's weighted `mean`."""
    group_window = Window.partitionBy(*group)
    mean = try_divide(
        F.sum(col(value_col) * col("weight")).over(group_window),
        F.sum("weight").over(group_window),
    )
    return histogram.withColumn(
        "weight", when(condition, col("count")).otherwise(0)
    ).withColumn("mean", mean)


def central_moment(value_col: str, power: int) -> Column:
    """Return an aggregate for the central moment of rows prepared by `with_mean`."""
    return weighted_mean(F.pow(col(value_col) - col("mean"), power), col("weight"))
