"""Approximate seed counts, computed without shuffling the raw seeds."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from strandline.plans.workspace import materialize

_BATCHES_PER_COUNT = 400


def count_distinct_seeds(
    seeds: DataFrame, group_col: str, precision: int = 14
) -> DataFrame:
    """Return the seed count and a HyperLogLog distinct count estimate, per group and overall (scope 'all')."""
    sketches = seeds.groupBy(group_col).agg(
        count("*").alias("n_seeds"), hll_sketch_agg("seed", precision).alias("sketch")
    )
    per_group = materialize(
        sketches.select(
            col(group_col).cast("string").alias("scope"), "n_seeds", "sketch"
        )
    )
    overall = per_group.agg(
        lit("all"), zeroifnull(F.sum("n_seeds")), hll_union_agg("sketch")
    )
    return per_group.union(overall).select(
        "scope", "n_seeds", hll_sketch_estimate("sketch").alias("distinct_seeds")
    )


def _find_local_heavy_hitters(
    batches: Iterator[pa.RecordBatch], one_in: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield counts of seeds with frequency above 1 / `one_in`, then the total keyed by a null seed."""
    while chunk := [
        batch["seed"].to_numpy() for batch in islice(batches, _BATCHES_PER_COUNT)
    ]:
        unique_seeds, counts = np.unique(np.concatenate(chunk), return_counts=True)
        is_frequent = counts * one_in > counts.sum()
        yield pa.record_batch(
            {"seed": unique_seeds[is_frequent], "count": counts[is_frequent]}
        )
        yield pa.record_batch(
            {"seed": pa.nulls(1, pa.int64()), "count": [counts.sum()]}
        )


def frequent_seeds(
    seeds: DataFrame, one_in: int = 20_000, min_count: int = 20
) -> DataFrame:
    """Return (seed, est_count, n_total) for all seeds with a count of at least T = max(min_count, n_total / one_in).

    Uses lossy counting: each task discards locally rare seeds, so the long tail is never
    shuffled. Counts are underestimated by at most T / 2, and no seed below T / 2 is reported.
    """
    partial_counts = seeds.select("seed").mapInArrow(
        partial(_find_local_heavy_hitters, one_in=2 * one_in), "seed long, count long"
    )
    merged_counts = partial_counts.groupBy("seed").agg(
        F.sum("count").alias("est_count")
    )
    counts = materialize(
        merged_counts.where(f"seed IS NULL OR 2 * est_count >= {min_count}")
    )
    total = counts.where("seed IS NULL").agg(F.sum("est_count")).scalar()
    return (
        counts.where("seed IS NOT NULL")
        .withColumn("n_total", total)
        .where(
            f"est_count >= greatest({min_count}, n_total / {one_in}) - n_total / {2 * one_in}"
        )
    )
