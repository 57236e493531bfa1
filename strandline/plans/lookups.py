"""Joins against a stored, bucketed table without shuffling it, regardless of the number of lookup requests.

A plain bucket join has one task per bucket, whatever the size of the other side, and adaptive execution
cannot split it. Here the requests are split into slices that each join all buckets, so the number of
tasks scales with the requests. Hot keys that would still dominate a task are joined to replicas of their rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from strandline.plans import skew
from strandline.plans.ordering import SERIAL_BITS
from strandline.plans.workspace import materialize, materialize_compact

# Consecutive rows are assigned to slices in chunks of this size, so that a task writes few files.
SLICE_CHUNK = 1 << 14

Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class BucketLookup:
    """A lookup `table` bucketed by `keys` into `n_buckets`, joined with a target parallelism of `n_tasks`."""

    table: DataFrame
    keys: list[str]
    n_buckets: int
    n_tasks: int
    strategy: str = "merge"

    @property
    def n_slices(self) -> int:
        return math.ceil(self.n_tasks / self.n_buckets)

    def join(
        self,
        rows: DataFrame,
        on: list[str],
        spread_by: Sequence[str],
        how: str = "inner",
        pack: Step = _identity,
        unpack: Step = _identity,
    ) -> DataFrame:
        """Inner- or left-join `unpack(pack(rows))` with the table. Only the packed rows are shuffled.

        `pack` must output the bucket keys, and `spread_by` names the columns used to salt a hot key's requests.
        """

        def join_buckets(requests: DataFrame) -> DataFrame:
            shuffled = unpack(requests.repartition(self.n_buckets, *self.keys))
            return shuffled.join(self.table.hint(self.strategy), on, how)

        if self.n_tasks <= 1:
            return join_buckets(pack(rows))
        chunk_id = f"monotonically_increasing_id() % {2**SERIAL_BITS} DIV {SLICE_CHUNK}"
        slice_id = expr(f"(spark_partition_id() + {chunk_id}) % {self.n_slices}")
        materialized = materialize_compact(
            rows.withColumn("_slice", slice_id), "requests", ["_slice"]
        )
        slices = [
            pack(materialized.where(col("_slice") == i).drop("_slice"))
            for i in range(self.n_slices)
        ]
        materialized = materialized.drop("_slice")
        hot_keys = self._hot_keys(
            pack(materialized.sample(1 / skew.PROBED_ONE_IN, seed=0))
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, map(join_buckets, slices))
        hot_requests = unpack(pack(materialized).join(hot_keys, self.keys, "semi"))
        hot_lookup = self.table.join(hot_keys, self.keys, "semi")
        joins = [
            join_buckets(requests.join(hot_keys, self.keys, "anti"))
            for requests in slices
        ]
        return reduce(
            DataFrame.unionByName,
            joins,
            skew.lookup_join(hot_requests, hot_lookup, on, spread_by, how),
        )

    def _hot_keys(self, sample: DataFrame) -> DataFrame:
        """Return the keys that would exceed half of a task's work in each slice. There are fewer than 2 * n_buckets."""
        counts = materialize(sample.groupBy(*self.keys).count())
        threshold = (
            counts.agg(F.sum("count")).scalar() * self.n_slices / (2 * self.n_tasks)
        )
        return broadcast(
            materialize(counts.where(col("count") > threshold).drop("count"))
        )
