"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Each node is weighted by the total capacity of its subtree, and a shard accepts a document with
probability weight / capacity. A rejected document is rehashed in that region and its score there
increases, while its scores in the other regions stay the same. Shards therefore receive documents in
proportion to their weights, and:

* changing a shard's weight, activating a spare shard or adding a region moves documents only into or
  out of the affected shards;
* changing the capacities in a region moves documents only into, out of or within that region.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, regexp_extract, struct, xxhash64

from strandline.kernels.arrays import group_row_indices
from strandline.llm.batches import mix64
from strandline.llm.corpus import doc_id, assign_group_index
from strandline.plans.workspace import parallelism


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A shard with weight 0 is a spare and receives no documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    capacity: float = 1.0


@dataclass(frozen=True)
class _Node:
    salt: int
    capacity: float
    children: tuple["_Node", ...] = ()
    shard: Shard | None = None

    def uniform(self, hashes: np.ndarray) -> np.ndarray:
        return ((mix64(hashes ^ np.uint64(self.salt)) >> 12) + 0.5) / 2**52

    def draw(self, hashes: np.ndarray) -> np.ndarray:
        """Return exponentially distributed scores. A sibling's chance of scoring lowest is proportional to its capacity."""
        return -np.log(self.uniform(hashes)) / self.capacity

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        """Route each hash to a shard in this subtree and return its number, or -1 if that shard rejects the hash."""
        if self.shard:
            return np.where(
                self.uniform(mix64(hashes)) * self.capacity < self.shard.weight,
                self.shard.number,
                -1,
            )
        child_indices = np.argmin(
            [child.draw(hashes) for child in self.children], axis=0
        )
        shard_ids = np.empty(len(hashes), np.int32)
        for rows in group_row_indices(child_indices):
            shard_ids[rows] = self.children[child_indices[rows[0]]].descend(
                hashes[rows]
            )
        return shard_ids


def _build_subtree(
    shards: Sequence[Shard], levels: Sequence[str], path: str = ""
) -> _Node:
    salt = xxhash.xxh3_64_intdigest(path.encode())
    capacity = sum(shard.capacity for shard in shards)
    if not levels:
        return _Node(salt, capacity, shard=shards[0])
    branches = {}
    for shard in shards:
        branches.setdefault(getattr(shard, levels[0]), []).append(shard)
    return _Node(
        salt,
        capacity,
        tuple(
            _build_subtree(branch_shards, levels[1:], f"{path}/{name}")
            for name, branch_shards in branches.items()
        ),
    )


class ShardTree:
    def __init__(self, shards: Sequence[Shard]):
        if len({shard.number for shard in shards}) < len(shards) or any(
            shard.number < 0 for shard in shards
        ):
            raise ValueError("shard numbers must be distinct and not negative")
        if not all(
            shard.capacity > 0 and 0 <= shard.weight <= shard.capacity
            for shard in shards
        ):
            raise ValueError(
                "a shard needs a positive capacity, and a weight between 0 and that"
            )
        if not any(shard.weight for shard in shards):
            raise ValueError("no shard has any weight")
        self._regions = _build_subtree(shards, ["region", "rack", "number"]).children

    @classmethod
    def even(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards numbered from 0, filling one region at a time.

        Adding a shard moves documents only into the new shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        shard_ids = range(-(-n_shards // shards_per_region) * shards_per_region)
        return cls(
            [
                Shard(
                    n,
                    f"region{n // shards_per_region}",
                    f"rack{n // shards_per_rack}",
                    float(n < n_shards),
                )
                for n in shard_ids
            ]
        )

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit hash."""
        region_hashes = np.tile(hashes, (len(self._regions), 1))
        scores = np.array([region.draw(hashes) for region in self._regions])
        shard_ids = np.full(len(hashes), -1, np.int32)
        while len(unassigned := np.flatnonzero(shard_ids < 0)):
            region_indices = scores[:, unassigned].argmin(axis=0)
            for group in group_row_indices(region_indices):
                region_index = region_indices[group[0]]
                rows = unassigned[group]
                shard_ids[rows] = self._regions[region_index].descend(
                    region_hashes[region_index, rows]
                )
                region_hashes[region_index, rows] = mix64(
                    region_hashes[region_index, rows] + 1
                )
                scores[region_index, rows] += self._regions[region_index].draw(
                    region_hashes[region_index, rows]
                )
        return shard_ids

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key column. Equal keys map to the same shard, as do all nulls."""

        @arrow_udf("int")
        def assign_shards(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy().view(np.uint64)))

        return assign_shards(xxhash64(key))


def write_shards(documents: DataFrame, tree: ShardTree, path: str) -> DataFrame:
    """Shard the documents by doc_id and write them as `shard=N` Parquet partitions in the new directory `path`.

    Rows within a shard are ordered by a hash of id and text, and large shards are written by multiple tasks.
    Returns the written rows as (shard, slot, document), where slot is the zero-based row index across a
    shard's files in part-number order. Any existing `shard` column is replaced.
    """
    spark = documents.sparkSession
    sharded = documents.drop("shard").withColumn("shard", tree.shard_of(doc_id()))
    sort_keys = ["shard", xxhash64(lit("slot"), doc_id(), "text")]
    ordered = sharded.repartitionByRange(
        parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    ordered.write.option("maxRecordsPerFile", 0).partitionBy("shard").parquet(path)

    stored = spark.read.schema(sharded.schema).parquet(path)
    metadata = stored.metadataColumn("_metadata")
    part = (
        regexp_extract(metadata.file_name, r"part-(\d+)", 1).cast("int").alias("part")
    )
    document = struct("*").dropFields("shard").alias("document")
    rows = stored.select("shard", part, metadata.row_index.alias("slot"), document)
    return assign_group_index(rows, ["shard"], "part", "slot").drop("part")
