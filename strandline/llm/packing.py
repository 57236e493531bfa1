"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

Each piece consumes its tokens, one document slot, and a self-attention cost equal to its squared
length. Pieces are assigned longest first to the tightest sequence with capacity in all three dimensions.
"""

from dataclasses import dataclass
from math import isqrt
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from strandline.plans.workspace import materialize_table, spread

# Pieces are hashed into pools of about this size. Each pool is packed independently and wastes about one sequence.
POOL_PIECES = 1 << 14
_PLACEMENT_COLUMNS = ["sequence_id", "offset"]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic used to score a fit.

    With each dimension normalised by its capacity and weighted, "norm" selects the sequence with the
    smallest residual norm. "dot" selects the one whose residual has the smallest dot product with the demand.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1, 0.001, 0.001)
    fit: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) < 1 or self.fit not in (
            "norm",
            "dot",
        ):
            raise ValueError("capacities must be positive, and the fit 'norm' or 'dot'")

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.attention))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. Ties go to the earlier piece and sequence."""
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(
            f"no sequence can hold a piece of more than {capacity.longest_piece} tokens"
        )
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    residuals = np.tile(limits[:, None], len(lengths))
    n_open = 0
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        candidates = np.flatnonzero(residuals[0, :n_open] >= demand[0])
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        fits = remaining.min(axis=0) >= 0
        if fits.any():
            slack = (
                scale @ remaining**2
                if capacity.fit == "norm"
                else (scale * demand) @ remaining
            )
            sequence_idx = candidates[np.where(fits, slack, np.inf).argmin()]
        else:
            sequence_idx, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = (
            sequence_idx,
            capacity.tokens - residuals[0, sequence_idx],
        )
        residuals[:, sequence_idx] -= demand
    return sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Assign `sequence_id` and `offset` (contiguous from 0) using each row's `length`; other columns pass through.

    Pools are assigned by stored row position, so duplicates and null ids cause no skew. A null length counts as 0.
    """
    payloads = pieces.drop(*_PLACEMENT_COLUMNS).select(struct("*").alias("piece"))
    indexed = materialize_table(
        payloads.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    n_pools = indexed.count() // POOL_PIECES + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        sequences, offsets = best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_pools + pool["pool"][0].as_py()
        return pa.table(
            [pool["piece"], sequence_ids, offsets], ["piece", *_PLACEMENT_COLUMNS]
        )

    pooled = indexed.withColumns(
        {
            "pool": pmod(xxhash64("serial"), lit(n_pools)),
            "length": zeroifnull("piece.length").cast("long"),
        }
    )
    schema = (
        indexed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    return (
        spread(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, token ids, and its pieces' doc_ids and lengths for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = (
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
