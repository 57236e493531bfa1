"""Compute histograms of the longest exact match covering each base, using sorted suffixes.

The query suffixes are *probes*, and the suffixes they may match are *targets*. A probe's longest
match is with one of its two adjacent targets in sort order.

Sorting all suffixes by head (a fixed-length prefix) resolves the short matches. Within a longer match, each length
follows from the next, except where a head's copies have different preceding bases. Only those need a full-key sort.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, flatten, posexplode

from strandline.functions.compare import arrow_function
from strandline.kernels.suffixes import (
    MAX_DEPTH,
    cover_histograms,
    insertion_points,
    key_matrix,
    max_neighbour_lcp,
)
from strandline.operators.heads import match_by_prefix
from strandline.operators.suffixes import (
    HEADS_PER_KEY,
    SUFFIXES_PER_TASK,
    sorted_suffixes,
    strand_tiles,
)
from strandline.plans.workspace import materialize, spread

_BLOCK_SIZE = 1 << 18


def _group_by_block(
    probes: pa.Table, length: np.ndarray, sequence: list[str]
) -> pa.Table:
    """Collect matches into `starts` and `lengths` lists for each block of positions they affect."""
    positions = probes["at"].to_numpy()
    first_block = np.maximum(positions - MAX_DEPTH, 0) // _BLOCK_SIZE
    last_block = (positions + length - 1) // _BLOCK_SIZE
    row_idx = np.append(
        np.arange(len(positions)), np.flatnonzero(last_block > first_block)
    )
    block = np.append(first_block, last_block[last_block > first_block])
    match_cols = {
        "block": block,
        "starts": (positions[row_idx] - block * _BLOCK_SIZE).astype(np.int32),
        "lengths": length[row_idx],
    }
    block_matches = pa.table(
        {name: probes[name].take(row_idx) for name in sequence} | match_cols
    )
    grouped = block_matches.group_by([*sequence, "block"], use_threads=False)
    return grouped.aggregate([("starts", "list"), ("lengths", "list")]).rename_columns(
        block_matches.column_names
    )


def _match_neighbours(
    batches: Iterator[pa.RecordBatch], sequence: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's matches by block, and pass through the rows that lack a target on one side."""
    if not (input_batches := list(batches)):
        return
    rows = pa.Table.from_batches(input_batches)
    keys = key_matrix(rows["key"])
    is_target = rows["is_target"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    next_idx = np.cumsum(is_target)
    prev_idx = next_idx - is_target - 1
    length = max_neighbour_lcp(
        keys[is_probe], keys[is_target], prev_idx[is_probe], next_idx[is_probe]
    )
    outputs = [
        rows.filter((prev_idx < 0) | (next_idx == next_idx[-1])),
        _group_by_block(rows.filter(is_probe), length, sequence),
    ]
    yield from pa.concat_tables(outputs, promote_options="default").to_batches()


def _match_partition_boundaries(
    batches: Iterator[pa.RecordBatch], sequence: list[str], borders: Broadcast
) -> Iterator:
    for batch in batches:
        probes = pa.table(batch)
        keys = key_matrix(probes["key"])
        insertion_idx = insertion_points(keys, borders.value)
        length = max_neighbour_lcp(
            keys,
            borders.value,
            insertion_idx - 1,
            insertion_idx + probes["is_target"].to_numpy(),
        )
        yield from _group_by_block(probes, length, sequence).to_batches()


def _matches_by_key(
    strands: DataFrame, sequence: list[str], per_task: int
) -> DataFrame:
    """Return (sequence, block, starts, lengths), including each unresolved probe's longest match with another target."""
    suffixes = sorted_suffixes(strands, per_task)
    schema = (
        f"{suffixes.schema.toDDL()}, block long, starts array<int>, lengths array<int>"
    )
    matched = materialize(
        suffixes.mapInArrow(partial(_match_neighbours, sequence=sequence), schema)
    )
    local_matches = matched.where("key IS NULL").select(
        *sequence, "block", "starts", "lengths"
    )
    # Safe to collect: only the first and last target of each partition, comparable in size to the range bounds.
    boundary_keys = (
        matched.where("is_target").select("key").toArrow().sort_by("key")["key"]
    )
    broadcast_keys = strands.sparkSession.sparkContext.broadcast(
        key_matrix(boundary_keys)
    )
    match_boundaries = partial(
        _match_partition_boundaries, sequence=sequence, borders=broadcast_keys
    )
    return local_matches.union(
        matched.where("is_probe").mapInArrow(match_boundaries, local_matches.schema)
    )


def _longest_matches(
    strands: DataFrame, sequence: list[str], per_task: int
) -> DataFrame:
    """Return (sequence, block) rows with either `heads` at an `offset`, or `starts` and `lengths` of longer matches."""
    strands = match_by_prefix(strands, HEADS_PER_KEY * per_task)
    blocks_expr = f"sequence(greatest(start - {MAX_DEPTH}, 0) DIV {_BLOCK_SIZE}, (start + size + {MAX_DEPTH - 1}) DIV {_BLOCK_SIZE})"
    prefix_matches = strands.where("is_probe").withColumn(
        "block", explode(expr(blocks_expr))
    )
    prefix_matches = prefix_matches.selectExpr(
        *sequence, "block", f"int(start - block * {_BLOCK_SIZE}) AS offset", "heads"
    )
    left_extended = strands.selectExpr(
        *sequence,
        "is_target",
        "is_probe",
        "lead || text AS text",
        "open",
        "start - 1 AS start",
    )
    return prefix_matches.unionByName(
        _matches_by_key(left_extended, sequence, per_task), allowMissingColumns=True
    )


def _histogram(matches: DataFrame, sequence: list[str], sizes: DataFrame) -> DataFrame:
    """Count bases by the longest match covering them. `sizes` holds the grouping columns and their `total` bases."""
    group_cols = sizes.drop("total").columns
    histogram_udf = arrow_function(cover_histograms, "array<long>", size=_BLOCK_SIZE)
    long_match_cols = flatten("found.starts"), flatten("found.lengths")
    coverage_counts = (
        spread(matches, *sequence, "block")
        .groupBy(*sequence, "block")
        .agg(
            expr(
                "collect_list(struct(starts, lengths)) FILTER (WHERE starts IS NOT NULL) AS found"
            ),
            expr(
                "collect_list(struct(offset, heads)) FILTER (WHERE heads IS NOT NULL) AS tiles"
            ),
        )
        .select(
            *group_cols,
            histogram_udf(*long_match_cols, "tiles.offset", "tiles.heads").alias(
                "counts"
            ),
        )
        .select(*group_cols, posexplode("counts").alias("length", "n_bases"))
        .where("length > 0 AND n_bases > 0")
    )
    length_bins = sizes.selectExpr(
        *group_cols, "total", f"explode(sequence(0, {MAX_DEPTH})) AS length"
    )
    initial_counts = length_bins.selectExpr(
        *group_cols, "length", "if(length = 0, nvl(total, 0), 0) AS n_bases"
    )
    count_deltas = coverage_counts.selectExpr(
        *group_cols, "stack(2, length, n_bases, 0, -n_bases) AS (length, n_bases)"
    )
    return (
        initial_counts.union(count_deltas)
        .groupBy(*group_cols, "length")
        .agg(F.sum("n_bases").alias("n_bases"))
    )


def repeat_histogram(tiles: DataFrame, per_task: int = SUFFIXES_PER_TASK) -> DataFrame:
    """Return (length, n_bases), counting reference bases by the longest exact repeat covering them, capped at 255."""
    strands = strand_tiles(tiles, ["contig"], both=True).selectExpr(
        "*", "true AS is_target", "NOT is_rev AS is_probe"
    )
    matches = _longest_matches(strands.drop("is_rev"), ["contig"], per_task)
    return _histogram(
        matches, ["contig"], tiles.agg(F.sum(F.length("bases")).alias("total"))
    )


def match_histogram(
    query_tiles: DataFrame,
    sequence: Sequence[str],
    sizes: DataFrame,
    tiles: DataFrame,
    per_task: int = SUFFIXES_PER_TASK,
) -> DataFrame:
    """Count query bases by the length of the longest exact reference match covering them, capped at 255.

    `sizes` has one row per histogram: the `sequence` columns that identify it, and its `total` base count.
    """
    targets = strand_tiles(tiles, ["contig"], both=True).selectExpr(
        "*", "true AS is_target", "false AS is_probe"
    )
    probes = strand_tiles(query_tiles, sequence, both=False).selectExpr(
        "*", "false AS is_target", "true AS is_probe"
    )
    strands = probes.unionByName(targets.drop("contig"), allowMissingColumns=True).drop(
        "is_rev"
    )
    return _histogram(
        _longest_matches(strands, list(sequence), per_task), list(sequence), sizes
    )
