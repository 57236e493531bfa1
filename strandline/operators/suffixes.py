"""Distributed suffix sorting with Spark.

Most suffixes are ranked by a short prefix alone. The rest are range-partitioned by sort key and then by position, so even
equal keys spread over many tasks. Ties across partition boundaries are resolved from each partition's first and last row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    lpad,
    max_by,
    min_by,
    size,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from strandline.functions.bases import reverse_complement
from strandline.kernels.heads import HEAD_LEN
from strandline.kernels.suffixes import (
    MAX_DEPTH,
    key_lcp_length,
    key_matrix,
    suffix_keys,
)
from strandline.operators.heads import rank_by_prefix
from strandline.operators.reference import normalised_tiles, overlapping_tiles
from strandline.plans.ordering import preceding_frame, with_prefix_aggregates
from strandline.plans.sieve import apply_bloom_filter
from strandline.plans.workspace import (
    BROADCAST_ROWS,
    materialize_lookup,
    materialize_table,
    parallelism,
    prevent_broadcast,
    spread,
)

SUFFIXES_PER_TASK = 1_000_000
# Number of prefixes that use about as much memory as one full sort key.
HEADS_PER_KEY = 3
# The two boundary rows of every task must fit in a broadcast. Beyond this limit, each task gets more suffixes.
_MAX_TASKS = BROADCAST_ROWS // 2
_TILES_PER_BATCH = 64
_LOOK_AHEAD = 32
_STRAND_KEY = ["contig_id", "is_rev"]
_SUFFIX_ID_COLUMNS = [*_STRAND_KEY, "strand_offset"]


def strand_tiles(tiles: DataFrame, sequence: Sequence[str], both: bool) -> DataFrame:
    """Return rows (sequence, size, is_rev, start, lead, text) with `size` suffixes and enough trailing text for their keys.

    `lead` is the base before the text, or N. Positions on the reverse strand count up to 0 at the start of the contig.
    """

    def build_strand(
        is_rev: bool, start: str, preceding_base: Column, text: Column
    ) -> Column:
        text_cols = lpad(preceding_base, 1, "N").alias("lead"), concat(
            text, lit("N")
        ).alias("text")
        return struct(
            lit(is_rev).alias("is_rev"), expr(start).alias("start"), *text_cols
        )

    strands = [
        build_strand(
            False, "tile_start", expr("right(before, 1)"), concat("bases", "after")
        )
    ]
    if both:
        revcomp_cols = map(
            reverse_complement, [expr("left(after, 1)"), concat("before", "bases")]
        )
        strands.append(build_strand(True, "-tile_start - length(bases)", *revcomp_cols))
    extended = overlapping_tiles(
        normalised_tiles(tiles), sequence, MAX_DEPTH, MAX_DEPTH if both else 1
    )
    return extended.select(
        *sequence, length("bases").alias("size"), inline(array(*strands))
    )


def _with_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _TILES_PER_BATCH):
            strands = batch.slice(offset, _TILES_PER_BATCH)
            row_idx = np.repeat(
                np.arange(len(strands)), strands["open"].value_lengths()
            )
            position = strands["open"].flatten().to_numpy()
            is_valid, key = suffix_keys(strands["text"], row_idx, position)
            passthrough = {
                name: (
                    values.flatten().filter(is_valid)
                    if pa.types.is_list(values.type)
                    else values.take(row_idx[is_valid])
                )
                for name, values in zip(strands.column_names, strands.columns)
                if name not in ("text", "open", "start")
            }
            yield pa.record_batch(
                passthrough
                | {
                    "at": (strands["start"].to_numpy()[row_idx] + position)[is_valid],
                    "key": key,
                }
            )


def sorted_suffixes(strands: DataFrame, per_task: int) -> DataFrame:
    """Return one row per `open` suffix with its strand's other columns, its position `at` and its `key`, in total order.

    Array columns hold one value per `open` suffix. Each partition has about `per_task` rows, so it
    fits in a task's memory.
    """
    strands = strands.where("size(open) > 0")
    n_suffixes = strands.agg(F.sum(size("open"))).first()[0] or 0
    passthrough = strands.drop("text", "open", "start")
    passthrough = passthrough.withColumns(
        {
            name: get(name, 0)
            for name, dtype in passthrough.dtypes
            if dtype.startswith("array")
        }
    )
    suffixes = spread(strands).mapInArrow(
        _with_sort_keys,
        f"{passthrough.schema.toNullable().toDDL()}, at long, key binary",
    )
    sort_cols = ["key", *passthrough.columns, "at"]
    n_tasks = min(
        max(parallelism(strands.sparkSession), -(-n_suffixes // per_task)), _MAX_TASKS
    )
    return suffixes.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition. Suffixes that match over the full key length are `tied` and share the first one's rank.

    The key is set to null on all but the first and last row.
    """
    if not (all_batches := list(batches)):
        return
    table = pa.Table.from_batches(all_batches)
    keys = key_matrix(table["key"])
    row_idx = np.arange(len(table))
    matches_previous = np.append(
        False, key_lcp_length(keys[:-1], keys[1:]) == MAX_DEPTH
    )
    columns = {
        "key": table["key"].take(
            pa.array(row_idx, mask=(row_idx > 0) & (row_idx < len(table) - 1))
        ),
        "size": np.full(len(table), len(table)),
        "rank": np.maximum.accumulate(np.where(matches_previous, 0, row_idx)),
        "tied": matches_previous | np.roll(matches_previous, -1),
    }
    yield from pa.table(
        dict(zip(table.column_names, table.columns)) | columns
    ).to_batches()


def _rank_by_key(strands: DataFrame, per_task: int) -> DataFrame:
    """Rank the `open` suffixes by their first MAX_DEPTH bases, returning (suffix ID, rank, tied)."""
    sorted_df = sorted_suffixes(strands, per_task).withColumn(
        "part", spark_partition_id()
    )
    schema = (
        f"{sorted_df.schema.toNullable().toDDL()}, size long, rank long, tied boolean"
    )
    local_ranks = materialize_table(
        sorted_df.mapInArrow(_rank_partition, schema), "ranks"
    )

    key_window = Window.partitionBy("key")
    spans_partitions = (count("*").over(key_window) > 1) & expr(
        f"substr(key, -1) = X'{MAX_DEPTH:02X}'"
    )
    partition_summaries = (
        local_ranks.where("key IS NOT NULL")
        .groupBy("part", "size")
        .agg(collect_set(struct("rank", "key")).alias("ends"))
        .withColumn(
            "offset",
            zeroifnull(F.sum("size").over(preceding_frame(Window.orderBy("part")))),
        )
        .select("part", "offset", inline("ends"))
        .withColumn(
            "shared_rank",
            when(spans_partitions, expr("min(offset + rank)").over(key_window)),
        )
        .groupBy("part", "offset")
        .agg(
            min_by("shared_rank", "rank").alias("first_shared"),
            max_by("shared_rank", "rank").alias("last_shared"),
            F.max("rank").alias("last_rank"),
        )
    )
    shared_rank = (
        "CASE rank WHEN 0 THEN first_shared WHEN last_rank THEN last_shared END"
    )
    return local_ranks.join(materialize_lookup(partition_summaries), "part").selectExpr(
        *_STRAND_KEY,
        "at AS strand_offset",
        f"shift + nvl({shared_rank}, offset + rank) AS rank",
        f"tied OR {shared_rank} IS NOT NULL AS tied",
    )


def _refine_tied_ranks(ranks: DataFrame, depth: int, look_ahead: int) -> DataFrame:
    """Order suffixes tied over `depth` bases by the ranks of those that start depth, 2 * depth, ... later."""
    stride_window = Window.partitionBy(
        *_STRAND_KEY, col("strand_offset") % depth
    ).orderBy("strand_offset")
    following = collect_list(struct("strand_offset", "rank")).over(
        stride_window.rowsBetween(1, look_ahead - 1)
    )
    contiguous = f"filter(following, (next, i) -> next.strand_offset = strand_offset + (i + 1L) * {depth})"
    # A suffix sorts before any longer one that it is a prefix of. Equal suffixes sort by position.
    terminated_ranks = (
        "concat(ranks, array(-1L, contig_id, bigint(is_rev), strand_offset))"
    )
    tied = materialize_table(
        ranks.withColumn("following", following)
        .where("tied")
        .withColumn("ranks", expr(f"{contiguous}.rank"))
        .selectExpr(
            *_SUFFIX_ID_COLUMNS,
            "rank",
            "was_tied",
            f"if(size(ranks) = {look_ahead - 1}, ranks, {terminated_ranks}) AS ahead",
        ),
        "ties",
    )
    groups = with_prefix_aggregates(
        tied.groupBy("rank", "ahead").count(),
        ["rank"],
        ["ahead"],
        {"smaller": col("count")},
    )
    refined = tied.join(groups, ["rank", "ahead"]).selectExpr(
        *_SUFFIX_ID_COLUMNS, "rank + smaller AS rank", "count > 1 AS tied", "was_tied"
    )
    return materialize_table(ranks.where("NOT tied").unionByName(refined), "ranks")


def suffix_ranks(
    contigs: DataFrame,
    tiles: DataFrame,
    per_task: int = SUFFIXES_PER_TASK,
    look_ahead: int = _LOOK_AHEAD,
    interval: int = 1,
) -> DataFrame:
    """Rank every suffix of both strands, and return every `interval`-th as (contig_id, is_rev, strand_offset, rank).

    Sorting by prefix and then by key ranks all suffixes that differ within 255 bases. The rest are refined
    as in prefix doubling (Manber and Myers 1993), but by a factor of `look_ahead` per pass. A comparison ends at
    the first untied rank, so those passes need only the tied suffixes and their successors. The first stride is
    MAX_DEPTH - HEAD_LEN, so that it lands on a suffix whose prefix is not unique, and which thus has a key too.
    """
    strands = strand_tiles(tiles, ["contig"], both=True).join(contigs, "contig")
    strands = strands.selectExpr(
        *_STRAND_KEY,
        "lead",
        "text",
        "size",
        "if(is_rev, contig_len + start, start) AS start",
    )
    strands = rank_by_prefix(strands, HEADS_PER_KEY * per_task, interval)
    prefix_ranks = strands.selectExpr(
        *_STRAND_KEY, "start", "inline(arrays_zip(settled, rank))"
    )
    key_ranks = _rank_by_key(
        strands.select(*_STRAND_KEY, "shift", "text", "open", "start"), per_task
    )
    depth = MAX_DEPTH - HEAD_LEN
    self_and_successor = (
        f"explode(array(strand_offset, strand_offset + {depth})) AS strand_offset"
    )
    required_ids = key_ranks.where("tied").selectExpr(*_STRAND_KEY, self_and_successor)
    required_ranks = apply_bloom_filter(
        key_ranks, required_ids, _SUFFIX_ID_COLUMNS, required_ids.count()
    ).join(prevent_broadcast(required_ids), _SUFFIX_ID_COLUMNS, "semi")
    ranks = materialize_table(
        required_ranks.withColumn("was_tied", col("tied")), "ranks"
    )
    while not ranks.where("tied").isEmpty():
        ranks = _refine_tied_ranks(ranks, depth, look_ahead)
        depth = depth * look_ahead
    resolved_ranks = (
        key_ranks.where("NOT tied")
        .select(*_SUFFIX_ID_COLUMNS, "rank")
        .union(ranks.where("was_tied").select(*_SUFFIX_ID_COLUMNS, "rank"))
    )
    return resolved_ranks.where(col("rank") % interval == 0).union(
        prefix_ranks.selectExpr(*_STRAND_KEY, "start + settled", "rank")
    )
