"""Find the minimum-cost pairs of allele classes by branch and bound.

A class groups the alleles of a typing that have equal `costs`, and is identified by its `first` and `last` allele.
Classes are scored in tiles (pairs of blocks). In a large typing, similar classes share a block, and a block's
minimum cost on each unitig gives a lower bound for all its pairs. The tiles with the lowest bounds give an
initial best cost, and any remaining tile whose bound exceeds that cost is pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, rank, row_number, struct

from strandline.functions.compare import arrow_function
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import materialize_lookup, materialize, spread

MAX_COST = 255
INITIAL_TILES = 4

_TILE_KEY = ["row_block", "column_block"]


def _min_cost_pairs_in_tile(rows: list[dict], columns: list[dict]) -> list[dict]:
    """Return the minimum-cost ordered class pairs that contain two distinct alleles in lexicographic order."""
    total_costs = np.zeros((len(rows), len(columns)), np.int64)
    for exon in range(len(rows[0]["costs"])):
        a, b = (
            np.array([member["costs"][exon] for member in block], np.int16)
            for block in (rows, columns)
        )
        row_is_lower = a[:, None] < b[None]
        both_used = row_is_lower.any(axis=2) & ~row_is_lower.all(axis=2)
        total_costs += np.where(
            both_used, np.minimum(a[:, None], b[None]).sum(axis=2), MAX_COST
        )
    is_ordered = np.array([member["first"] for member in rows])[:, None] < np.array(
        [member["last"] for member in columns]
    )
    total_costs = np.minimum(total_costs, MAX_COST)
    min_cost = total_costs.min(where=is_ordered, initial=MAX_COST)
    return [
        {"class1": rows[i]["first"], "class2": columns[j]["first"], "cost": min_cost}
        for i, j in np.argwhere(is_ordered & (total_costs == min_cost))
    ]


def cheapest_class_pairs(rows: pa.Array, columns: pa.Array) -> pa.Array:
    pair_type = pa.struct(
        [("class1", pa.string()), ("class2", pa.string()), ("cost", pa.int32())]
    )
    return pa.array(
        map(_min_cost_pairs_in_tile, rows.to_pylist(), columns.to_pylist()),
        pa.list_(pair_type),
    )


def _capped_sum(costs: str) -> str:
    return f"least(aggregate({costs}, 0, (so_far, cost) -> so_far + cost), {MAX_COST})"


def _scored(tiles: DataFrame, typing: list[str]) -> DataFrame:
    min_cost_pairs_udf = arrow_function(
        cheapest_class_pairs, "array<struct<class1: string, class2: string, cost: int>>"
    )
    with_pairs = tiles.withColumn("pairs", min_cost_pairs_udf("rows", "columns"))
    return with_pairs.selectExpr(*typing, "false AS homozygous", "inline(pairs)")


def _sorted_blocks(classes: DataFrame, typing: list[str], block_size: int) -> DataFrame:
    """Group classes into blocks of `items`, with each block's minimum cost per unitig as `floors`.

    Classes that have the minimum cost on the same unitigs are sorted next to each other.
    """
    min_costs = (
        classes.selectExpr(*typing, "posexplode(flatten(costs)) AS (unitig_no, cost)")
        .groupBy(*typing, "unitig_no")
        .agg(F.min("cost").alias("cost"))
        .groupBy(*typing)
        .agg(expr("sort_array(collect_list(struct(unitig_no, cost))).cost AS lowest"))
    )
    exceeds_min = expr("zip_with(flatten(costs), lowest, (own, least) -> own > least)")
    elementwise_min = (
        "(floors, own) -> zip_with(floors, flatten(own), (a, b) -> least(a, b))"
    )
    return materialize(
        number_rows(
            classes.join(min_costs, typing).withColumn("misses", exceeds_min),
            typing,
            ["misses", "costs"],
            "class_no",
        )
        .groupBy(*typing, expr(f"class_no DIV {block_size} AS block"))
        .agg(collect_list(struct("first", "last", "costs")).alias("items"))
        .withColumn(
            "floors",
            expr(f"aggregate(items.costs, flatten(items[0].costs), {elementwise_min})"),
        )
    )


def _branch_and_bound(
    classes: DataFrame, homozygous: DataFrame, typing: list[str], block_size: int
) -> DataFrame:
    blocks = _sorted_blocks(classes, typing, block_size)
    block_minima = blocks.drop("items")
    block_items = blocks.drop("floors")
    bound_window = Window.partitionBy(*typing).orderBy("bound", *_TILE_KEY)
    lower_bounds = materialize(
        block_minima.toDF(*typing, "row_block", "a")
        .join(block_minima.toDF(*typing, "column_block", "b"), typing)
        .selectExpr(
            *typing,
            *_TILE_KEY,
            f"{_capped_sum('zip_with(a, b, (x, y) -> least(x, y))')} AS bound",
        )
        .withColumn("is_first", row_number().over(bound_window) <= INITIAL_TILES)
    )

    def score_tiles(candidates: DataFrame) -> DataFrame:
        tiles = candidates.join(
            block_items.toDF(*typing, "row_block", "rows"), [*typing, "row_block"]
        )
        tiles = tiles.join(
            block_items.toDF(*typing, "column_block", "columns"),
            [*typing, "column_block"],
        )
        return _scored(spread(tiles, *typing, *_TILE_KEY), typing)

    initial_pairs = materialize(score_tiles(lower_bounds.where("is_first")))
    best_costs = (
        initial_pairs.union(homozygous)
        .groupBy(*typing)
        .agg(F.min("cost").alias("best"))
    )
    return initial_pairs.union(
        score_tiles(
            lower_bounds.join(best_costs, typing).where(
                "NOT is_first AND bound <= best"
            )
        )
    )


def find_min_cost_pairs(
    classes: DataFrame, typing: list[str], block_size: int
) -> DataFrame:
    """Return (typing, homozygous, class1, class2, cost) for all class pairs tied for their typing's minimum cost."""
    homozygous_cost = f"{_capped_sum('flatten(costs)')} AS cost"
    scored = homozygous = classes.selectExpr(
        *typing,
        "true AS homozygous",
        "first AS class1",
        "first AS class2",
        homozygous_cost,
    )
    large_typings = materialize_lookup(
        classes.groupBy(*typing).count().where(col("count") > block_size)
    )
    if not large_typings.isEmpty():
        scored = scored.union(
            _branch_and_bound(
                classes.join(large_typings, typing, "semi"),
                homozygous,
                typing,
                block_size,
            )
        )
        classes = classes.join(large_typings, typing, "anti")
    small_typings = (
        spread(classes, *typing)
        .groupBy(*typing)
        .agg(expr("collect_list(struct(first, last, costs)) AS rows"))
    )
    scored = scored.union(
        _scored(small_typings.withColumn("columns", col("rows")), typing)
    )
    ranked = scored.withColumn(
        "place", rank().over(Window.partitionBy(*typing).orderBy("cost"))
    )
    return materialize(ranked.where("place = 1").drop("place"))
