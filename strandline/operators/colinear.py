"""Merge the colinear seeds of assembled sequences into long hits, across substitutions, indels and gaps.

Whether two hits merge depends on earlier merges, but the expensive part does not: the end-to-end alignment
score of the gap between two seeds (stored in `bridges`). Two steps therefore alternate. A cheap merge pass
over the positions in each seed cluster lists the gaps it needs scored, and these are all aligned in parallel.
The pass is repeated with the new scores until none are missing, which typically takes three iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr, inline, struct

from strandline.functions import compare
from strandline.functions.bases import orient_sequence
from strandline.kernels.colinear import merge_seeds, widest_drift
from strandline.operators.matches import ExactMatches
from strandline.operators.reads import READ_KEY
from strandline.operators.reference import (
    REF_BOUNDS,
    split_into_tiles,
    normalised_tiles,
    with_bases,
)
from strandline.operators.seeds import MAX_OCCURRENCES
from strandline.options import SeededOptions, preset
from strandline.plans.intervals import with_islands
from strandline.plans.workspace import materialize_table, prevent_broadcast, spread

# Longer gaps use banded alignment, with a margin of twice the maximum diagonal drift on each side.
UNBANDED_BASES = 2000

_STRAND_KEY = [*READ_KEY, "contig", "is_rev"]
_SEED_CLUSTER_KEY = [*_STRAND_KEY, "island"]
_GAP_COLUMNS = ["q_from", "q_to", "r_from", "r_to"]
_GAP_FIELDS = ", ".join(f"{name}: long" for name in _GAP_COLUMNS)
_MERGE_STATE_SCHEMA = f"""hits array<struct<q_start: long, q_end: long, r_start: long, r_end: long, score: long, n_seeds: long>>,
            wanted array<struct<{_GAP_FIELDS}>>"""


def _cluster_seeds(
    matches: ExactMatches, options: SeededOptions, limit: int
) -> DataFrame:
    """Cluster seeds within `max_chain_gap` into sorted `seeds` arrays. Reverse-strand contig positions are negated."""
    seeds, positions = matches.places(
        matches.super_maximal().where(col("occurrences") <= limit)
    )
    seed_hits = (
        spread(seeds.join(positions, "pattern").drop("pattern"), *_STRAND_KEY)
        .withColumn("size", expr("q_end - q_start"))
        .withColumn("r_start", expr("if(is_rev, -ref_start - size, ref_start)"))
        .withColumn("out_of_reach", expr(f"r_start + size + {options.max_chain_gap}"))
    )
    return (
        with_islands(seed_hits, _STRAND_KEY, ("r_start", "out_of_reach"))
        .groupBy(*_SEED_CLUSTER_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(r_start + size AS r_end, q_start, size))) AS seeds"
            )
        )
        .withColumn(
            "bridges", array().cast(f"array<struct<{_GAP_FIELDS}, score: int>>")
        )
    )


def _scored(
    gaps: DataFrame, sequences: DataFrame, tiles: DataFrame, options: SeededOptions
) -> DataFrame:
    key = [*_STRAND_KEY, *_GAP_COLUMNS]
    spans = gaps.selectExpr(
        "*",
        "if(is_rev, -r_to, r_from) AS ref_start",
        "if(is_rev, -r_from, r_to) AS ref_end",
    )
    gap_sequences = with_bases(
        with_bases(spans, sequences, key, ("q_from", "q_to"), "query", READ_KEY),
        tiles,
        key,
        REF_BOUNDS,
    )
    query = orient_sequence("query", col("is_rev"))
    pinned_ends = (compare.PINNED, compare.PINNED)
    min_length = "least(length(query), length(ref))"
    length_diff = "length(ref) - length(query)"
    margin = f"if({min_length} <= {UNBANDED_BASES}, {min_length}, {2 * widest_drift(options)})"
    band = expr(f"least({length_diff}, 0) - {margin}"), expr(
        f"greatest({length_diff}, 0) + {margin}"
    )
    return gap_sequences.withColumn(
        "score",
        compare.best_alignment(query, "ref", options.scoring, band, pinned_ends).score,
    )


def merge_colinear_seeds(
    matches: ExactMatches,
    tiles: DataFrame,
    options: SeededOptions = preset("assembly"),
    limit: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Merge each seed with the preceding colinear hits, and return the resulting hits with `score` and `n_seeds`.

    Two hits merge if the end-to-end score of the intervals that enclose them is at least 90% of the score
    expected from their per-base scores. The end-to-end score is computed by realigning around the junction.
    """
    sequences = materialize_table(
        split_into_tiles(matches.reads, READ_KEY), "sequences"
    )
    tiles = normalised_tiles(tiles)
    merge_udf = compare.arrow_function(
        merge_seeds, _MERGE_STATE_SCHEMA, options=options
    )
    clusters = _cluster_seeds(matches, options, limit)
    completed_hits = []
    while True:
        merge_state = materialize_table(
            clusters.withColumn("walk", merge_udf("seeds", "bridges")), "islands"
        )
        completed_hits.append(
            merge_state.where("size(walk.wanted) = 0").select(
                *_STRAND_KEY, inline("walk.hits")
            )
        )
        if (pending := merge_state.where("size(walk.wanted) > 0")).isEmpty():
            break
        scored_gaps = _scored(
            pending.select(*_SEED_CLUSTER_KEY, inline("walk.wanted")),
            sequences,
            tiles,
            options,
        )
        new_scores = scored_gaps.groupBy(*_SEED_CLUSTER_KEY).agg(
            collect_list(struct(*_GAP_COLUMNS, "score")).alias("new")
        )
        clusters = pending.join(
            prevent_broadcast(new_scores), _SEED_CLUSTER_KEY
        ).selectExpr(*_SEED_CLUSTER_KEY, "seeds", "bridges || new AS bridges")
    return reduce(DataFrame.union, completed_hits).selectExpr(
        *_STRAND_KEY,
        "int(q_start) AS q_start",
        "int(q_end) AS q_end",
        "if(is_rev, -r_end, r_start) AS ref_start",
        "if(is_rev, -r_start, r_end) AS ref_end",
        "int(score) AS score",
        "int(n_seeds) AS n_seeds",
    )
