"""Seed extension: extend each seed of a read into an alignment region, stopping at a score drop-off."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, when

from strandline.functions import cigar
from strandline.functions.bases import orient_sequence
from strandline.functions.compare import arrow_function
from strandline.kernels.seed_growth import grow_seeds
from strandline.operators.matches import ExactMatches
from strandline.operators.reads import READ_KEY
from strandline.operators.reference import (
    REF_BOUNDS,
    WINDOW_BOUNDS,
    normalised_tiles,
    with_bases,
)
from strandline.operators.seeds import MAX_OCCURRENCES
from strandline.options import SeededOptions
from strandline.plans.intervals import overlap_join
from strandline.plans.ordering import top_n_per_group
from strandline.plans.workspace import materialize

# The longest seed in each band of diagonals is extended first, since its region usually contains the others.
DIAGONALS_PER_BAND = 16
_STRAND_KEY = [*READ_KEY, "read_len", "contig", "is_rev"]
_BAND_KEY = [*_STRAND_KEY, "lane"]
_SEED_COLUMNS = ["q", "size", "seed_start"]
_REGION_COLUMNS = ["ref_start", "ref_end", "q_start", "q_end", "core", "score", "nm"]
_IS_SEED_CONTAINED = "q_start <= q AND q + size <= q_end AND ref_start <= seed_start AND seed_end <= ref_end"


def extend_seeds(
    matches: ExactMatches,
    tiles: DataFrame,
    options: SeededOptions = SeededOptions(),
    limit: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Return each read's distinct regions, ranked by score, with the total contained seed length in `seed_bases`.

    Seeds are the hits of super-maximal matches with at most `limit` occurrences. Every seed is contained in a region.
    Within a region, no segment lowers the score by more than `max_score_drop` plus its net gap length.
    """
    intervals, occurrences = matches.places(
        matches.super_maximal().where(col("occurrences") <= limit)
    )
    seeds = materialize(
        intervals.join(matches.reads.select(*READ_KEY, "read_len"), READ_KEY)
        .join(occurrences, "pattern")
        .withColumns(
            {
                "q": expr("if(is_rev, read_len - q_end, q_start)"),
                "size": expr("q_end - q_start"),
            }
        )
        .withColumn("lane", floor(expr("ref_start - q") / DIAGONALS_PER_BAND))
        .selectExpr(
            *_BAND_KEY,
            "q",
            "size",
            "ref_start AS seed_start",
            "ref_start + size AS seed_end",
        )
    )
    longest_seeds = top_n_per_group(seeds, _BAND_KEY, [desc("size"), "q", "seed_start"])
    initial_regions = materialize(
        _extend_to_regions(longest_seeds, matches.reads, tiles, options)
    )
    # A contained seed can still score higher if it is a tandem shift of the longest seed, or that seed hit the drift limit.
    drift = (
        "greatest(abs(ref_start - q_start - diagonal), abs(ref_end - q_end - diagonal))"
    )
    is_covered = (
        f"{_IS_SEED_CONTAINED} AND {drift} < {options.max_drift - DIAGONALS_PER_BAND}"
    )
    pending_seeds = seeds.join(initial_regions, _BAND_KEY).where(
        f"if(q = grown_q, seed_start - q != diagonal, NOT ({is_covered}))"
    )
    regions = (
        initial_regions.union(
            _extend_to_regions(pending_seeds, matches.reads, tiles, options)
        )
        .select(*_STRAND_KEY, *_REGION_COLUMNS)
        .distinct()
    )
    rank_window = Window.partitionBy(*READ_KEY).orderBy(
        desc("score"), "contig", "is_rev", *_REGION_COLUMNS
    )
    return (
        overlap_join(
            regions, REF_BOUNDS, seeds, ("seed_start", "seed_end"), _STRAND_KEY
        )
        .where(_IS_SEED_CONTAINED)
        .groupBy(*_STRAND_KEY, *_REGION_COLUMNS)
        .agg(F.sum("size").cast("int").alias("seed_bases"))
        .select(
            *READ_KEY,
            (row_number().over(rank_window) - 1).alias("region_no"),
            col("contig").alias("rname"),
            "is_rev",
            expr("ref_start + 1 AS pos"),
            cigar.with_clips("q_start", "core", expr("read_len - q_end")).alias(
                "cigar"
            ),
            "score",
            "nm",
            "seed_bases",
        )
    )


def _extend_to_regions(
    seeds: DataFrame, reads: DataFrame, tiles: DataFrame, options: SeededOptions
) -> DataFrame:
    """Extend each seed on the forward-oriented read, keeping the seed's start (`grown_q`) and `diagonal`."""
    windows = (
        seeds.selectExpr(*_BAND_KEY, *_SEED_COLUMNS, "seed_start - q AS diagonal")
        .join(reads.select(*READ_KEY, "bases"), READ_KEY)
        .withColumn(
            "window_start", expr(f"greatest(diagonal - {options.max_drift}, 0)")
        )
        .withColumn("window_end", expr(f"diagonal + read_len + {options.max_drift}"))
    )
    return_schema = "score int, nm int, q_start int, q_end int, t_start int, t_end int, cigar string"
    extend_udf = arrow_function(grow_seeds, return_schema, options=options)
    clip_penalties = options.clip_5prime, options.clip_3prime
    oriented_penalties = [
        when(col("is_rev"), rev).otherwise(fwd)
        for fwd, rev in (clip_penalties, clip_penalties[::-1])
    ]
    alignment = extend_udf(
        orient_sequence("bases", col("is_rev")),
        "ref",
        "q",
        expr("seed_start - window_start"),
        "size",
        *oriented_penalties,
    )
    return (
        with_bases(
            windows,
            normalised_tiles(tiles),
            [*_STRAND_KEY, *_SEED_COLUMNS],
            WINDOW_BOUNDS,
        )
        .withColumn("found", alignment)
        .selectExpr(
            *_BAND_KEY,
            "q AS grown_q",
            "diagonal",
            "window_start + found.t_start AS ref_start",
            "window_start + found.t_end AS ref_end",
            "found.cigar AS core",
            *[f"found.{field}" for field in ("q_start", "q_end", "score", "nm")],
        )
    )
