"""Realign each read of a mapped pair near its mate, even if the pair is already concordant.

Seeding can miss a better alignment nearby, or a diverged repeat copy that makes the position ambiguous.
An exhaustive search of the window predicted from the mate's position finds both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from strandline.functions import compare, sam
from strandline.functions.bases import normalise, orient_sequence
from strandline.operators.inserts import PROPER_STD_FACTOR, outer_size_moments
from strandline.operators.realign import true_score
from strandline.operators.records import explode_pair_directions, comparable_pairs
from strandline.operators.reference import (
    REF_BOUNDS,
    WINDOW_BOUNDS,
    normalised_tiles,
    with_bases,
)
from strandline.options import LocalOptions
from strandline.plans.workspace import materialize_lookup

MIN_READ_LEN = 70


def _mate_search_windows(
    records: DataFrame, contigs: DataFrame, min_read_len: int
) -> DataFrame:
    """Return each record with the search window predicted from its mate. Both reads must meet `min_read_len`."""
    moments = (
        outer_size_moments(records)
        .where("mean IS NOT NULL")
        .select("run_id", "mean", "std")
    )
    pairs = comparable_pairs(
        records,
        contigs,
        "cigar",
        "seq",
        zeroifnull(sam.int_tag("XS")).alias("old_sub_score"),
    )
    pairs = pairs.where(
        f"least(length(first.seq), length(second.seq)) >= {min_read_len}"
    )
    margin = f"{PROPER_STD_FACTOR} * std"
    forward = (
        f"other.ref_start + mean - {margin} - length(seq)",
        f"other.ref_start + mean + {margin}",
    )
    reverse = (
        f"other.ref_end - mean - {margin}",
        f"other.ref_end - mean + {margin} + length(seq)",
    )
    start, end = (
        f"floor(if(other.is_rev, {rev}, {fwd}) + 0.499D)"
        for fwd, rev in zip(forward, reverse)
    )
    return (
        explode_pair_directions(
            pairs.join(materialize_lookup(moments), "run_id"), "mean", "std"
        )
        .select("run_id", "own.*", "other", "mean", "std")
        .select(
            *["run_id", "rec_id", "contig", *REF_BOUNDS, "cigar", "old_sub_score"],
            normalise("seq").alias("bases"),
            expr("is_rev = other.is_rev AS turned"),
            expr("other.contig AS window_contig"),
            expr(
                f"greatest({start}, if(other.is_rev, 0, other.ref_start)) AS window_start"
            ),
            expr(f"least({end}, if(other.is_rev, other.ref_end, NULL)) AS window_end"),
        )
    )


def recheck_mates(
    records: DataFrame,
    contigs: DataFrame,
    tiles: DataFrame,
    options: LocalOptions = LocalOptions(),
    min_read_len: int = MIN_READ_LEN,
) -> DataFrame:
    """Rescore each record as `old_score`, find its best alignment near its mate, and derive `sub_score` from both.

    `status` is 'absent' if no alignment qualifies, 'fixed' if the new alignment scores higher,
    'confirmed' if it is at the original position, and 'rival' otherwise. `shifted_score` is the best
    score of an alignment ending elsewhere in the window, as in a tandem repeat.
    """
    tiles = normalised_tiles(tiles)
    min_score = options.min_score
    scored = (
        with_bases(
            _mate_search_windows(records, contigs, min_read_len),
            tiles,
            ["rec_id"],
            REF_BOUNDS,
            "span",
        )
        .withColumn("differences", compare.count_differences("cigar", "bases", "span"))
        .select(
            *["run_id", "rec_id", "old_sub_score", *WINDOW_BOUNDS],
            true_score(col("differences"), options.scoring).alias("old_score"),
            expr(
                "if(contig = window_contig AND NOT turned, ref_start + 1, NULL) AS old_pos"
            ),
            col("window_contig").alias("contig"),
            orient_sequence("bases", col("turned")).alias("query"),
        )
    )
    status = """CASE WHEN found_score = 0 THEN 'absent' WHEN found_score > old_score THEN 'fixed'
                     WHEN found_pos = old_pos THEN 'confirmed' ELSE 'rival' END"""
    sub_score = """CASE status WHEN 'absent' THEN old_sub_score WHEN 'fixed' THEN greatest(shifted_score, old_score)
                               ELSE greatest(old_sub_score, if(status = 'rival', found_score, shifted_score)) END"""
    return (
        with_bases(scored, tiles, ["rec_id"], WINDOW_BOUNDS)
        .withColumn(
            "found", compare.first_best_alignment("query", "ref", options.scoring)
        )
        .withColumn(
            "counts",
            expr(f"found.score >= {min_score} AND length(ref) >= length(query)"),
        )
        .selectExpr(
            "run_id",
            "rec_id",
            "old_score",
            "if(counts, found.score, 0) AS found_score",
            "if(counts, window_start + found.t_start + 1, NULL) AS found_pos",
            f"if(counts AND found.runner_up >= {min_score}, found.runner_up, 0) AS shifted_score",
            "old_pos",
            "old_sub_score",
        )
        .withColumn("status", expr(status))
        .withColumn("sub_score", expr(sub_score))
        .drop("old_pos", "old_sub_score")
    )
