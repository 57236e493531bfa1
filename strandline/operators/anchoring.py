"""Disambiguate the occurrences of a repeated seed using unique seeds from the same fragment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from strandline.operators.matches import MATCH, ExactMatches
from strandline.plans.workspace import materialize_table, prevent_broadcast


def anchor_repeated_seeds(
    matches: ExactMatches, contigs: DataFrame, max_distance: int = 10_000
) -> DataFrame:
    """For each repeated super-maximal match, count the occurrences near an anchor (`n_near`) and find the nearest.

    An anchor is a match of the read or its mate that occurs once. Occurrences are keyed by distinct pattern and
    bin, and each read is joined only to the bins around its anchors, so distant occurrences never fan out the join.
    """
    seeds, positions = matches.places(matches.super_maximal())
    positions = prevent_broadcast(
        materialize_table(
            positions.withColumn("bin", expr(f"ref_start DIV {max_distance}")), "places"
        )
    )
    repeated_seeds = seeds.where("occurrences > 1")
    anchors = (
        seeds.where("occurrences = 1")
        .join(repeated_seeds, "frag_id", "semi")
        .join(positions, "pattern")
        .withColumn("bin", expr("explode(sequence(bin - 1, bin + 1))"))
        .groupBy("frag_id", "contig", "bin")
        .agg(collect_set("ref_start").alias("anchors"))
    )
    nearest = F.min(struct("distance", "contig_id", "ref_start", "is_rev", "contig"))
    anchored = (
        repeated_seeds.join(anchors, "frag_id")
        .join(positions, ["pattern", "contig", "bin"])
        .withColumn(
            "distance",
            expr(
                "int(array_min(transform(anchors, anchor -> abs(ref_start - anchor))))"
            ),
        )
        .where(col("distance") <= max_distance)
        .join(contigs.select("contig", "contig_id"), "contig")
        .groupBy(*MATCH)
        .agg(count("*").alias("n_near"), nearest.alias("nearest"))
    )
    nearest_columns = [
        f"nearest.{name}" for name in ("contig", "is_rev", "ref_start", "distance")
    ]
    return repeated_seeds.join(anchored, MATCH, "left").selectExpr(
        *MATCH, "occurrences", "nvl(n_near, 0) AS n_near", *nearest_columns
    )
