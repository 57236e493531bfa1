"""Infer repeat families and contig abundance from multi-mapping reads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from strandline.operators.hits import READ_KEY, with_best_hit
from strandline.options import SeededOptions
from strandline.plans.components import connected_components
from strandline.plans.workspace import (
    broadcast_if_small,
    materialize,
    materialize_table,
)


def repeat_families(
    hits: DataFrame, bin_size: int = 1000, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Cluster reference bins linked by multi-mapping reads. Each family is identified by its minimum bin."""
    node_exprs = [
        f"floor({prefix}ref_start / {bin_size}) || ' ' || {prefix}contig"
        for prefix in ("best.", "")
    ]
    edges = (
        with_best_hit(
            hits.where(col("score") >= options.min_score), "contig", "ref_start"
        )
        .where(f"is_rival AND score >= {options.alternative_ratio} * best.score")
        .selectExpr(*node_exprs)
        .toDF("a", "b")
    )
    bins = connected_components(edges.where("a != b")).selectExpr(
        "split(node, ' ', 2)[1] AS contig",
        "bigint(split(node, ' ', 2)[0]) AS bin_no",
        "component",
    )
    families = bins.groupBy("component").agg(
        expr("min((contig, bin_no)) AS least"), expr("count(*) AS size")
    )
    return bins.join(families, "component").selectExpr(
        "contig",
        "bin_no",
        "least.contig AS family_contig",
        "least.bin_no AS family_bin",
        "size AS family_size",
    )


def _build_equivalence_classes(hits: DataFrame, score_tolerance: int) -> DataFrame:
    """Group reads by the set of `contigs` scoring within `score_tolerance` of their best hit.

    Each equivalence class has a read count (`n_reads`) and an ID (`choice`).
    """
    return materialize(
        hits.groupBy(*READ_KEY, "contig")
        .agg(F.max("score").alias("score"))
        .groupBy(*READ_KEY)
        .agg(
            F.max("score").alias("best"),
            collect_list(struct("contig", "score")).alias("found"),
        )
        .groupBy(
            expr(
                f"sort_array(filter(found, hit -> hit.score >= best - {score_tolerance}).contig) AS contigs"
            )
        )
        .agg(count("*").alias("n_reads"))
        .withColumn("choice", monotonically_increasing_id())
    )


def _share(candidates: DataFrame, n_contigs: int, iterations: int) -> DataFrame:
    weighted = candidates.withColumn("weight", lit(1.0))
    total = F.sum("weight").over(Window.partitionBy("choice"))
    for _ in range(iterations):
        shares = weighted.withColumn("share", expr("n_reads * weight") / total).groupBy(
            "contig"
        )
        expected_counts = materialize_table(
            shares.agg(F.sum("share").alias("expected_reads")), "shares"
        )
        weighted = candidates.join(
            broadcast_if_small(expected_counts, n_contigs), "contig"
        )
        weighted = weighted.withColumn("weight", expr("expected_reads / contig_len"))
    return expected_counts


def estimate_contig_abundance(
    hits: DataFrame,
    contigs: DataFrame,
    iterations: int = 20,
    min_score: int = SeededOptions.min_score,
    score_tolerance: int = 5,
) -> DataFrame:
    """Estimate reads per contig by expectation-maximisation (EM), allocating ambiguous reads by coverage.

    Reads with the same candidate contigs collapse into one equivalence class with a count, so each
    iteration processes one row per class and candidate contig, regardless of the number of reads.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    lengths = contigs.select("contig", "contig_len")
    valid_hits = hits.where(col("score") >= min_score).join(lengths, "contig", "semi")
    candidates = _build_equivalence_classes(valid_hits, score_tolerance).selectExpr(
        "choice",
        "n_reads",
        "size(contigs) > 1 AS is_shared",
        "explode(contigs) AS contig",
    )
    candidates = materialize_table(candidates.join(lengths, "contig"), "options")
    counts = candidates.groupBy("contig").agg(
        expr("sum(if(is_shared, 0, n_reads)) AS n_unique"),
        expr("sum(if(is_shared, n_reads, 0)) AS n_shared"),
    )
    return counts.join(_share(candidates, counts.count(), iterations), "contig")
