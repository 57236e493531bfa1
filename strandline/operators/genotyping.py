"""Call the two alleles of a gene from known allele exons aligned to a donor's unitigs.

A typing is one (donor, gene) combination. Its primary exons are those known for the most alleles.
The cost of an allele on a unitig is its minimum error count there, and a genotype assigns each
unitig to whichever of its two alleles has the lower cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    struct,
    when,
)

from strandline.functions import cigar, sam
from strandline.operators.class_pairs import MAX_COST, find_min_cost_pairs
from strandline.plans.intervals import incremental_coverage
from strandline.plans.ordering import preceding_frame, number_rows
from strandline.plans.workspace import materialize

TYPING_KEY = ["donor_id", "gene"]
# A unitig is ignored if every allele has more than this many errors on it, or if its match is short
# both in absolute length and relative to the exon's longest match.
MAX_UNITIG_ERRORS = 5
MIN_UNITIG_SPAN = 50
MIN_UNITIG_SHARE = 0.8
MAX_INCONSISTENT_SHARE = 0.33
ALLELES_PER_BLOCK = 256


def with_hit_metrics(exon_hits: DataFrame) -> DataFrame:
    """Deduplicate rows and compute `is_primary`, `n_primary` and, for hits, `errors`, `span` and the exon interval."""
    is_hit = expr(
        "unitig IS NOT NULL AND unitig_len IS NOT NULL AND pos IS NOT NULL"
    ) & cigar.is_well_formed("cigar")
    cigar_metrics = {
        "lead": cigar.left_clip("cigar"),
        "tail": cigar.right_clip("cigar"),
        "span": cigar.span("cigar"),
        "aligned": cigar.total("cigar", "MI"),
    }
    clip_errors = "least(lead, greatest(pos - 1, 0)) + least(tail, greatest(unitig_len - (pos - 1) - span, 0))"
    hit_metrics = (
        exon_hits.distinct()
        .withColumn("cigar", when(is_hit, col("cigar")))
        .withColumns(cigar_metrics)
        .withColumn("start", when(sam.is_reverse(), col("tail")).otherwise(col("lead")))
        .selectExpr(
            *TYPING_KEY,
            "allele",
            "exon_no",
            "unitig",
            f"if(cigar IS NULL, NULL, nvl(nm, 0) + {clip_errors}) AS errors",
            "span",
            "start",
            "start + aligned AS end",
            "lead + aligned + tail AS exon_len",
        )
    )
    typing_window = Window.partitionBy(*TYPING_KEY)
    exons = (
        exon_hits.groupBy(*TYPING_KEY, "exon_no")
        .agg(count_distinct("allele").alias("n_alleles"))
        .withColumn(
            "is_primary", col("n_alleles") == F.max("n_alleles").over(typing_window)
        )
        .withColumn("n_primary", count_if("is_primary").over(typing_window).cast("int"))
    )
    return materialize(
        hit_metrics.join(exons.drop("n_alleles"), [*TYPING_KEY, "exon_no"])
    )


def perfect_alleles(hit_metrics: DataFrame) -> DataFrame:
    """Count the exons fully covered by error-free hits, per typing and allele.

    An allele `is_perfect` if this holds for all primary exons.
    """
    exon_key = [*TYPING_KEY, "allele", "exon_no"]
    return (
        hit_metrics.withColumn(
            "covered",
            incremental_coverage(exon_key, ("start", "end"), col("errors") == 0),
        )
        .groupBy(*exon_key, "is_primary", "n_primary")
        .agg(expr("sum(covered) = max(exon_len) AS perfect"))
        .groupBy(*TYPING_KEY, "allele", "n_primary")
        .agg(
            expr("int(count_if(perfect AND is_primary)) AS n_perfect_primary"),
            expr("int(count_if(perfect AND NOT is_primary)) AS n_perfect_other"),
        )
        .withColumn("is_perfect", expr("n_perfect_primary = n_primary"))
    )


def _join_perfect_alleles(hit_metrics: DataFrame) -> DataFrame:
    allele_flags = perfect_alleles(hit_metrics).select(
        *TYPING_KEY, "allele", "is_perfect"
    )
    return hit_metrics.where("errors IS NOT NULL").join(
        allele_flags, [*TYPING_KEY, "allele"]
    )


def _weighted_unitigs(hits: DataFrame) -> DataFrame:
    """Return the unitigs on primary exons, with their `weight` and whether a perfect allele matches them."""
    return (
        hits.where("is_primary")
        .groupBy(*TYPING_KEY, "unitig", "exon_no")
        .agg(
            expr("max(greatest(span - errors, 1)) AS weight"),
            expr("bool_or(is_perfect AND errors = 0) AS consistent"),
        )
        .groupBy(*TYPING_KEY, "unitig")
        .agg(F.sum("weight").alias("weight"), bool_or("consistent").alias("consistent"))
    )


def _aggregate_consistency(unitigs: DataFrame) -> DataFrame:
    return unitigs.groupBy(*TYPING_KEY).agg(
        expr("sum(if(consistent, weight, 0)) AS consistent_len"),
        expr("sum(if(consistent, 0, weight)) AS inconsistent_len"),
        expr("int(count_if(NOT consistent)) AS n_inconsistent"),
        expr(
            f"sum(if(consistent, 0, weight)) < {MAX_INCONSISTENT_SHARE} * sum(weight) AS try_perfect"
        ),
    )


def unitig_consistency(hit_metrics: DataFrame) -> DataFrame:
    """Report how much of each typing's assembly matches the perfect alleles, and whether that is enough to rely on."""
    return _aggregate_consistency(_weighted_unitigs(_join_perfect_alleles(hit_metrics)))


def _cost_vectors(hits: DataFrame, typing_key: Sequence[str]) -> DataFrame:
    """Build a `costs` vector for each allele and exon with hits, over the exon's reliable unitigs sorted by name."""
    exon_key = [*typing_key, "exon_no"]
    is_reliable = f"errors <= {MAX_UNITIG_ERRORS} AND (span >= {MIN_UNITIG_SPAN} OR span >= {MIN_UNITIG_SHARE} * longest)"
    unitigs = (
        hits.groupBy(*exon_key, "unitig")
        .agg(F.min("errors").alias("errors"), F.max("span").alias("span"))
        .withColumn("longest", F.max("span").over(Window.partitionBy(*exon_key)))
        .groupBy(*exon_key)
        .agg(
            expr(
                f"sort_array(collect_list(if({is_reliable}, unitig, NULL))) AS unitigs"
            )
        )
    )
    cost = f"int(least(array_min(filter(found, hit -> hit.unitig = name).errors), {MAX_COST}))"
    return (
        hits.groupBy(*exon_key, "is_primary", "n_primary", "allele")
        .agg(collect_set(struct("unitig", "errors")).alias("found"))
        .join(unitigs, exon_key)
        .selectExpr(
            *exon_key,
            "is_primary",
            "n_primary",
            "allele",
            f"transform(unitigs, name -> {cost}) AS costs",
        )
    )


def _select_min_cost_classes(
    vectors: DataFrame, typing_key: list[str], block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Group alleles with equal costs into classes.

    Return the class pairs from `find_min_cost_pairs` and the class members as (*typing_key, first, allele).
    """
    alleles = materialize(
        vectors.where("is_primary")
        .groupBy(*typing_key, "allele", "n_primary")
        .agg(expr("sort_array(collect_list(struct(exon_no, costs))).costs AS costs"))
        .where("size(costs) = n_primary")
    )
    classes = materialize(
        alleles.groupBy(*typing_key, "costs").agg(
            F.min("allele").alias("first"), F.max("allele").alias("last")
        )
    )
    members = alleles.join(classes, [*typing_key, "costs"]).select(
        *typing_key, "first", "allele"
    )
    return find_min_cost_pairs(classes, typing_key, block_size), members


def _best_primary_exon_genotypes(
    vectors: DataFrame, typing_key: list[str], block_size: int
) -> DataFrame:
    """Return each typing's minimum-cost genotypes (allele1, allele2, primary_cost) without enumerating the others."""
    best_pairs, members = _select_min_cost_classes(vectors, typing_key, block_size)
    with_allele1 = best_pairs.join(
        members.toDF(*typing_key, "class1", "allele1"), [*typing_key, "class1"]
    )
    heterozygous = with_allele1.where("NOT homozygous").join(
        members.toDF(*typing_key, "class2", "allele2"), [*typing_key, "class2"]
    )
    homozygous = with_allele1.where("homozygous").withColumn("allele2", col("allele1"))
    genotypes = heterozygous.where("allele1 < allele2").unionByName(homozygous)
    return materialize(
        genotypes.selectExpr(*typing_key, "allele1", "allele2", "cost AS primary_cost")
    )


def _tiebreak_order() -> list[Column]:
    """Return sort keys that break ties in favour of common alleles: no suffix letter, then low protein numbers."""
    suffix_flags = [
        rf"int({allele} RLIKE r'[A-Z]\z')" for allele in ("allele1", "allele2")
    ]
    protein_numbers = [
        f"nvl(try_cast(regexp_extract({allele}, '^[^:]*:([0-9]+)') AS decimal(30)), 0)"
        for allele in ("allele1", "allele2")
    ]
    return [
        expr(" + ".join(suffix_flags)),
        expr(" + ".join(protein_numbers)),
        col("allele2"),
        col("allele1"),
    ]


def _rank_genotypes(genotypes: DataFrame, *order_by: Column) -> DataFrame:
    ranked = number_rows(
        genotypes, TYPING_KEY, [*order_by, *_tiebreak_order()], "rank_no"
    )
    return ranked.withColumn("rank_no", expr("int(rank_no + 1)"))


def genotype_on_primary_exons(
    hit_metrics: DataFrame, block_size: int = ALLELES_PER_BLOCK
) -> DataFrame:
    """Return the genotypes with the lowest `total_cost` on the primary exons, with a 1-based `rank_no`."""
    vectors = _cost_vectors(
        hit_metrics.where("errors IS NOT NULL AND is_primary"), TYPING_KEY
    )
    return _rank_genotypes(
        _best_primary_exon_genotypes(vectors, TYPING_KEY, block_size)
    ).withColumnRenamed("primary_cost", "total_cost")


def tied_classes(
    hit_metrics: DataFrame, block_size: int = ALLELES_PER_BLOCK
) -> DataFrame:
    """Return the genotypes of `genotype_on_primary_exons` as class pairs, each with its count `n_genotypes`.

    A class holds alleles that are indistinguishable on the primary exons, and is named after its first allele.
    Even large classes produce one row per pair, and are counted in one pass over their sorted allele names.
    """
    vectors = _cost_vectors(
        hit_metrics.where("errors IS NOT NULL AND is_primary"), TYPING_KEY
    )
    best_pairs, members = _select_min_cost_classes(vectors, TYPING_KEY, block_size)
    pair_key = [*TYPING_KEY, "class1", "class2", "homozygous"]
    n_partners = count_if(col("side") == 0).over(
        preceding_frame(Window.partitionBy(*pair_key).orderBy("allele", desc("side")))
    )
    return (
        best_pairs.selectExpr("*", "posexplode(array(class1, class2)) AS (side, first)")
        .join(members, [*TYPING_KEY, "first"])
        .withColumn("n_partners", n_partners)
        .groupBy(*pair_key, col("cost").alias("total_cost"))
        .agg(expr("sum(side * if(homozygous, 1, n_partners)) AS n_genotypes"))
    )


def _with_other_exons(
    genotypes: DataFrame, vectors: DataFrame, typing_key: list[str]
) -> DataFrame:
    """Add `total_cost` and `n_exons` over all exons known for both alleles.

    An exon that no genotype explains is skipped: the assembly probably lacks one of its copies.
    """
    exon_key = [*typing_key, "exon_no"]
    genotype_key = [*typing_key, "allele1", "allele2"]
    non_primary = vectors.where("NOT is_primary").select(*exon_key, "allele", "costs")
    both_used = "size(array_distinct(zip_with(costs1, costs2, (a, b) -> a < b))) = 2"
    min_cost_sum = "aggregate(zip_with(costs1, costs2, (a, b) -> least(a, b)), 0, (so_far, cost) -> so_far + cost)"
    costs = (
        genotypes.join(
            non_primary.toDF(*exon_key, "allele1", "costs1"), [*typing_key, "allele1"]
        )
        .join(non_primary.toDF(*exon_key, "allele2", "costs2"), [*exon_key, "allele2"])
        .selectExpr(
            *genotype_key,
            "exon_no",
            f"if(allele1 = allele2 OR {both_used}, {min_cost_sum}, {MAX_COST}) AS cost",
        )
    )
    explained_exons = costs.where(col("cost") < MAX_COST).select(*exon_key).distinct()
    filtered_costs = costs.join(explained_exons, exon_key)
    totals = filtered_costs.groupBy(*genotype_key).agg(
        F.sum("cost").alias("other_cost"), count("*").alias("n_other")
    )
    return (
        genotypes.join(totals, genotype_key, "left")
        .join(vectors.select(*typing_key, "n_primary").distinct(), typing_key)
        .selectExpr(
            *genotype_key,
            "primary_cost",
            f"int(least(primary_cost + nvl(other_cost, 0), {MAX_COST})) AS total_cost",
            "int(n_primary + nvl(n_other, 0)) AS n_exons",
        )
    )


def call_genotypes(
    hit_metrics: DataFrame, block_size: int = ALLELES_PER_BLOCK
) -> DataFrame:
    """Rank each typing's genotypes over all exons and return those within one error of the best.

    The 'imperfect' `mode` uses all alleles and unitigs. Where perfect alleles explain most of the
    assembly, the 'perfect' mode repeats the search with only those alleles, excluding inconsistent
    unitigs, and is selected if it scores strictly better. Both modes run in the same pass.
    """
    hits = materialize(_join_perfect_alleles(hit_metrics))
    unitigs = _weighted_unitigs(hits)
    in_perfect_mode = "try_perfect AND is_perfect AND nvl(consistent, true)"
    modes = f"if({in_perfect_mode}, array('imperfect', 'perfect'), array('imperfect'))"
    hits_by_mode = (
        hits.join(unitigs.drop("weight"), [*TYPING_KEY, "unitig"], "left")
        .join(
            _aggregate_consistency(unitigs).select(*TYPING_KEY, "try_perfect"),
            TYPING_KEY,
        )
        .withColumn("mode", explode(expr(modes)))
    )
    typing_key = [*TYPING_KEY, "mode"]
    vectors = materialize(_cost_vectors(materialize(hits_by_mode), typing_key))
    scored = materialize(
        _with_other_exons(
            _best_primary_exon_genotypes(vectors, typing_key, block_size),
            vectors,
            typing_key,
        )
    )
    best = scored.groupBy(*TYPING_KEY).agg(
        F.min(struct("primary_cost", "total_cost", "mode")).alias("best")
    )
    calls = (
        scored.join(best, TYPING_KEY)
        .where("mode = best.mode AND total_cost <= best.total_cost + 1")
        .drop("best")
    )
    return _rank_genotypes(calls, col("total_cost"), -col("n_exons"))
