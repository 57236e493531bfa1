"""Select one hit for each mate of a fragment and compute its mapping quality (MAPQ)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from strandline.functions import bounded, pairs
from strandline.functions.common import clamp, phred_of_count, round_score
from strandline.functions.hits import (
    MAX_QUALITY,
    five_prime,
    score_margin_to_quality,
    tandem_quality_cap,
)
from strandline.operators.hits import (
    FRAGMENT_KEY,
    READ_KEY,
    end_to_end,
    mapping_quality,
    with_leaders,
)
from strandline.operators.inserts import build_fixed_insert_size_model
from strandline.options import BoundedOptions, Scoring, SeededOptions
from strandline.plans.workspace import materialize

# Maximum increase in a mate's MAPQ from paired-end evidence.
MAX_PAIR_BONUS = 40


def max_over_mate(value: Column) -> Column:
    """Return the maximum of `value` over the rows of the fragment's other mate."""
    first, second = (
        F.max(when(col("mate") == mate, value)).over(Window.partitionBy(*FRAGMENT_KEY))
        for mate in (1, 2)
    )
    return when(col("mate") == 1, second).otherwise(first)


def join_insert_size_model(df: DataFrame, model: DataFrame) -> DataFrame:
    """Join the insert size model on `run_id`, repeating each row once per usable orientation."""
    return df.join(
        model.select("run_id", "orientation", "mean", "std", "low", "high"), "run_id"
    )


def expected_mate() -> dict[str, Column]:
    """Return the mate's expected strand and 5' position range, given a hit's `five_prime` and model columns."""
    same_strand = "orientation IN ('FF', 'RR')"
    mate_is_downstream = (
        f"(startswith(orientation, 'F') != (mate = 2 AND {same_strand}))"
    )
    mate_on_right = f"({mate_is_downstream} != is_rev)"
    return {
        "mate_is_rev": expr(f"({same_strand}) = is_rev"),
        "mate_from": expr(f"five_prime + if({mate_on_right}, low, -high)"),
        "mate_to": expr(f"five_prime + if({mate_on_right}, high, -low)"),
    }


def pair_mate_hits(hits: DataFrame, model: DataFrame, *fields: str) -> DataFrame:
    """Return the candidate hit pairs (`first`, `second`) that fit the model, with `distance`, `mean` and `std`.

    Hits are joined on contig and `five_prime` bin, with bins as wide as the maximum insert size. For
    a fragment in a repeat, this pairs each copy only with nearby copies rather than with all of them.
    """
    hit = struct("hit_id", "is_rev", "five_prime", *fields)
    bins = expr(
        "sequence(greatest(mate_from, 0) DIV (high + 1), greatest(mate_to, 0) DIV (high + 1))"
    )
    join_keys = [*FRAGMENT_KEY, "contig", "orientation"]
    mate1 = join_insert_size_model(hits.where("mate = 1"), model).withColumns(
        expected_mate()
    )
    mate1 = mate1.select(
        *join_keys,
        explode(bins).alias("bin"),
        hit.alias("first"),
        *expected_mate(),
        "mean",
        "std",
    )
    mate2 = join_insert_size_model(hits.where("mate = 2"), model).select(
        *join_keys, expr("five_prime DIV (high + 1) AS bin"), hit.alias("second")
    )
    return (
        mate1.join(mate2, [*join_keys, "bin"])
        .where(
            "second.is_rev = mate_is_rev AND second.five_prime BETWEEN mate_from AND mate_to"
        )
        .select(
            *FRAGMENT_KEY,
            "first",
            "second",
            pairs.five_prime_distance(col("first"), col("second")).alias("distance"),
            "mean",
            "std",
        )
    )


def with_deviation(candidates: DataFrame) -> DataFrame:
    """Add `deviation`: the z-score of `distance`, or 0 if the model's standard deviation is zero or null."""
    return candidates.withColumn(
        "deviation", expr("nvl(try_divide(distance - mean, std), 0)")
    )


def pair_score(score_sum: Column, scoring: Scoring) -> Column:
    """Return the mates' summed score, penalised by the log tail probability of the row's `deviation`."""
    insert_score = (
        pairs.MATCHES_PER_NAT
        * (math.log(2) + pairs.log_tail_probability("deviation"))
        * scoring.match
    )
    return greatest(round_score(score_sum + insert_score), lit(0))


def select_best_pair(
    scored: DataFrame, score_tolerance: int, *fields: str
) -> DataFrame:
    """Return each fragment's highest `pair_score` with its `hit_id1`, `hit_id2` and extra `fields`.

    Also returns the second-highest score as `sub_score` (null if none), the candidate count as
    `n_combinations`, and the number of other candidates within `score_tolerance` of `sub_score` as
    `n_close`. Candidates are pre-aggregated to one row per score before being collected per fragment.
    """
    pair = struct(
        expr("first.hit_id AS hit_id1"), expr("second.hit_id AS hit_id2"), *fields
    )
    score_groups = scored.groupBy(*FRAGMENT_KEY, "pair_score").agg(
        count("*").alias("n"), F.min(pair).alias("pick")
    )
    close_groups = (
        f"filter(levels, level -> level.pair_score >= sub_score - {score_tolerance})"
    )
    return (
        score_groups.groupBy(*FRAGMENT_KEY)
        .agg(
            sort_array(
                collect_list(struct("pair_score", "n", "pick")), asc=False
            ).alias("levels"),
            F.sum("n").alias("n_combinations"),
        )
        .withColumns(
            {
                "best": expr("levels[0]"),
                "sub_score": expr("get(levels, int(levels[0].n = 1)).pair_score"),
            }
        )
        .selectExpr(
            *FRAGMENT_KEY,
            "best.pick.*",
            "best.pair_score",
            "sub_score",
            "n_combinations",
            f"greatest(aggregate({close_groups}.n, -1L, (so_far, n) -> so_far + n), 0) AS n_close",
        )
    )


def pair_mapq(
    pair: Column, unpaired_score: Column, frac_rep: Column, scoring: Scoring
) -> Column:
    """Compute the MAPQ of a `select_best_pair` result from its margin over the second-best and unpaired scores."""
    margin = pair.pair_score - greatest(pair.sub_score, unpaired_score, lit(0))
    mapq = clamp(
        score_margin_to_quality(margin, scoring) - phred_of_count(pair.n_close + 1),
        0,
        MAX_QUALITY,
    )
    return round_score(mapq * (1 - frac_rep))


def blended_mapq(single_mapq: Column, paired_mapq: Column) -> Column:
    """Raise a mate's single-end MAPQ towards its pair's MAPQ, by at most `MAX_PAIR_BONUS`."""
    return greatest(single_mapq, least(paired_mapq, single_mapq + MAX_PAIR_BONUS))


def pair_hits(
    hits: DataFrame, model: DataFrame, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Return each fragment's best hit pair and its MAPQ, marked `proper` if it outscores the unpaired mates."""
    candidates = with_deviation(
        pair_mate_hits(hits.withColumn("five_prime", five_prime()), model, "score")
    )
    scored = candidates.withColumn(
        "pair_score", pair_score(expr("first.score + second.score"), options.scoring)
    )
    best = [
        f"min(if(mate = {mate}, struct(-score, hit_id, score, nvl(frac_rep, 0) AS frac_rep), NULL))"
        for mate in (1, 2)
    ]
    unpaired_scores = hits.groupBy(*FRAGMENT_KEY).agg(
        expr(
            f"{best[0]}.score + {best[1]}.score - {options.unpaired_penalty} AS unpaired_score"
        ),
        expr(f"({best[0]}.frac_rep + {best[1]}.frac_rep) / 2 AS frac_rep"),
    )
    mapq = pair_mapq(
        struct("pair_score", "sub_score", "n_close"),
        col("unpaired_score"),
        col("frac_rep"),
        options.scoring,
    )
    return (
        select_best_pair(scored, options.scoring.one_difference)
        .join(unpaired_scores, FRAGMENT_KEY)
        .withColumns(
            {
                "proper": expr("pair_score > unpaired_score"),
                "pair_mapq": mapq,
                "sub_score": zeroifnull("sub_score"),
            }
        )
        .select(
            *FRAGMENT_KEY,
            "hit_id1",
            "hit_id2",
            "pair_score",
            "sub_score",
            "n_close",
            "proper",
            "pair_mapq",
        )
    )


def select_mate_hits(
    hits: DataFrame, model: DataFrame, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Select one final hit per read, with its `single_mapq`, `pair_mapq` and blended `mapq`.

    The best hit pair is used if it is proper and neither mate has a split alignment.
    Otherwise each mate keeps its own best hit, which is on an ALT contig only if it has no other.
    """
    non_alt_hits = hits.where("NOT is_alt")
    segments = with_leaders(
        non_alt_hits.where(col("score") >= options.min_score)
    ).where("leader.hit_id = hit_id")
    split_reads = segments.groupBy(*READ_KEY).count().where("count > 1")
    proper_pairs = (
        pair_hits(non_alt_hits, model, options)
        .where("proper")
        .join(split_reads, FRAGMENT_KEY, "anti")
    )
    flagged = hits.join(
        proper_pairs.select(*FRAGMENT_KEY, "hit_id1", "hit_id2", "pair_mapq"),
        FRAGMENT_KEY,
        "left",
    )
    flagged = materialize(
        flagged.withColumn("proper", expr("nvl(hit_id IN (hit_id1, hit_id2), false)"))
    )
    capped_mapq = least(
        blended_mapq(col("mapq"), col("pair_mapq")), tandem_quality_cap(options.scoring)
    )
    return mapping_quality(
        flagged, options, "proper", ["contig", "is_rev", "proper", "pair_mapq"]
    ).select(
        *READ_KEY,
        "hit_id",
        "contig",
        "is_rev",
        "ref_start",
        "ref_end",
        "proper",
        col("mapq").alias("single_mapq"),
        "pair_mapq",
        when(col("proper"), capped_mapq).otherwise(col("mapq")).alias("mapq"),
    )


def pair_bounded_hits(
    hits: DataFrame, runs: DataFrame, options: BoundedOptions = BoundedOptions()
) -> DataFrame:
    """Return the lowest-cost inward-facing pair of very short mates within the fallback insert limit, with MAPQ."""
    model = build_fixed_insert_size_model(
        runs, lit(options.fallback_insert), low=0, high=options.fallback_insert - 1
    )
    end_to_end_hits = end_to_end(hits, options).withColumn(
        "five_prime", expr("ref_start + if(is_rev, read_len - 1, 0)")
    )
    inward_pairs = (
        pair_mate_hits(end_to_end_hits, model, "ref_start", "read_len", "penalty")
        .withColumn("insert_size", expr("int(distance + 1)"))
        .where(
            "if(first.is_rev, first.ref_start > second.ref_start, second.ref_start > first.ref_start)"
        )
        .where("insert_size >= greatest(first.read_len, second.read_len)")
        .withColumn(
            "pair_score",
            expr(f"-{bounded.COST_PER_PENALTY} * (first.penalty + second.penalty)"),
        )
    )
    mapq = bounded.pair_quality(
        expr("pair_score - sub_score"), col("n_combinations"), options
    )
    return (
        select_best_pair(inward_pairs, 0, "insert_size")
        .withColumns({"cost": -col("pair_score"), "pair_mapq": mapq})
        .select(
            *FRAGMENT_KEY,
            "hit_id1",
            "hit_id2",
            "insert_size",
            "cost",
            "n_combinations",
            "pair_mapq",
        )
    )
