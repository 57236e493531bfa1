"""Rank each read's candidate hits and compute mapping quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from strandline.functions import bounded, cigar, sam
from strandline.functions.common import concat_ordered
from strandline.functions.hits import (
    format_alternative_hit,
    compete,
    find_primary_hit,
    select_primary_hits,
    seeded_quality,
)
from strandline.options import BoundedOptions, SeededOptions
from strandline.plans.workspace import materialize

FRAGMENT_KEY = ["run_id", "frag_id"]
READ_KEY = [*FRAGMENT_KEY, "mate"]


def _query_interval() -> Column:
    return struct("q_start", "q_end")


def hit_sort_key(*fields: str) -> Column:
    """Return a struct that orders hits by descending score, then by `hit_id`."""
    return struct(
        expr("-score AS rank"), "hit_id", "score", "q_start", "q_end", *fields
    )


def with_best_hit(hits: DataFrame, *fields: str) -> DataFrame:
    """Add the read's top-ranked hit as the struct `best`, and flag the hits that compete with it as `is_rival`."""
    best_hits = hits.groupBy(*READ_KEY).agg(F.min(hit_sort_key(*fields)).alias("best"))
    is_competing = (col("hit_id") != col("best.hit_id")) & compete(
        _query_interval(), col("best")
    )
    return hits.join(best_hits, READ_KEY).withColumn("is_rival", is_competing)


def with_leaders(hits: DataFrame) -> DataFrame:
    """Add each hit's primary hit in two variants: `leader_all` considers all hits, while `leader` ignores
    ALT hits unless the hit itself is ALT. A primary hit references itself.

    Only the best hit of each query interval can be primary, so the greedy selection is bounded by the
    number of intervals, however many loci a repetitive read maps to.
    """
    sort_key = struct(
        expr("-score AS rank"), "is_alt", "hit_id", "score", "q_start", "q_end"
    )
    candidates = (
        hits.groupBy(*READ_KEY, "is_alt", "q_start", "q_end")
        .agg(F.min(sort_key).alias("hit"))
        .groupBy(*READ_KEY)
        .agg(sort_array(collect_list("hit")).alias("ranked"))
    )
    primary_hits = candidates.select(
        *READ_KEY,
        select_primary_hits(col("ranked")).alias("of_all"),
        select_primary_hits(expr("filter(ranked, hit -> NOT hit.is_alt)")).alias(
            "of_primary"
        ),
    )
    return (
        hits.join(primary_hits, READ_KEY)
        .withColumn("leader_all", find_primary_hit(_query_interval(), col("of_all")))
        .withColumn(
            "leader",
            find_primary_hit(_query_interval(), expr("if(is_alt, of_all, of_primary)")),
        )
        .drop("of_all", "of_primary")
    )


def mark_primary(hits: DataFrame) -> DataFrame:
    """Return each hit's parent IDs (null if primary), its best child's score, and a better ALT parent's score."""
    ranked = with_leaders(hits).selectExpr(
        "hit_id",
        "is_alt",
        "nullif(leader_all.hit_id, hit_id) AS parent_all",
        "nullif(leader.hit_id, hit_id) AS parent_id",
        "if(leader_all.is_alt AND NOT is_alt, leader_all.score, NULL) AS alt_score",
        "leader.is_alt = is_alt AS like_parent",
        "score",
    )
    ranked = materialize(ranked)
    parent_ids = "array(if(like_parent, parent_id, NULL), if(alt_score IS NULL, NULL, parent_all))"
    children = ranked.selectExpr(f"explode({parent_ids}) AS hit_id", "score")
    best_child = children.groupBy("hit_id").agg(F.max("score").alias("sub_score"))
    return ranked.join(best_child, "hit_id", "left").selectExpr(
        "hit_id",
        "is_alt",
        "parent_all",
        "parent_id",
        "nvl(sub_score, 0) AS sub_score",
        "alt_score",
    )


def alternative_tags(
    hits: DataFrame, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Count each reportable primary hit's close alternatives, and format them as an XA tag if within the limit."""
    close_hits = with_leaders(hits).where(
        f"leader_all.score >= {options.min_score} AND score >= {options.alternative_ratio} * leader_all.score"
    )
    formatted_hits = materialize(
        close_hits.select(
            col("leader_all.hit_id").alias("leader_id"),
            "hit_id",
            "score",
            "is_alt",
            format_alternative_hit(
                struct("contig", "is_rev", "ref_start", "cigar", "nm")
            ).alias("text"),
        )
    )
    counts = formatted_hits.groupBy("leader_id").agg(
        expr("int(count(*) - 1) AS n_alternatives"),
        expr("bool_or(is_alt AND hit_id != leader_id) AS has_alt"),
    )
    within_limit = counts.where(
        f"n_alternatives <= if(has_alt, {options.max_alt_alternatives}, {options.max_alternatives})"
    )
    tags = (
        formatted_hits.where("hit_id != leader_id")
        .join(within_limit, "leader_id", "semi")
        .groupBy("leader_id")
        .agg(concat_ordered("text", -col("score"), "is_alt", "hit_id").alias("xa"))
    )
    return counts.join(tags, "leader_id", "left").withColumnRenamed(
        "leader_id", "hit_id"
    )


def select_reported(
    hits: DataFrame, options: SeededOptions = SeededOptions()
) -> DataFrame:
    """Return each read's output records with SAM flags, for the default mode and with the 5'-most segment primary."""
    reported = (
        with_leaders(hits.where(col("score") >= options.min_score))
        .withColumn("leads", expr("leader.hit_id = hit_id"))
        .where("leads OR (NOT is_alt AND 2L * score >= leader.score)")
    )
    read_window = Window.partitionBy(*READ_KEY)
    rank_window = read_window.orderBy("is_alt", desc("score"), "hit_id")
    five_prime_hit = expr(
        "min(if(leads AND NOT is_alt, struct(q_start, line_no), NULL))"
    ).over(read_window)

    def build_flag_expr(primary_line: str) -> str:
        return f"""CASE WHEN hit_id IS NULL THEN {sam.UNMAPPED} WHEN line_no = {primary_line} THEN 0
                        WHEN leads THEN {sam.SUPPLEMENTARY} ELSE {sam.SECONDARY} END + if(is_rev, {sam.REVERSE}, 0)"""

    return (
        hits.select(*READ_KEY)
        .distinct()
        .join(reported, READ_KEY, "left")
        .withColumn("line_no", row_number().over(rank_window) - 1)
        .withColumn("first_line", zeroifnull(five_prime_hit["line_no"]))
        .selectExpr(
            *READ_KEY,
            "line_no",
            "hit_id",
            f"{build_flag_expr('0')} AS flag",
            f"{build_flag_expr('first_line')} AS flag_5prime",
        )
    )


def mapping_quality(
    hits: DataFrame,
    options: SeededOptions = SeededOptions(),
    preferred: str = "false",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return each read's main hit with `sub_score`, `n_close`, `mapq` and any additional `fields`.

    The main hit has the highest score, but hits matching the SQL predicate `preferred` take priority. ALT hits
    are only considered for reads that have no other hits.
    """
    hit = hit_sort_key(
        "ref_start", "ref_end", "tandem_score", "frac_rep", *fields
    ).alias("hit")
    main_hits = hits.groupBy(*READ_KEY).agg(
        F.min(struct(~expr(preferred), "is_alt", hit)).alias("main")
    )
    is_competing = expr("is_alt = main.is_alt AND hit_id != main.hit.hit_id") & compete(
        _query_interval(), col("main.hit")
    )
    default_sub_score = options.seed_len * options.scoring.match
    return (
        hits.join(main_hits, READ_KEY)
        .withColumn("rival_score", when(is_competing, col("score")))
        .groupBy(*READ_KEY, "main")
        .agg(
            expr(
                f"greatest(nvl(max(rival_score), {default_sub_score}), main.hit.tandem_score) AS sub_score"
            ),
            expr(
                f"int(count_if(rival_score >= main.hit.score - {options.scoring.one_difference})) AS n_close"
            ),
        )
        .select(*READ_KEY, "main.hit.*", "sub_score", "n_close")
        .withColumn("mapq", seeded_quality(options.scoring))
    )


def accuracy_by_quality(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Evaluate control reads' main hits by platform and `mapq`, with observed and expected error rates at or above it.

    A wrong hit on the primary assembly is undecided if the read came from an ALT contig, which may be the same locus.
    """
    from_alt = hits.groupBy(*READ_KEY).agg(
        expr("count_if(is_alt AND is_origin) > 0 AS from_alt")
    )
    is_undecided = "NOT is_alt AND from_alt"
    cumulative_window = Window.partitionBy("platform").orderBy(desc("mapq"))
    n_kept = expr("sum(n_right + n_wrong)").over(cumulative_window)
    expected_errors = expr("sum((n_right + n_wrong) * pow(10, -mapq / 10))").over(
        cumulative_window
    )
    return (
        mapping_quality(hits, fields=["is_alt", "is_origin"])
        .where("is_origin IS NOT NULL")
        .join(from_alt, READ_KEY)
        .join(runs.select("run_id", "platform"), "run_id", "left")
        .groupBy(expr("nvl(platform, 'unlisted') AS platform"), "mapq")
        .agg(
            expr("count_if(is_origin) AS n_right"),
            expr(f"count_if(NOT is_origin AND {is_undecided}) AS n_undecided"),
            expr(f"count_if(NOT is_origin AND NOT ({is_undecided})) AS n_wrong"),
        )
        .withColumn("n_kept", n_kept)
        .withColumn(
            "error_rate", try_divide(F.sum("n_wrong").over(cumulative_window), "n_kept")
        )
        .withColumn("promised_rate", try_divide(expected_errors, "n_kept"))
    )


def end_to_end(hits: DataFrame, options: BoundedOptions) -> DataFrame:
    """Filter to unclipped hits with at most one gap and add their `penalty`."""
    end_to_end_hits = hits.where(
        ~col("cigar").rlike("[SH]") & (cigar.count_gaps("cigar") <= 1)
    )
    return end_to_end_hits.withColumn("penalty", bounded.penalty(options))


def with_max_differences(df: DataFrame, options: BoundedOptions) -> DataFrame:
    """Add `max_differences` for each row's `read_len`, computed once per distinct length."""
    lengths = df.select("read_len").distinct()
    return df.join(
        lengths.withColumn(
            "max_differences", bounded.max_differences("read_len", options)
        ),
        "read_len",
    )


def short_read_mapping_quality(
    hits: DataFrame,
    options: BoundedOptions = BoundedOptions(),
    tiebreaker: str = "xxhash64(hit_id)",
) -> DataFrame:
    """Select one hit per very short read, with its hit counts, mapping quality and number of alternatives to list.

    Ties go to the hit with the lowest `tiebreaker`. The default is a hash, to avoid bias towards any copy of a repeat.
    """
    valid_hits = with_max_differences(end_to_end(hits, options), options).where(
        "nm <= max_differences"
    )
    selected_hit = F.min(
        struct(
            expr(tiebreaker).alias("tie"), "hit_id", "cigar", "nm", "max_differences"
        )
    )
    by_penalty = valid_hits.groupBy(*READ_KEY, "penalty").agg(
        count("*").cast("int").alias("n"), selected_hit.alias("pick")
    )
    suboptimal_levels = f"filter(levels, level -> level.penalty - levels[0].penalty BETWEEN 1 AND {options.mismatch})"
    return (
        by_penalty.groupBy(*READ_KEY)
        .agg(sort_array(collect_list(struct("penalty", "n", "pick"))).alias("levels"))
        .selectExpr(
            *READ_KEY,
            "levels[0] AS best",
            f"aggregate({suboptimal_levels}.n, 0, (so_far, n) -> so_far + n) AS n_other",
        )
        .selectExpr(
            *READ_KEY, "best.pick.*", "best.penalty", "best.n AS n_best", "n_other"
        )
        .withColumn("mapq", bounded.quality())
        .withColumn(
            "n_listed",
            expr(
                f"if(n_best + n_other - 1 <= {options.max_alternatives}, n_best + n_other - 1, 0)"
            ),
        )
        .select(*READ_KEY, "hit_id", "penalty", "n_best", "n_other", "mapq", "n_listed")
    )
