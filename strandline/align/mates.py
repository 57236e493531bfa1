"""Paired-end alignment: insert size estimation, mate rescue and pair selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit, struct

from strandline.align.algorithms import Algorithm
from strandline.align.extension import READ_COLUMNS, align_in_bands, fetch_for_bands
from strandline.align.index import Index
from strandline.functions import cigar
from strandline.operators import discordant, pairing
from strandline.operators.hits import FRAGMENT_KEY, READ_KEY
from strandline.operators.inserts import (
    InsertModel,
    fit_insert_size_model,
    pair_distances,
    build_fixed_insert_size_model,
)
from strandline.plans.ordering import (
    top_n_per_group,
    number_rows,
    with_prefix_aggregates,
)
from strandline.plans.workspace import (
    CO_PARTITIONED,
    materialize,
    materialize_with,
    prevent_broadcast,
    spread,
)

PAIR_TYPE = """struct<pair_score: int, sub_score: int, n_combinations: long, n_close: long,
                      unpaired_score: int, frac_rep: double>"""
# Hits bucketed by fragment use a bucketed join. Disable auto-broadcast, which their compressed size could trigger.
_FRAGMENT_JOIN_SETTINGS = CO_PARTITIONED | {
    "spark.sql.autoBroadcastJoinThreshold": "-1"
}


def split_runs_into_batches(reads: DataFrame, batch_size: int) -> DataFrame:
    """Split each run into batches of consecutive fragments, each with its own `run_id` of (run, batch_no)."""
    numbered = number_rows(
        reads.select(*FRAGMENT_KEY).distinct(), ["run_id"], ["frag_id"], "_fragment_no"
    )
    batch_id = expr(f"struct(run_id AS run, _fragment_no DIV {batch_size} AS batch_no)")
    batched = (
        spread(reads, *FRAGMENT_KEY)
        .join(numbered, FRAGMENT_KEY)
        .withColumn("run_id", batch_id)
    )
    return materialize(batched.select(reads.columns))


def _forward_fill_model(model: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's model rows, forward-filling from the latest earlier batch with a model if it has none."""
    model = materialize(model)
    fitted_batches = model.selectExpr("run_id", "run_id.batch_no AS own").distinct()
    flagged_batches = batches.join(fitted_batches, "run_id", "left").select(
        "run_id.*", "own"
    )
    latest_fitted = with_prefix_aggregates(
        flagged_batches,
        ["run"],
        ["batch_no"],
        maxima={"inherited": col("own")},
        dense=True,
    )
    source_batches = latest_fitted.selectExpr(
        "(run, batch_no) AS batch", "(run, nvl(own, inherited) AS batch_no) AS run_id"
    )
    return (
        source_batches.join(model, "run_id")
        .withColumn("run_id", col("batch"))
        .drop("batch")
    )


def _confident_distances(hits: DataFrame, algorithm: Algorithm) -> DataFrame:
    distances = pair_distances(
        algorithm.confident_hits(hits.where("can_pair")), algorithm.options.max_insert
    )
    distances = materialize_with(distances, "distances", _FRAGMENT_JOIN_SETTINGS)
    return distances.where("orientation = 'FR'") if algorithm.only_facing else distances


def estimate_insert_model(hits: DataFrame, algorithm: Algorithm) -> DataFrame:
    """Return the insert size model per run and usable orientation: configured, else fitted, else the optional fallback."""
    options = algorithm.options
    runs = hits.select("run_id").distinct()
    if configured := options.insert_size:
        return build_fixed_insert_size_model(
            runs, lit(configured.mean), configured.std, configured.low, configured.high
        )
    fitted = fit_insert_size_model(
        _confident_distances(hits, algorithm), options.min_model_pairs
    ).where("NOT failed")
    model = fitted.withColumn("high", least("high", lit(options.max_insert)))
    if options.model_batch:
        model = _forward_fill_model(model, runs)
    if not options.fallback_insert:
        return model
    fallback = build_fixed_insert_size_model(
        runs,
        lit(options.fallback_insert),
        std=0,
        low=0,
        high=options.fallback_insert - 1,
    )
    return top_n_per_group(
        model.unionByName(fallback, allowMissingColumns=True),
        ["run_id"],
        [desc("n_pairs")],
    )


def _candidate_pairs(
    hits: DataFrame, model: DataFrame, algorithm: Algorithm
) -> DataFrame:
    concordant_pairs = pairing.pair_mate_hits(
        hits.where("can_pair"), model, "ref_start", "merit", "best_merit", "frac_rep"
    )
    forward_first = "if(first.is_rev, second.ref_start <= first.ref_start, first.ref_start <= second.ref_start)"
    return (
        concordant_pairs.where(forward_first)
        if algorithm.only_facing
        else concordant_pairs
    )


def _filter_rescued_hits(
    rescued: DataFrame,
    hits: DataFrame,
    model: DataFrame,
    index: Index,
    algorithm: Algorithm,
) -> DataFrame:
    """Keep rescued hits that are at least as likely as the read's best existing hit in a truly anomalous pair."""

    def alignment_cost(alignment: Column) -> Column:
        return discordant.alignment_penalty(
            alignment, col("nm") - cigar.total(alignment, "ID")
        )

    priors = (
        _confident_distances(hits, algorithm)
        .join(model.select("run_id", "high"), "run_id")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_pairs"),
            expr("count_if(distance > high) AS n_anomalous"),
        )
    )
    existing_costs = hits.groupBy("read_id").agg(
        F.min(alignment_cost(cigar.without_clips("cigar"))).alias("old_cost")
    )
    scoring_columns = {
        "new_cost": alignment_cost(
            cigar.with_clips("q_start", "core", expr("read_len - q_end"))
        ),
        "prior": discordant.anomaly_prior(),
        "ref_len": lit(max(index.reference.n_bases, 1)),
    }
    scored = (
        rescued.join(existing_costs, "read_id", "left")
        .join(priors, "run_id", "left")
        .withColumns(scoring_columns)
    )
    return scored.where(
        col("old_cost").isNull() | (discordant.acceptance_margin() >= 0)
    ).select(rescued.columns)


def rescue_mates(
    hits: DataFrame,
    reads: DataFrame,
    model: InsertModel,
    index: Index,
    algorithm: Algorithm,
) -> DataFrame:
    """Return new hits from aligning each read in the window predicted by a good hit of its mate.

    Only hits without a candidate pair serve as anchors, unless the algorithm sets `searches_paired_mates`.
    """
    options = algorithm.options
    anchors = hits.where("mate > 0 AND can_pair AND NOT is_alt").where(
        algorithm.can_anchor()
    )
    if not algorithm.searches_paired_mates:
        paired_hit_ids = "explode(array(first.hit_id, second.hit_id)) AS hit_id"
        paired_hit_ids = _candidate_pairs(hits, model.rows, algorithm).selectExpr(
            *FRAGMENT_KEY, paired_hit_ids
        )
        unpaired = anchors.join(paired_hit_ids, [*FRAGMENT_KEY, "hit_id"], "anti")
        anchors = materialize_with(
            unpaired.select(*READ_KEY, "contig_id", "is_rev", "five_prime"),
            "alone",
            _FRAGMENT_JOIN_SETTINGS,
        )
    # Merge windows with nearby starts so that a tandem repeat is searched only once.
    window_key = [
        *READ_KEY,
        "contig_id",
        "mate_is_rev",
        expr("floor(mate_from / (high - low + 1))"),
    ]
    search_windows = (
        pairing.join_insert_size_model(anchors, model.rows)
        .withColumns(pairing.expected_mate())
        .withColumn("mate", 3 - col("mate"))
        .transform(spread, *READ_KEY)
        .groupBy(*window_key)
        .agg(F.min("mate_from").alias("mate_from"), F.max("mate_to").alias("mate_to"))
        .selectExpr(
            *READ_KEY, "contig_id", "mate_is_rev AS is_rev", "mate_from", "mate_to"
        )
    )
    bands = search_windows.join(
        prevent_broadcast(reads.select(*READ_COLUMNS, "bases")), READ_KEY
    ).selectExpr(
        "*",
        "mate_from - if(is_rev, read_len - 1, 0) AS low",
        "mate_to - if(is_rev, read_len - 1, 0) AS high",
        "0 AS anchors",
        "0L AS seed_copies",
        "0D AS frac_rep",
    )
    rescued = algorithm.accept_rescued(
        align_in_bands(
            bands, fetch_for_bands(index, 2 * model.widest, options), options
        )
    )
    return (
        _filter_rescued_hits(rescued, hits, model.rows, index, algorithm)
        if algorithm.weighs_rescues
        else rescued
    )


def choose_pairs(hits: DataFrame, model: DataFrame, algorithm: Algorithm) -> DataFrame:
    """Return `chosen_id` and `pair` for both reads of each fragment that scores higher paired than unpaired."""
    options = algorithm.options
    extra_columns = {
        "unpaired_score": expr(
            f"first.best_merit + second.best_merit - {options.unpaired_penalty}"
        ),
        "frac_rep": expr("(first.frac_rep + second.frac_rep) / 2"),
    }
    score = pairing.pair_score(expr("first.merit + second.merit"), options.scoring)
    scored = pairing.with_deviation(
        _candidate_pairs(hits, model, algorithm)
    ).withColumns(extra_columns | {"pair_score": score})
    best_pairs = (
        pairing.select_best_pair(scored, options.scoring.one_difference, *extra_columns)
        .where("pair_score > unpaired_score")
        .withColumn(
            "pair",
            struct(
                "pair_score", "sub_score", "n_combinations", "n_close", *extra_columns
            ).cast(PAIR_TYPE),
        )
        .select(*FRAGMENT_KEY, "pair", "hit_id1", "hit_id2")
        .transform(materialize_with, "pairs", _FRAGMENT_JOIN_SETTINGS)
    )
    return best_pairs.selectExpr(
        *FRAGMENT_KEY, "pair", "stack(2, 1, hit_id1, 2, hit_id2) AS (mate, chosen_id)"
    )
