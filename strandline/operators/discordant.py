"""Estimate how likely discordant pairs are to be true anomalies, and realign mates near their partners."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, length, lit, log, when

from strandline.functions import cigar, compare, pairs
from strandline.functions.bases import count_ambiguous, normalise, orient_sequence
from strandline.functions.common import round_score
from strandline.operators.inserts import confident_size_histogram, size_moments
from strandline.operators.records import (
    TEMPLATE_KEY,
    explode_pair_directions,
    comparable_pairs,
)
from strandline.operators.reference import (
    REF_BOUNDS,
    WINDOW_BOUNDS,
    normalised_tiles,
    with_bases,
)
from strandline.options import BoundedOptions, Scoring
from strandline.plans.workspace import materialize_lookup, materialize

# The assumed rate of chimeric pairs, and the fraction of pairs above `max_size` assumed to be true anomalies.
CHIMERA_RATE = 1e-5
TRUE_ANOMALY_SHARE = 0.01
SEARCH_SCORING = Scoring.of(3, 5, 1)
MIN_SCORE = 20
# Relative alignment penalties, and the factor that converts them to the Phred scale.
ALIGNMENT_PENALTIES = {"mismatch": 9, "gap": 11, "gap_base": 2, "clipped_base": 3}
PHRED_PER_COST = 8 / 3


def anomaly_prior() -> Column:
    """Return the prior probability of a true anomaly, given that `n_anomalous` of `n_pairs` map too far apart."""
    return greatest(
        lit(CHIMERA_RATE),
        TRUE_ANOMALY_SHARE * (col("n_anomalous") + 0.01) / col("n_pairs"),
    )


def priors_from_histogram(
    histogram: DataFrame, contigs: DataFrame, group_key: Sequence[str]
) -> DataFrame:
    """Estimate the insert size cutoff `max_size` and the anomaly `prior` for each histogram group with enough pairs."""
    log_chimera_prob = log(2 * CHIMERA_RATE * expr("(mean + spreads * std) / ref_len"))
    cutoffs = (
        size_moments(histogram, BoundedOptions.min_model_pairs, 0.5, group_key)
        .where("mean IS NOT NULL")
        .withColumn("ref_len", contigs.agg(F.sum("contig_len")).scalar())
        .withColumn(
            "spreads",
            explode(expr("transform(sequence(100, 1000), percent -> percent / 100D)")),
        )
        .where(
            (pairs.log_tail_probability("spreads") < log_chimera_prob)
            | (col("spreads") == 10)
        )
        .groupBy(*group_key, "n_pairs", "mean", "std", "ref_len")
        .agg(F.min(round_score(expr("mean + spreads * std"))).alias("max_size"))
    )
    grouped = histogram.join(cutoffs, list(group_key)).groupBy(cutoffs.columns)
    return grouped.agg(
        expr("sum(if(size > max_size, count, 0)) AS n_anomalous")
    ).withColumn("prior", anomaly_prior())


def anomaly_priors(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Estimate each run's anomaly `prior` and the `max_size` above which a chimera is more likely than a long insert."""
    return priors_from_histogram(
        materialize(confident_size_histogram(records)), contigs, ["run_id"]
    )


def alignment_penalty(alignment: Column, mismatches: Column) -> Column:
    """Return the Phred-scaled penalty of an alignment from its CIGAR and mismatch count."""
    error_counts = {
        "mismatch": mismatches,
        "gap": cigar.count_gaps(alignment),
        "gap_base": cigar.total(alignment, "ID"),
        "clipped_base": cigar.total(alignment, "S"),
    }
    return F.round(
        PHRED_PER_COST
        * sum(ALIGNMENT_PENALTIES[name] * count for name, count in error_counts.items())
    )


def acceptance_margin() -> Column:
    """Return the Phred-scaled margin of a realigned mate (`new_cost`) over its discordant alignment (`old_cost`)."""
    return expr("int(floor(old_cost - new_cost - 2 - 4.343D * ln(prior / ref_len)))")


def _penalty_against_reference(
    alignment: Column, bases: Column, ref_bases: Column
) -> Column:
    return alignment_penalty(
        alignment, compare.count_differences(alignment, bases, ref_bases).mismatches
    )


def _build_search_windows(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Return both records of each discordant pair, each with its `query` and the search window implied by its mate."""
    first, second = col("first"), col("second")
    discordant_pairs = (
        comparable_pairs(records, contigs, "mapq", "cigar", "seq")
        .where(greatest(first.mapq, second.mapq) >= BoundedOptions.rescue_quality)
        .join(materialize_lookup(anomaly_priors(records, contigs)), "run_id")
        .where(
            ~pairs.is_inward_facing(first, second)
            | (pairs.outer_distance(first, second) > col("max_size"))
        )
    )
    start = """floor(if(other.is_rev, other.ref_end - mean - 3 * std - 0.5D * length(bases),
                        other.ref_start + mean - 3 * std - 1.5D * length(bases)))"""
    end = f"{start} + floor(6 * std + 2 * length(bases))"
    return (
        explode_pair_directions(discordant_pairs, "mean", "std", "prior", "ref_len")
        .select(*TEMPLATE_KEY, "own.*", "other", "mean", "std", "prior", "ref_len")
        .withColumn("bases", normalise("seq"))
        .withColumn("query", orient_sequence("bases", expr("is_rev = other.is_rev")))
        .selectExpr(
            "*",
            f"greatest({start}, if(other.is_rev, 0, other.ref_end)) AS window_start",
            f"least({end}, if(other.is_rev, other.ref_start, NULL)) AS window_end",
        )
    )


def realign_discordant_pairs(
    records: DataFrame, contigs: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Realign each discordant mate near its partner, setting `accepted` if its `margin` over a true anomaly is >= 0.

    A realignment is valid only if it reaches `MIN_SCORE`, is not tied with another, and the read is mostly unambiguous.
    """
    tiles = normalised_tiles(tiles)
    with_old_cost = with_bases(
        _build_search_windows(records, contigs), tiles, ["rec_id"], REF_BOUNDS, "span"
    ).withColumns(
        {
            "old_cost": _penalty_against_reference(
                col("cigar"), col("bases"), col("span")
            ),
            "contig": col("other.contig"),
        }
    )
    has_low_ambiguity = 4 * count_ambiguous("bases") < length("bases")
    is_valid = (
        expr(f"found.score >= {MIN_SCORE} AND found.tie_reach <= found.score")
        & has_low_ambiguity
    )
    new_cigar = cigar.with_clips(
        "found.q_start", "found.cigar", expr("length(query) - found.q_end")
    )
    new_ref_bases = expr("substr(ref, found.t_start + 1, found.t_end - found.t_start)")
    return (
        with_bases(with_old_cost, tiles, ["rec_id"], WINDOW_BOUNDS)
        .withColumn(
            "found",
            compare.best_alignment("query", "ref", SEARCH_SCORING, runner_up=True),
        )
        .withColumn(
            "new_cost",
            _penalty_against_reference(new_cigar, col("query"), new_ref_bases),
        )
        .select(
            *TEMPLATE_KEY,
            "rec_id",
            "found.score",
            when(is_valid, expr("window_start + found.t_start + 1")).alias("new_pos"),
            when(is_valid, new_cigar).alias("new_cigar"),
            when(is_valid, acceptance_margin()).alias("margin"),
        )
        .withColumn("accepted", expr("nvl(margin >= 0, false)"))
    )
