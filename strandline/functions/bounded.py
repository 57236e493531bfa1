"""Column expressions for end-to-end alignment of very short reads with a bounded edit distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, log, when

from strandline.functions import cigar
from strandline.functions.hits import MAX_QUALITY
from strandline.options import BoundedOptions

BASE_ERROR_RATE = 0.02
# MAPQ of a unique best hit: with no suboptimal hits, at the difference limit, and with one suboptimal hit.
UNIQUE_HIT_QUALITY = 37
MAX_DIFFERENCES_QUALITY = 25
MULTI_HIT_QUALITY = 23
# Pair MAPQ when a fragment has only one candidate pair.
UNIQUE_PAIR_QUALITY = 29
# Scale factor from alignment penalties to pair costs.
COST_PER_PENALTY = 10
# Adjustments to pair MAPQ: a bonus when the mate breaks a read's tie, and a penalty when both mates are moved.
TIE_BONUS = 7
BOTH_MOVED_PENALTY = 20


def max_differences(read_len: str, options: BoundedOptions) -> Column:
    """Return the configured limit, or else the smallest positive k with P(errors > k) below the allowed miss rate.

    Errors are Poisson distributed. The terms are computed in log space to avoid underflow on
    long reads.
    """
    if options.max_differences is not None:
        return lit(options.max_differences)
    mean = f"({BASE_ERROR_RATE}D * greatest({read_len}, 1))"
    return expr(f"""
        aggregate(
            sequence(1, int({mean} + 8 * sqrt({mean})) + 8),
            named_struct('log_term', -{mean}, 'tail', 1 - exp(-{mean}), 'k', 1),
            (so_far, k) -> if(k > 1 AND so_far.tail < {options.miss_rate}D, so_far, named_struct(
                'log_term', so_far.log_term + ln({mean} / k),
                'tail', so_far.tail - exp(so_far.log_term + ln({mean} / k)),
                'k', k)),
            so_far -> so_far.k)""")


def mismatches() -> Column:
    return (col("nm") - cigar.total("cigar", "ID")).cast("int")


def penalty(options: BoundedOptions) -> Column:
    """Compute the total mismatch and gap penalty from the `cigar` and `nm` columns."""
    gap_opens = cigar.count_gaps("cigar")
    gap_extensions = cigar.total("cigar", "ID") - gap_opens
    return (
        mismatches() * options.mismatch
        + gap_opens * options.gap_open
        + gap_extensions * options.gap_extend
    ).cast("int")


def _phred(count: Column) -> Column:
    return F.round(log(count) * 4.343).cast("int")


def quality() -> Column:
    """Compute MAPQ from `n_best`, `n_other` (the number of suboptimal hits) and `max_differences`."""
    return (
        when(col("n_best") > 1, 0)
        .when(mismatches() == col("max_differences"), MAX_DIFFERENCES_QUALITY)
        .when(col("n_other") == 0, UNIQUE_HIT_QUALITY)
        .otherwise(greatest(MULTI_HIT_QUALITY - _phred(col("n_other")), lit(0)))
    )


def pair_quality(
    cost_margin: Column, n_combinations: Column, options: BoundedOptions
) -> Column:
    """Compute the MAPQ of the lowest-cost candidate pair from its cost margin over the second best."""
    return (
        when(n_combinations == 1, UNIQUE_PAIR_QUALITY)
        .when(cost_margin > options.mismatch * COST_PER_PENALTY, MULTI_HIT_QUALITY)
        .otherwise(
            greatest(
                floor(cost_margin / 2).cast("int") - _phred(n_combinations - 1), lit(0)
            )
        )
    )


def adjust_mate_quality(
    mapq: Column,
    mate_mapq: Column,
    pair_mapq: Column,
    moved: Column,
    mate_moved: Column,
) -> Column:
    """Adjust a read's MAPQ based on whether pairing moved neither, one or both mates from their best single-end hits."""
    return (
        when(moved & mate_moved, greatest(pair_mapq - BOTH_MOVED_PENALTY, lit(0)))
        .when(moved, least(pair_mapq, mate_mapq))
        .when(mate_moved, mapq)
        .when(mapq == 0, least(pair_mapq + TIE_BONUS, mate_mapq))
        .otherwise(least(mapq + mate_mapq, lit(MAX_QUALITY)))
    )
