"""Column expressions for alignment hits: structs with a query interval `q_start`..`q_end` and a reference position."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from strandline.functions.common import clamp, phred_of_count, round_score
from strandline.functions.sam import strand_sign
from strandline.options import LocalOptions, Scoring

MAX_QUALITY = 60
MAX_LOCAL_QUALITY = 250
# Phred points per matching base of score margin over the second-best hit: 10 * log10(4).
PHRED_PER_MATCH = 6.02
# The score margin is down-weighted for alignments of at least this length.
CONFIDENT_LENGTH = 50
# Maximum MAPQ increase that a long read can get from its mate.
MAX_SUPPORT = 20


def five_prime() -> Column:
    """Return the 5' position: the first reference base of a forward hit, or the last of a reverse hit."""
    return expr("if(is_rev, ref_end - 1, ref_start)")


def overlap_length(a: Column, b: Column, axis: str) -> Column:
    """Return the overlap length of two hits on the read (axis "q") or on the contig (axis "ref")."""
    return least(a[f"{axis}_end"], b[f"{axis}_end"]) - greatest(
        a[f"{axis}_start"], b[f"{axis}_start"]
    )


def min_span_length(a: Column, b: Column, axis: str) -> Column:
    return least(
        a[f"{axis}_end"] - a[f"{axis}_start"], b[f"{axis}_end"] - b[f"{axis}_start"]
    )


def compete(a: Column, b: Column) -> Column:
    """Check whether two hits overlap on the read by at least half the length of the shorter hit."""
    return overlap_length(a, b, "q") * 2 >= min_span_length(a, b, "q")


def select_primary_hits(ranked_hits: Column, conflicts=compete) -> Column:
    """Greedily select hits from a best-first array, skipping any that conflict with an already selected hit."""
    return aggregate(
        ranked_hits,
        F.slice(ranked_hits, 1, 0),
        lambda acc, hit: when(
            exists(acc, lambda primary: conflicts(primary, hit)), acc
        ).otherwise(concat(acc, array(hit))),
    )


def find_primary_hit(hit: Column, primary_hits: Column) -> Column:
    """Return the first primary hit that competes with `hit`. A primary hit resolves to itself."""
    return get(F.filter(primary_hits, lambda primary: compete(primary, hit)), 0)


def format_alternative_hit(hit: Column, with_score: bool = False) -> Column:
    """Format a hit as an XA tag entry, or as an XB tag entry if `with_score` is set."""
    position = concat(strand_sign(hit.is_rev), (hit.ref_start + 1).cast("string"))
    fields = [
        hit.contig,
        position,
        hit.cigar,
        hit.nm,
        *([hit.score] if with_score else []),
    ]
    return concat(concat_ws(",", *fields), lit(";"))


def score_margin_to_quality(score_margin: Column, scoring: Scoring) -> Column:
    return round_score(score_margin * PHRED_PER_MATCH / scoring.match)


def tandem_quality_cap(scoring: Scoring) -> Column:
    """Compute the MAPQ upper bound from the margin of `score` over `tandem_score`."""
    return greatest(
        score_margin_to_quality(expr("score - nvl(tandem_score, 0)"), scoring), lit(0)
    )


def is_tandem(options: LocalOptions) -> Column:
    return zeroifnull("tandem_score") >= options.min_score


def mate_supported_quality(mapq: Column, mate_mapq: Column) -> Column:
    """Raise a long read's MAPQ towards that of its concordant mate."""
    return greatest(mapq, least(mapq + MAX_SUPPORT, mate_mapq))


def seeded_quality(scoring: Scoring) -> Column:
    """Compute MAPQ (0..60) from a row's intervals, `score`, `sub_score`, `n_close` and `frac_rep`.

    The score margin over the second-best hit is weighted by sequence identity. MAPQ is then
    reduced for near-optimal alternative hits and for the repetitive fraction of the read.
    """
    length = expr("greatest(q_end - q_start, ref_end - ref_start)")
    identity = 1 - (length * scoring.match - col("score")) / (
        length * (scoring.match + scoring.mismatch)
    )
    weight = (
        identity
        * identity
        * when(length >= CONFIDENT_LENGTH, 3 / log(length)).otherwise(1.0)
    )
    raw_mapq = round_score(
        expr("score - sub_score") * PHRED_PER_MATCH / scoring.match * weight * weight
    )
    mapq = clamp(raw_mapq - phred_of_count(col("n_close") + 1), 0, MAX_QUALITY)
    return round_score(mapq * (1 - zeroifnull("frac_rep")))


def local_threshold(options: LocalOptions) -> Column:
    """Return the minimum score to report. It increases with `read_len` because longer reads have more random matches."""
    length_threshold = round_score(
        log("read_len") * options.length_coefficient * options.scoring.match
    )
    return greatest(lit(options.min_score), length_threshold)


def local_quality(options: LocalOptions) -> Column:
    """Compute MAPQ (0..250) for a long read's local alignment from `score`, `sub_score`, `anchors` and `read_len`."""
    anchor_weight = when(col("anchors") < 2, 0.2).otherwise(1.0)
    score_margin = col("score") - greatest("sub_score", local_threshold(options))
    mapq_per_point = MAX_LOCAL_QUALITY / col("score") + 0.03 / options.scoring.match
    return clamp(
        round_score(anchor_weight * score_margin * mapq_per_point), 0, MAX_LOCAL_QUALITY
    )
