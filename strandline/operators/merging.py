"""Merge overlapping mates into a single, longer read."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    repeat,
    reverse,
    when,
)

from strandline.functions import compare
from strandline.functions.bases import normalise, reverse_complement
from strandline.functions.quality import STANDARD_OFFSET
from strandline.operators.reads import with_standard_qual
from strandline.options import Scoring
from strandline.plans.workspace import spread

SCORING = Scoring.of(mismatch=4, gap_open=2, gap_extend=17, match=5)
MIN_OVERLAP = 10
MAX_ERRORS = 70
ASSUMED_QUALITY = 20


def _orient_mate_pairs(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per complete pair, with mate 2 reverse-complemented onto the strand of mate 1."""
    default_qual = repeat(lit(chr(ASSUMED_QUALITY + STANDARD_OFFSET)), length("seq"))
    seq = normalise("seq")
    qual = coalesce("qual", default_qual)
    fields = {
        "seq1": (1, seq),
        "qual1": (1, qual),
        "seq2": (2, reverse_complement(seq)),
        "qual2": (2, reverse(qual)),
    }
    return (
        spread(with_standard_qual(reads, runs), "frag_id")
        .groupBy("run_id", "frag_id")
        .agg(
            *[
                F.max(when(col("mate") == mate, value)).alias(name)
                for name, (mate, value) in fields.items()
            ]
        )
        .where("seq1 IS NOT NULL AND seq2 IS NOT NULL")
    )


def _ungapped_rejection_reason(min_score: int) -> Column:
    """Return the reason for rejecting the best ungapped overlap, or null if it is accepted.

    A second overlap scoring within 10% of the best suggests a tandem repeat.
    """
    return expr(f"""
        CASE WHEN best.score < {min_score} THEN 'low_score'
             WHEN best.second_size > best.size AND 10 * best.second_score >= 9 * best.score THEN 'tandem'
             WHEN best.second_size < best.size AND best.second_score >= {min_score}
                  AND 10 * (best.second_score + {SCORING.match} * (best.size - best.second_size)) >= 9 * best.score
             THEN 'tandem' END""")


def _consensus() -> Column:
    """Return the consensus base, quality code and mismatch cost at each position of the overlap."""

    def base_calls_sql(seq: str, qual: str) -> str:
        base_call = "named_struct('base', base, 'code', ascii(code))"
        return f"zip_with(split({seq}, ''), split({qual}, ''), (base, code) -> {base_call})"

    min_quality = f"(least(a.code, b.code) - {STANDARD_OFFSET})"
    return expr(
        f"""
        zip_with({base_calls_sql("right(seq1, best.size)", "right(qual1, best.size)")},
                 {base_calls_sql("left(seq2, best.size)", "left(qual2, best.size)")}, (a, b) ->
            CASE WHEN a.base = 'N' THEN named_struct('base', b.base, 'code', b.code, 'cost', 0)
                 WHEN b.base = 'N' THEN named_struct('base', a.base, 'code', a.code, 'cost', 0)
                 WHEN a.base = b.base THEN named_struct('base', a.base, 'code', greatest(a.code, b.code), 'cost', 0)
                 ELSE named_struct('base', if(a.code > b.code, a.base, b.base),
                                   'code', abs(a.code - b.code) + {STANDARD_OFFSET},
                                   'cost', if({min_quality} < 3, 1, 2 * {min_quality})) END)"""
    )


def _merge(pairs: DataFrame, min_overlap: int, max_errors: int) -> DataFrame:
    errors = "aggregate(columns.cost, 0, (so_far, cost) -> so_far + cost) DIV 2"

    def concat_flanks_sql(name: str, consensus: str) -> str:
        prefix = f"left({name}1, length({name}1) - best.size)"
        suffix = f"substr({name}2, best.size + 1)"
        return f"{prefix} || array_join({consensus}, '') || {suffix}"

    merged_exprs = {
        "overlap": "best.size",
        "seq": concat_flanks_sql("seq", "columns.base"),
        "qual": concat_flanks_sql(
            "qual", "transform(columns.code, code -> char(code))"
        ),
    }
    return (
        pairs.withColumn("best", compare.best_overlaps("seq1", "seq2", SCORING))
        .withColumn("outcome", _ungapped_rejection_reason(min_overlap * SCORING.match))
        .withColumn("columns", when(col("outcome").isNull(), _consensus()))
        .withColumn(
            "outcome",
            expr(f"coalesce(outcome, if({errors} > {max_errors}, 'errors', 'merged'))"),
        )
        .withColumns(
            {
                name: expr(f"if(outcome = 'merged', {sql}, NULL)")
                for name, sql in merged_exprs.items()
            }
        )
    )


def merge_pairs(
    reads: DataFrame,
    runs: DataFrame,
    min_overlap: int = MIN_OVERLAP,
    max_errors: int = MAX_ERRORS,
) -> DataFrame:
    """Return each complete pair's `outcome` and, if 'merged', its `overlap` and consensus `seq` and `qual`."""
    merged = _merge(_orient_mate_pairs(reads, runs), min_overlap, max_errors)
    return merged.select("run_id", "frag_id", "outcome", "overlap", "seq", "qual")


def diagnose_pairs(
    reads: DataFrame,
    runs: DataFrame,
    min_overlap: int = MIN_OVERLAP,
    max_errors: int = MAX_ERRORS,
) -> DataFrame:
    """Label each complete pair as 'merged' or with the first of eight rejection reasons that applies.

    In addition to the ungapped check in `merge_pairs`, the mates' best local alignment must be an
    unambiguous, ungapped overlap of the same length, with neither mate overhanging the other's far end.
    """
    min_score = min_overlap * SCORING.match
    outcome = f"""
        CASE WHEN local.score < {min_score} THEN 'low_score'
             WHEN local.q_start > local.t_start THEN 'left_overhang'
             WHEN length(seq1) - local.t_end > length(seq2) - local.q_end THEN 'right_overhang'
             WHEN 10 * local.runner_up >= 9 * local.score THEN 'second_best'
             WHEN local.q_end - local.q_start != local.t_end - local.t_start THEN 'gapped'
             WHEN outcome = 'low_score' OR best.size != length(seq1) - local.t_start + local.q_start
             THEN 'inconsistent' ELSE outcome END"""
    local_alignment = compare.best_alignment("seq2", "seq1", SCORING, runner_up=True)
    merged = _merge(
        _orient_mate_pairs(reads, runs).withColumn("local", local_alignment),
        min_overlap,
        max_errors,
    )
    return merged.select("run_id", "frag_id", expr(outcome).alias("outcome"))


def count_outcomes(pairs: DataFrame) -> DataFrame:
    """Count pairs by run and outcome, returning `n_pairs` and its `share` of the run total."""
    counts = pairs.groupBy("run_id", "outcome").agg(count("*").alias("n_pairs"))
    return counts.withColumn(
        "share", col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("run_id"))
    )
