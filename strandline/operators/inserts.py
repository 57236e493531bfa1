"""Estimate the insert size distribution and mate orientation of each run."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from strandline.functions import pairs, sam
from strandline.functions.common import round_score
from strandline.functions.hits import five_prime
from strandline.operators.hits import FRAGMENT_KEY, READ_KEY, with_best_hit
from strandline.operators.records import MIN_CONFIDENT_MAPQ, TEMPLATE_KEY, primary_pairs
from strandline.operators.seeds import SEED_LEN
from strandline.options import MappingOptions
from strandline.plans.quartiles import (
    QUARTILES,
    central_moment,
    with_mean,
    with_quartiles,
)
from strandline.plans.workspace import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
)

MODEL_KEY = ["run_id", "orientation"]
# An orientation is rare if the most common one has more than this many times as many pairs.
RARE_ORIENTATION_RATIO = 20
# IQR multiples beyond the quartiles: the outlier cutoff for mean and std, and the proper-pair bounds.
OUTLIER_IQR_FACTOR = 2
PROPER_IQR_FACTOR = 3
PROPER_STD_FACTOR = 4
MAX_OUTER_SIZE = 100_000
MAPPED_TO_SAME_CONTIG = (
    "first.mapped AND second.mapped AND first.contig = second.contig"
)


class InsertModel(NamedTuple):
    """Materialized, join-ready `rows` for the usable orientations, and the width of their `widest` distance range."""

    rows: DataFrame
    widest: int

    @classmethod
    def of(cls, rows: DataFrame) -> "InsertModel":
        materialized = materialize(rows)
        n_rows, max_width = materialized.selectExpr(
            "count(*)", "nvl(max(high - low + 1), 0)"
        ).first()
        return cls(broadcast_if_small(materialized, n_rows), max_width)


def _iqr_bounds(iqr_factor: int) -> tuple[Column, Column]:
    return expr(f"p25 - {iqr_factor} * (p75 - p25)"), expr(
        f"p75 + {iqr_factor} * (p75 - p25)"
    )


def _is_rare_orientation(min_pairs: int) -> Column:
    max_pairs = F.max("n_pairs").over(Window.partitionBy("run_id"))
    return (col("n_pairs") < min_pairs) | (
        col("n_pairs") * RARE_ORIENTATION_RATIO < max_pairs
    )


def _pair_geometry() -> dict[str, Column]:
    first, second = col("first"), col("second")
    return {
        "orientation": pairs.orientation(first, second),
        "distance": pairs.five_prime_distance(first, second),
    }


def unique_hits(hits: DataFrame, default_sub_score: int = SEED_LEN) -> DataFrame:
    """Return the best hit of each read whose top competing hit scores at most 80% as much."""
    hits_by_read = with_best_hit(
        hits, "contig", "is_rev", "ref_start", "ref_end"
    ).groupBy(*READ_KEY, "best")
    scored = hits_by_read.agg(
        expr(f"nvl(max(if(is_rival, score, NULL)), {default_sub_score}) AS rival_score")
    )
    return scored.where("5L * rival_score <= 4L * best.score").select(
        *READ_KEY, "best.*"
    )


def pair_distances(best_hits: DataFrame, max_insert: int) -> DataFrame:
    """Return (run_id, orientation, distance) for mates at most `max_insert` apart. Expects one hit per mate."""
    locus = struct("contig", "is_rev", five_prime().alias("five_prime"))
    mate_cols = [
        F.max(when(col("mate") == mate, locus)).alias(name)
        for mate, name in [(1, "first"), (2, "second")]
    ]
    same_contig_pairs = (
        best_hits.groupBy(*FRAGMENT_KEY)
        .agg(*mate_cols)
        .where("first.contig = second.contig")
    )
    return (
        same_contig_pairs.withColumns(_pair_geometry())
        .where(col("distance").between(1, max_insert))
        .select(*MODEL_KEY, "distance")
    )


def fit_insert_size_model(
    distances: DataFrame, min_pairs: int = MappingOptions.min_model_pairs
) -> DataFrame:
    """Compute quartiles, outlier-trimmed `mean` and `std`, proper-pair bounds and `failed` per run and orientation."""
    histogram = with_quartiles(
        distances.groupBy(*MODEL_KEY, "distance").count(), MODEL_KEY, "distance", 0.499
    )
    low, high = _iqr_bounds(PROPER_IQR_FACTOR)
    statistics = {name: col(name).cast("int") for name in QUARTILES} | {
        "mean": col("mean"),
        "std": col("std"),
        "low": greatest(
            least(low, round_score(expr(f"mean - {PROPER_STD_FACTOR} * std"))), lit(1)
        ).cast("int"),
        "high": greatest(
            high, round_score(expr(f"mean + {PROPER_STD_FACTOR} * std"))
        ).cast("int"),
    }
    return (
        with_mean(
            histogram,
            MODEL_KEY,
            "distance",
            col("distance").between(*_iqr_bounds(OUTLIER_IQR_FACTOR)),
        )
        .groupBy(*MODEL_KEY, col("total").alias("n_pairs"), *QUARTILES, "mean")
        .agg(sqrt(central_moment("distance", 2)).alias("std"))
        .select(
            *MODEL_KEY,
            "n_pairs",
            *[
                when(col("n_pairs") >= min_pairs, value).alias(name)
                for name, value in statistics.items()
            ],
            _is_rare_orientation(min_pairs).alias("failed"),
        )
    )


def build_fixed_insert_size_model(
    runs: DataFrame,
    mean: Column,
    std: float | None = None,
    low: int | None = None,
    high: int | None = None,
) -> DataFrame:
    """Build an FR-orientation model from a given mean. The standard deviation defaults to 10% of the mean."""
    std_col = mean / 10 if std is None else lit(float(std))
    return runs.where(mean.isNotNull()).select(
        "run_id",
        lit("FR").alias("orientation"),
        mean.cast("double").alias("mean"),
        std_col.alias("std"),
        (
            round_score(mean - PROPER_STD_FACTOR * std_col) if low is None else lit(low)
        ).alias("low"),
        (
            round_score(mean + PROPER_STD_FACTOR * std_col)
            if high is None
            else lit(high)
        ).alias("high"),
    )


def classify_pairs(
    records: DataFrame, options: MappingOptions = MappingOptions()
) -> DataFrame:
    """Classify each pair against the orientations and distances of its run's confidently mapped pairs."""
    is_same_contig = expr(MAPPED_TO_SAME_CONTIG)
    pair_metrics = materialize(
        primary_pairs(records, "mapq").select(
            *TEMPLATE_KEY,
            *[
                when(is_same_contig, value).alias(name)
                for name, value in _pair_geometry().items()
            ],
            expr("int(first.mapped) + int(second.mapped) AS n_mapped"),
            expr("least(first.mapq, second.mapq) AS mapq"),
        )
    )
    confident_pairs = pair_metrics.where(
        f"mapq >= {MIN_CONFIDENT_MAPQ} AND distance BETWEEN 1 AND {options.max_insert}"
    )
    histogram = with_quartiles(
        confident_pairs.groupBy(*MODEL_KEY, "distance").count(),
        MODEL_KEY,
        "distance",
        0.499,
    )
    model = histogram.selectExpr(
        *MODEL_KEY, "total AS n_pairs", "p25", "p75"
    ).distinct()
    low, high = _iqr_bounds(PROPER_IQR_FACTOR)
    pair_class = (
        when(col("n_mapped") == 0, "unmapped")
        .when(col("n_mapped") == 1, "one_mapped")
        .when(col("distance").isNull(), "other_contig")
        .when(expr("nvl(is_rare, true)"), "odd_orientation")
        .when(col("distance") < low, "too_near")
        .when(col("distance") > high, "too_far")
        .otherwise("proper")
    )
    model_lookup = materialize_lookup(
        model.withColumn("is_rare", _is_rare_orientation(options.min_model_pairs))
    )
    return pair_metrics.join(model_lookup, MODEL_KEY, "left").select(
        *TEMPLATE_KEY, "orientation", "distance", pair_class.alias("pair_class")
    )


def size_histogram(
    mates: DataFrame, first: Column, second: Column, max_size: int
) -> DataFrame:
    """Return the pair `count` and maximum `seq_len` per run and outer `size` below `max_size`."""
    sized_pairs = mates.withColumn("size", pairs.outer_distance(first, second)).where(
        col("size") < max_size
    )
    max_seq_len = F.max(greatest(first.seq_len, second.seq_len))
    return sized_pairs.groupBy("run_id", "size").agg(
        count("*").alias("count"), max_seq_len.alias("seq_len")
    )


def confident_size_histogram(
    records: DataFrame, max_size: int = MAX_OUTER_SIZE
) -> DataFrame:
    """Return the `size_histogram` of pairs confidently mapped to the same contig."""
    mates = primary_pairs(records, "mapq", length("seq").alias("seq_len"))
    confident_pairs = mates.where(
        f"{MAPPED_TO_SAME_CONTIG} AND least(first.mapq, second.mapq) >= {MIN_CONFIDENT_MAPQ}"
    )
    return size_histogram(confident_pairs, col("first"), col("second"), max_size)


def outer_size_moments(
    records: DataFrame, max_size: int = MAX_OUTER_SIZE, min_pairs: int = 20
) -> DataFrame:
    """Return the `size_moments` of each run's confidently mapped pairs."""
    return size_moments(confident_size_histogram(records, max_size), min_pairs, 0.5)


def size_moments(
    histogram: DataFrame,
    min_pairs: int,
    rank_offset: float,
    group_cols: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Compute the quartiles and the first four outlier-trimmed moments for each group of a `size_histogram`."""
    low, high = _iqr_bounds(OUTLIER_IQR_FACTOR)
    outlier_bounds = {
        "low": greatest(low, F.max("seq_len").over(Window.partitionBy(*group_cols))),
        "high": high,
    }
    histogram_with_bounds = with_quartiles(
        histogram, group_cols, "size", rank_offset
    ).withColumns(outlier_bounds)
    variance = central_moment("size", 2)
    bound_cols = [col(name).cast("int") for name in [*QUARTILES, *outlier_bounds]]
    moments = (
        with_mean(
            histogram_with_bounds, group_cols, "size", expr("size BETWEEN low AND high")
        )
        .groupBy(*group_cols, col("total").alias("n_pairs"), *bound_cols)
        .agg(
            F.sum("weight").alias("n_used"),
            F.first("mean").alias("mean"),
            sqrt(variance).alias("std"),
            try_divide(central_moment("size", 3), F.pow(variance, 1.5)).alias(
                "skewness"
            ),
            (try_divide(central_moment("size", 4), variance * variance) - 3).alias(
                "kurtosis"
            ),
        )
    )
    has_min_pairs = col("n_pairs") >= min_pairs
    return moments.withColumns(
        {
            name: when(has_min_pairs, col(name))
            for name in moments.columns[len(group_cols) + 1 :]
        }
    )


def approximate_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate per-run quantiles of the stored positive template lengths, with relative error 1 / `accuracy`."""
    valid_records = records.where("rnext = '=' AND tlen > 0").where(
        sam.is_primary() & sam.is_mapped()
    )
    quantiles = percentile_approx(
        "tlen", [percentile / 100 for percentile in percentiles], accuracy
    )
    run_quantiles = valid_records.groupBy("run_id").agg(
        count("*").alias("n_records"), quantiles.alias("tlen")
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "tlen"))
    return run_quantiles.select("run_id", "n_records", exploded_quantiles).select(
        "run_id", "pct", "n_records", "tlen"
    )
