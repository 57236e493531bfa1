"""Per-batch insert size models for each run. A batch with too few pairs reuses the last fitted model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    when,
)

from strandline.functions import pairs
from strandline.operators.discordant import priors_from_histogram
from strandline.operators.inserts import MAX_OUTER_SIZE, MAPPED_TO_SAME_CONTIG
from strandline.operators.records import MIN_CONFIDENT_MAPQ, primary_pairs
from strandline.options import BoundedOptions
from strandline.plans.ordering import number_rows, with_prefix_aggregates
from strandline.plans.workspace import materialize

BATCH_PAIRS = 1 << 18
SERIES_KEY = ["batch_size", "run_id"]
BATCH_KEY = [*SERIES_KEY, "batch_no"]
# `max_size` is at most ten standard deviations above the mean, and a standard deviation is at most half the size range.
_INSERT_SIZE_CAP = 6 * MAX_OUTER_SIZE


def _pairs_with_insert_size(records: DataFrame) -> DataFrame:
    """Number each run's pairs as `pair_no`, and compute `size`, `confident` and `facing` for same-contig pairs."""
    first = col("first")
    second = col("second")
    same_contig = expr(MAPPED_TO_SAME_CONTIG)
    size = when(same_contig, pairs.outer_distance(first, second))
    pair_metrics = primary_pairs(
        records, "mapq", length("seq").alias("seq_len")
    ).select(
        "run_id",
        least(first.rec_id, second.rec_id).alias("rec_id"),
        size.alias("size"),
        greatest(first.seq_len, second.seq_len).alias("seq_len"),
        (
            (size < MAX_OUTER_SIZE)
            & (least(first.mapq, second.mapq) >= MIN_CONFIDENT_MAPQ)
        ).alias("confident"),
        (same_contig & pairs.is_inward_facing(first, second)).alias("facing"),
    )
    return number_rows(materialize(pair_metrics), ["run_id"], ["rec_id"], "pair_no")


def batch_histograms(
    records: DataFrame, batch_sizes: Sequence[int] = (BATCH_PAIRS,)
) -> DataFrame:
    """Count all, inward-facing and confident pairs per batch and `size`, with the confident pairs' max `seq_len`."""
    if min(batch_sizes) < 1:
        raise ValueError("a batch must hold at least one pair")
    return materialize(
        _pairs_with_insert_size(records)
        .withColumn("batch_size", explode(lit(sorted(set(batch_sizes)))))
        .groupBy(*SERIES_KEY, expr("pair_no DIV batch_size AS batch_no"), "size")
        .agg(
            count("*").alias("n_all"),
            count_if("facing").alias("n_facing"),
            count_if("confident").alias("count"),
            expr("max(if(confident, seq_len, NULL)) AS seq_len"),
        )
    )


def fit_batch_models(histograms: DataFrame, contigs: DataFrame) -> DataFrame:
    """Return each batch's `n_pairs` and fitted `model` struct, which is null if the batch has too few confident pairs."""
    priors = priors_from_histogram(
        histograms.where("count > 0").select(*BATCH_KEY, "size", "count", "seq_len"),
        contigs,
        BATCH_KEY,
    )
    models = priors.selectExpr(
        *BATCH_KEY,
        "struct(batch_no AS model_batch_no, mean, std, max_size, prior) AS model",
    )
    return (
        histograms.groupBy(*BATCH_KEY)
        .agg(F.sum("n_all").alias("n_pairs"))
        .join(models, BATCH_KEY, "left")
    )


def model_columns() -> list[Column]:
    """Flatten the `model` struct into columns. For a null model, only `max_size` is set, to the fallback insert size."""
    max_size = coalesce("model.max_size", lit(BoundedOptions.fallback_insert)).alias(
        "max_size"
    )
    return [
        *map(col, ["model.model_batch_no", "model.mean", "model.std"]),
        max_size,
        col("model.prior"),
    ]


def forward_fill_models(
    records: DataFrame, contigs: DataFrame, batch_sizes: Sequence[int] = (BATCH_PAIRS,)
) -> DataFrame:
    """Fit and forward-fill the batch models, and count the inward-facing pairs within `max_size` as `n_fitting`.

    The forward fill is computed as a running maximum, so a run's batches need not be shuffled to a single task.
    """
    histograms = batch_histograms(records, batch_sizes)
    batches = materialize(fit_batch_models(histograms, contigs))
    with_previous = with_prefix_aggregates(
        batches,
        SERIES_KEY,
        ["batch_no"],
        maxima={"inherited": col("model")},
        dense=True,
    )
    filled = with_previous.withColumn("model", coalesce("model", "inherited")).select(
        *BATCH_KEY, "n_pairs", *model_columns()
    )
    n_fitting = expr("sum(if(size <= max_size, n_facing, 0)) AS n_fitting")
    return filled.join(histograms, BATCH_KEY).groupBy(filled.columns).agg(n_fitting)


def batch_summaries(
    records: DataFrame, contigs: DataFrame, batch_sizes: Sequence[int] = (BATCH_PAIRS,)
) -> DataFrame:
    """Return each batch's `fit_batch_models` row with `facing`, the size histogram of its inward-facing pairs."""
    histograms = batch_histograms(records, batch_sizes)
    facing_histogram = expr(
        f"collect_list(if(n_facing > 0 AND size < {_INSERT_SIZE_CAP}, (size, n_facing), NULL)) AS facing"
    )
    return fit_batch_models(histograms, contigs).join(
        histograms.groupBy(*BATCH_KEY).agg(facing_histogram), BATCH_KEY
    )
