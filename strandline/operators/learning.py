"""Learn hit correctness and base error rates from the data instead of assuming them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
)

from strandline.functions.common import clamp
from strandline.functions.quality import STANDARD_OFFSET
from strandline.kernels.columns import count_base_errors
from strandline.operators.hits import FRAGMENT_KEY, READ_KEY, with_leaders
from strandline.operators.realign import comparable_records
from strandline.operators.records import MIN_CONFIDENT_MAPQ, primary_records
from strandline.operators.reference import REF_BOUNDS, normalised_tiles, with_bases
from strandline.plans.workspace import materialize

# One in this many fragments or records is held out for testing.
HOLDOUT_MODULUS = 5
CYCLES_PER_BIN = 10
LAST_CYCLE_BIN = 15
_MATE_BIN_OFFSET = 1000
_PROBABILITY_EPSILON = 1e-6
# Pseudocount: the coarser estimate is weighted like a sample with this many expected errors.
_PRIOR_ERRORS = 8
_REPORTED_RATE = "least(0.75D, pow(10, -quality / 10))"
_ERROR_GROUPS = [
    ["quality"],
    ["cycle_bin"],
    ["run_id"],
    ["run_id", "quality"],
    ["run_id", "cycle_bin"],
    ["run_id", "quality", "cycle_bin"],
]

HIT_FEATURES = [
    "ln(score)",
    "score / read_len",
    "(q_end - q_start) / read_len",
    "nm / (q_end - q_start)",
    "ln(1 + greatest(anchors, 0))",
    "nvl(frac_rep, 0)",
    "nvl(tandem_score, 0) / score",
    "is_alt",
    "score >= leader.score",
    "score >= leader_all.score",
    "ln(1 + leader_all.score - score)",
    "score / leader_all.score",
    "ln(n_hits)",
    "ln(n_best) * int(score = best_score)",
    "ln(1 + best_score - nvl(second_score, 0)) * int(score = best_score)",
    "mate_is_near",
    "mate_has_hits AND NOT mate_is_near",
    "read_has_pair AND NOT mate_is_near",
    "is_alt AND score >= leader_all.score",
    "ln(n_copies)",
]


def hit_features(hits: DataFrame) -> DataFrame:
    """Return (hit_id, split_name, label, features), derived from each hit, its competing hits and its mate's hits."""
    bin_key = [*READ_KEY, "contig", "is_rev", "bin"]
    binned_hits = hits.withColumn("bin", expr(f"ref_start DIV {_MATE_BIN_OFFSET}"))
    mate_bins = binned_hits.selectExpr(
        *FRAGMENT_KEY,
        "3 - mate AS mate",
        "contig",
        "NOT is_rev AS is_rev",
        "explode(sequence(bin - 1, bin + 1)) AS bin",
    )
    annotated_hits = materialize(
        with_leaders(binned_hits)
        .join(
            mate_bins.distinct().withColumn("mate_is_near", lit(True)), bin_key, "left"
        )
        .fillna(False, "mate_is_near")
    )
    read_stats = (
        annotated_hits.groupBy(*READ_KEY, "score")
        .agg(count("*").alias("n"), bool_or("mate_is_near").alias("paired"))
        .groupBy(*READ_KEY)
        .agg(
            F.sum("n").alias("n_hits"),
            F.max("score").alias("best_score"),
            max_by("n", "score").alias("n_best"),
            expr("get(sort_array(collect_list(score), false), 1) AS second_score"),
            bool_or("paired").alias("read_has_pair"),
        )
        .withColumn(
            "mate_has_hits", count("*").over(Window.partitionBy(*FRAGMENT_KEY)) > 1
        )
    )
    bin_counts = annotated_hits.groupBy(*bin_key).agg(count("*").alias("n_copies"))
    split_expr = f"if(is_origin IS NULL, 'unlabelled', if(frag_id % {HOLDOUT_MODULUS} = 0, 'test', 'train')) AS split_name"
    features = ", ".join(f"double({feature})" for feature in HIT_FEATURES)
    enriched_hits = annotated_hits.join(read_stats, READ_KEY).join(bin_counts, bin_key)
    return enriched_hits.selectExpr(
        "hit_id",
        split_expr,
        "double(is_origin) AS label",
        f"array({features}) AS features",
    )


def fit_hit_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit on the training split, or return None if a class is missing. Duplicate examples become one weighted row."""
    training = materialize(
        examples.where("split_name = 'train'").groupBy("label", "features").count()
    )
    if training.select("label").distinct().count() < 2:
        return None
    vectors = training.withColumn("features", array_to_vector(col("features")))
    return LogisticRegression(regParam=1e-3, maxIter=30, weightCol="count").fit(vectors)


def predict_origin(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `p_origin`. Coefficients are rounded so that summation order during training does not affect the result."""
    if model is None:
        return examples.withColumn("p_origin", lit(0.5))
    terms = [
        f"{weight:.4f}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    probability = expr(
        f"1 / (1 + exp(-({model.intercept:.4f}D + {' + '.join(terms)})))"
    )
    return examples.withColumn(
        "p_origin", clamp(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    )


def _log_loss(positives: str, total: str, p: str) -> Column:
    return expr(
        f"try_divide(-sum({positives} * ln({p}) + ({total} - {positives}) * ln(1 - {p})), sum({total}))"
    )


def hit_model_report(predictions: DataFrame) -> DataFrame:
    """Report test log loss for the model and for a baseline that always predicts the training positive rate."""
    positive_rate = predictions.where("split_name = 'train'").agg(avg("label")).scalar()
    test_predictions = predictions.where("split_name = 'test'").withColumn(
        "share", positive_rate
    )
    return test_predictions.agg(
        count("*").alias("n_test"),
        _log_loss("label", "1", "p_origin").alias("log_loss"),
        _log_loss("label", "1", "share").alias("baseline_log_loss"),
    )


def _count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from count_base_errors(
            batch, CYCLES_PER_BIN, LAST_CYCLE_BIN, STANDARD_OFFSET
        ).to_batches()


def count_errors(records: DataFrame, contigs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count aligned bases and mismatches in confident primary records by run, quality and cycle bin, for both splits."""
    confident_records = primary_records(records).where(
        f"mapq >= {MIN_CONFIDENT_MAPQ} AND length(qual) = length(seq)"
    )
    records_with_split = comparable_records(confident_records, contigs).withColumn(
        "is_test", col("rec_id") % HOLDOUT_MODULUS == 0
    )
    alignments = records_with_split.select(
        "rec_id",
        "run_id",
        "is_test",
        "contig",
        *REF_BOUNDS,
        "is_rev",
        "cigar",
        "bases",
        "qual",
    )
    return (
        with_bases(alignments, normalised_tiles(tiles), ["rec_id"], REF_BOUNDS)
        .mapInArrow(
            _count_errors,
            "run_id long, is_test boolean, quality int, cycle_bin int, n long, errors long",
        )
        .groupBy("run_id", "quality", "cycle_bin")
        .agg(
            expr("sum(if(is_test, 0, n)) AS n_train"),
            expr("sum(if(is_test, 0, errors)) AS train_errors"),
            expr("sum(if(is_test, n, 0)) AS n_test"),
            expr("sum(if(is_test, errors, 0)) AS test_errors"),
        )
    )


def fit_error_rates(counts: DataFrame) -> DataFrame:
    """Add `p_error` by recalibrating the reported quality over successively finer groupings of the training counts.

    Each step scales the estimate by the group's ratio of observed to expected errors, shrunk towards 1,
    so a group with few or no observations falls back to the estimate from the coarser groupings.
    """
    fitted = counts.withColumn("p_error", expr(_REPORTED_RATE))
    for group_cols in _ERROR_GROUPS:
        group_window = Window.partitionBy(*group_cols)
        observed = F.sum("train_errors").over(group_window)
        expected = expr("sum(n_train * p_error)").over(group_window)
        scaled_rate = (
            col("p_error") * (observed + _PRIOR_ERRORS) / (expected + _PRIOR_ERRORS)
        )
        fitted = fitted.withColumn("p_error", least(scaled_rate, lit(0.9)))
    return fitted.withColumn(
        "p_error", greatest(F.round("p_error", 9), lit(_PROBABILITY_EPSILON))
    )


def error_model_report(fitted: DataFrame) -> DataFrame:
    """Report test log loss for the model and two baselines: the overall error rate and the reported qualities."""
    overall_rate = fitted.agg(
        expr("try_divide(sum(train_errors), sum(n_train))")
    ).scalar()
    return fitted.withColumn("overall", overall_rate).agg(
        F.sum("n_test").alias("n_test"),
        _log_loss("test_errors", "n_test", "p_error").alias("log_loss"),
        _log_loss("test_errors", "n_test", "overall").alias("overall_rate_log_loss"),
        _log_loss("test_errors", "n_test", _REPORTED_RATE).alias(
            "reported_quality_log_loss"
        ),
    )
