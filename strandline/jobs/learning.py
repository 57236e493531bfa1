"""Jobs that train and save a model, predict with the reloaded model and evaluate it on held-out data."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from strandline.operators import learning
from strandline.plans.workspace import materialize


def learn_hit_confidence(hits: DataFrame, output: str) -> DataFrame:
    """Train a model on control reads to predict the probability that a hit is its read's true origin.

    `hits` must include the `is_alt` column.
    """
    features = materialize(learning.hit_features(hits))
    model = learning.fit_hit_model(features)
    if model is not None:
        model.write().overwrite().save(f"{output}/model")
        model = LogisticRegressionModel.load(f"{output}/model")
    predictions = learning.predict_origin(features, model)
    learning.hit_model_report(predictions).write.mode("overwrite").json(
        f"{output}/report"
    )
    return predictions


def learn_base_error_rates(
    records: DataFrame, contigs: DataFrame, tiles: DataFrame, output: str
) -> DataFrame:
    """Estimate base error rates by run, reported quality and cycle bin, and save the table as the model."""
    error_rates = learning.fit_error_rates(
        learning.count_errors(records, contigs, tiles)
    )
    error_rates.write.mode("overwrite").parquet(f"{output}/model")
    model = records.sparkSession.read.schema(error_rates.schema).parquet(
        f"{output}/model"
    )
    learning.error_model_report(model).write.mode("overwrite").json(f"{output}/report")
    return model
