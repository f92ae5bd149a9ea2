"""Shared helpers for model training, persistence and scoring."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 1e-3


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble named features into a vector, replacing nulls with 0."""
    values = [
        F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()
    ]
    return array_to_vector(F.array(*values))


def clipped_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)`` to compress long tails, treating negative and null values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def fit_and_save(
    estimator: Estimator, training_df: DataFrame, model_path: str
) -> Model:
    """Fit a model, save it to ``model_path`` in overwrite mode, and return the reloaded model."""
    model = estimator.fit(training_df)
    model.write().overwrite().save(model_path)
    return type(model).load(model_path)


def with_probability(
    training_df: DataFrame, scoring_df: DataFrame, label_col: str, model_path: str
) -> DataFrame:
    """Add the predicted ``probability`` of the boolean ``label_col`` to ``scoring_df``.

    A logistic regression is fitted on ``features`` and saved to ``model_path``. If the training
    set is empty, every probability is 0.5.
    """
    if training_df.isEmpty():
        return scoring_df.withColumn("probability", F.lit(0.5))
    examples = training_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    estimator = LogisticRegression(family="binomial", regParam=REGULARIZATION)
    predictions = fit_and_save(estimator, examples, model_path).transform(scoring_df)
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
