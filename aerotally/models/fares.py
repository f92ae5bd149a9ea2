"""Fare prediction for flight legs.

The model has two parts. A linear regression predicts the log fare from duration, seasonality, lead
time and trip type. A lookup table then stores each airport's markup over that prediction. A route
gets the markups of its departure and arrival airports, so unseen routes can also be priced.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import add_months, hours_between
from aerotally.functions.rules import ROUND_TRIP, is_connection_eligible
from aerotally.models.training import (
    REGULARIZATION,
    feature_vector,
    fit_and_save,
    clipped_log1p,
)
from aerotally.operators.joins import skew_join_aggregate
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder, materialize

REGRESSION_MODEL_PATH = "fare_model/regression"
MARKUPS_TABLE = "fare_model/airport_markups"

ROUTE_COLUMNS = ["dep_code", "arr_code"]
LEG_COLUMNS = ["order_id", "passenger_uid", "tripsequency", *ROUTE_COLUMNS, "price"]

# Durations and lead times above these limits come from bad timestamps and are treated as missing.
MAX_HOURS = 24
MAX_LEAD_DAYS = 400

# Pseudo-count of zero-markup legs that shrinks each airport's markup towards zero.
MARKUP_PRIOR_LEGS = 20


def leg_features() -> dict[str, Column]:
    """Return the regression features for a leg. All are bounded, so predictions are finite."""
    hours = hours_between(F.col("dep_time"), F.col("arr_time"))
    hours = F.when((hours > 0) & (hours <= MAX_HOURS), hours)
    lead_days = F.datediff("dep_time", "create_time")
    lead_days = F.when(lead_days.between(0, MAX_LEAD_DAYS), lead_days)
    seasonal_phase = F.dayofyear("dep_time") * (2 * math.pi / 365.25)
    is_round_trip = F.col("triptype") == ROUND_TRIP
    num_flights = F.col("flights")
    return {
        "hours": clipped_log1p(hours),
        "hours_squared": clipped_log1p(hours) ** 2,
        "hours_unknown": hours.isNull(),
        "lead_days": clipped_log1p(lead_days),
        "urgency": F.exp(-lead_days / 14),
        "lead_unknown": lead_days.isNull(),
        "round_trip": is_round_trip,
        "with_stops": (is_round_trip & (num_flights > 2))
        | (is_connection_eligible() & (num_flights > 1)),
        "yearly_sine": F.sin(seasonal_phase),
        "yearly_cosine": F.cos(seasonal_phase),
        "half_yearly_sine": F.sin(2 * seasonal_phase),
        "half_yearly_cosine": F.cos(2 * seasonal_phase),
    }


def predict_fares(legs: DataFrame, cutoff: date, folder: OutputFolder) -> DataFrame:
    """Train on paid legs created before ``cutoff`` and score those created on or after it.

    The model is saved in ``folder``. If the training set is empty, every predicted price is 1.
    """
    examples = materialize(_build_examples(legs, cutoff))
    training_df = examples.filter("training").withColumn("label", F.log("price"))
    scoring_df = examples.filter(~F.col("training"))
    if training_df.isEmpty():
        return scoring_df.select(*LEG_COLUMNS, F.lit(1.0).alias("predicted_price"))

    estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
    model = fit_and_save(estimator, training_df, folder.path_of(REGRESSION_MODEL_PATH))
    markups = folder.write(
        MARKUPS_TABLE, _airport_markups(model.transform(training_df))
    )
    predictions = (
        model.transform(scoring_df)
        .select(*LEG_COLUMNS, "prediction")
        .join(markups.toDF("dep_code", "dep_markup"), "dep_code", "left")
        .join(markups.toDF("arr_code", "arr_markup"), "arr_code", "left")
        .fillna(0.0, ["dep_markup", "arr_markup"])
    )
    predicted_price = F.exp(
        F.col("prediction") + F.col("dep_markup") + F.col("arr_markup")
    )
    return predictions.select(*LEG_COLUMNS, predicted_price.alias("predicted_price"))


def _build_examples(legs: DataFrame, cutoff: date) -> DataFrame:
    """Return the paid legs with their feature vector and a ``training`` flag."""
    dated_legs = legs.filter(F.col("create_time").isNotNull()).withColumn(
        "training", F.to_date("create_time") < F.lit(cutoff)
    )
    flight_counts = dated_legs.groupBy("order_id", "training").agg(
        F.max("tripsequency").alias("flights")
    )
    paid_legs = skew_join_aggregate(
        dated_legs.filter(F.col("price") > 0), flight_counts, ["order_id", "training"]
    )
    return paid_legs.select(
        *LEG_COLUMNS, "training", feature_vector(leg_features()).alias("features")
    )


def _airport_markups(predictions: DataFrame) -> DataFrame:
    """Compute the smoothed mean residual per airport, clipping outliers such as mistyped prices."""
    residual = F.greatest(
        F.least(F.col("label") - F.col("prediction"), F.lit(0.5)), F.lit(-0.5)
    )
    return (
        predictions.select(
            F.explode(F.array(*ROUTE_COLUMNS)).alias("airport"), residual.alias("error")
        )
        .groupBy("airport")
        .agg((F.sum("error") / (F.count("*") + MARKUP_PRIOR_LEGS)).alias("markup"))
    )


def fare_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Train the fare model on historical legs and predict fares for recent legs."""
    cutoff = add_months(as_of, -lookback_months)
    return predict_fares(
        open_datasets(spark, source).legs, cutoff, OutputFolder(spark, output)
    )
