"""Insurance uptake prediction for orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, SECOND, add_months
from aerotally.models.training import feature_vector, clipped_log1p, with_probability
from aerotally.operators.joins import skew_join_aggregate
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.orders import compute_order_totals
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder, materialize

MODEL = "insurance_uptake_model"

# Pseudo-count of orders that shrinks a buyer's historical insurance uptake towards neutral.
BUYER_PRIOR_ORDERS = 4


def order_features() -> dict[str, Column]:
    """Return features for an order and for its buyer's other orders before the cutoff."""
    hours_per_passenger = F.col("flown_seconds") / (HOUR / SECOND) / F.col("passengers")
    net_insured_orders = 2 * F.col("other_insured") - F.col("other_orders")
    return {
        "lead_days": clipped_log1p(F.datediff("departs_at", "booked_at")),
        "days_away": clipped_log1p(F.datediff("arrives_at", "departs_at")),
        "hours_in_the_air": clipped_log1p(hours_per_passenger),
        "fare_per_passenger": clipped_log1p(F.col("fare") / F.col("passengers")),
        "passengers": clipped_log1p(F.col("passengers")),
        "in_company": F.col("passengers") > 1,
        "connecting": F.col("connecting"),
        "buyer_orders": clipped_log1p(F.col("other_orders")),
        "buyer_habit": net_insured_orders
        / (F.col("other_orders") + BUYER_PRIOR_ORDERS),
    }


def predict_insurance(legs: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on orders booked before ``cutoff`` and score those booked on or after it."""
    orders = materialize(
        compute_order_totals(legs)
        .filter(F.col("booked_at").isNotNull())
        .withColumn("training", F.to_date("booked_at") < F.lit(cutoff))
    )
    features = feature_vector(order_features()).alias("features")
    examples = materialize(
        _with_buyer_history(orders).select("order_id", "insured", "training", features)
    )
    training_df = examples.filter("training")
    scoring_df = examples.filter(~F.col("training"))
    predictions = with_probability(training_df, scoring_df, "insured", model_path)
    return predictions.select("order_id", "insured", "probability")


def _with_buyer_history(orders: DataFrame) -> DataFrame:
    """Add the buyer's total and insured training order counts, excluding the current order."""
    buyer_counts = (
        orders.filter("training")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("known_orders"),
            F.count_if("insured").alias("known_insured"),
        )
    )
    is_training = F.col("training")
    return skew_join_aggregate(orders, buyer_counts, "user_id", "left").withColumns(
        {
            "other_orders": F.col("known_orders") - is_training.cast("int"),
            "other_insured": F.col("known_insured")
            - (is_training & F.col("insured")).cast("int"),
        }
    )


def insurance_uptake_model(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Train the insurance uptake model on historical orders and score recent orders."""
    model_path = OutputFolder(spark, output).path_of(MODEL)
    cutoff = add_months(as_of, -lookback_months)
    return predict_insurance(open_datasets(spark, source).legs, cutoff, model_path)
