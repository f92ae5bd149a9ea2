"""Next-month purchase propensity for devices that searched in a given month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import add_months, partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.models.training import feature_vector, clipped_log1p, with_probability
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF
from aerotally.sinks.folder import OutputFolder, materialize

MODEL = "purchase_propensity_model"


def device_months(headers: DataFrame, searches: DataFrame) -> DataFrame:
    """Build a month-end snapshot for each device and month with search activity.

    Only the ``bought`` label, which flags an order in the next month, uses future data. Window
    partitions contain one row per month.
    """
    monthly_searches = (
        searches.filter(all_not_null("phoneid", "search_day"))
        .groupBy("phoneid", F.trunc("search_day", "month").alias("month"))
        .agg(
            F.count("*").alias("searches"),
            F.min("search_day").alias("first_search"),
            F.max("search_day").alias("last_search"),
        )
    )
    monthly_orders = (
        headers.select(
            F.col("user_id").alias("phoneid"), "order_id", partition_date().alias("day")
        )
        .filter(all_not_null("phoneid", "day"))
        .groupBy("phoneid", F.trunc("day", "month").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.max("day").alias("last_order"),
        )
    )
    device_window = Window.partitionBy("phoneid").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    return (
        monthly_searches.join(monthly_orders, ["phoneid", "month"], "full")
        .withColumns(
            {
                "searches_so_far": F.sum("searches").over(device_window),
                "orders_so_far": F.sum("orders").over(device_window),
                "active_months": F.count("searches").over(
                    device_window.rangeBetween(-11, 0)
                ),
                "buying_months": F.count("orders").over(
                    device_window.rangeBetween(-11, 0)
                ),
                "bought": F.count("orders").over(device_window.rangeBetween(1, 1)) > 0,
            }
        )
        .filter(F.col("searches").isNotNull())
    )


def device_features() -> dict[str, Column]:
    """Return the features for a device as of month end."""
    idle_days = F.datediff(F.last_day("month"), "last_search")
    has_unconverted_search = F.col("last_order").isNull() | (
        F.col("last_search") > F.col("last_order")
    )
    return {
        "searches": clipped_log1p(F.col("searches")),
        "days_searching": clipped_log1p(F.datediff("last_search", "first_search")),
        "idle_days": clipped_log1p(idle_days),
        "still_looking": has_unconverted_search,
        "looking_lately": F.when(has_unconverted_search, F.exp(-idle_days / 7)),
        "orders": clipped_log1p(F.col("orders")),
        "searches_so_far": clipped_log1p(F.col("searches_so_far")),
        "orders_so_far": clipped_log1p(F.col("orders_so_far")),
        "active_months": clipped_log1p(F.col("active_months")),
        "buying_months": clipped_log1p(F.col("buying_months")),
    }


def predict_purchases(
    headers: DataFrame, searches: DataFrame, month: date, model_path: str
) -> DataFrame:
    """Predict the next-month purchase probability for devices that searched in ``month``.

    The model is trained on all earlier months, whose labels are known by the end of ``month``.
    """
    month = month.replace(day=1)
    examples = materialize(
        device_months(headers, searches)
        .filter(F.col("month") <= F.lit(month))
        .select(
            "phoneid",
            "month",
            "bought",
            feature_vector(device_features()).alias("features"),
        )
    )
    training_df = examples.filter(F.col("month") < F.lit(month))
    scoring_df = examples.filter(F.col("month") == F.lit(month))
    predictions = with_probability(training_df, scoring_df, "bought", model_path)
    return predictions.select("phoneid", "bought", "probability")


def purchase_propensity_model(
    spark: SparkSession, source: str, *, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict purchases in the month of ``as_of`` for devices that searched the month before."""
    datasets = open_datasets(spark, source)
    model_path = OutputFolder(spark, output).path_of(MODEL)
    return predict_purchases(
        datasets.headers, datasets.searches, add_months(as_of, -1), model_path
    )
