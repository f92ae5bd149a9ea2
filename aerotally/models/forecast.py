"""Four-week forecast of daily searches per destination.

Most destinations have too few daily searches to model individually, so the forecast is top-down.
Network-wide searches are forecast from the recent level, day-of-week effects and last year's
seasonal change. The total is then allocated to destinations by their smoothed share of searches.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import DAY, partition_date_between
from aerotally.operators.lookup import filter_known_airports
from aerotally.plans.searches.trend import count_daily_destination_searches
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF
from aerotally.sinks.folder import materialize

HORIZON = timedelta(weeks=4)
YEAR = timedelta(weeks=52)

# Half-life of the exponential decay applied to searches when computing destination shares.
SHARE_HALF_LIFE_DAYS = 91

# Pseudo-count added to the numerator and denominator to shrink ratios towards 1.
PRIOR_SEARCHES = 100


def forecast_searches(
    searches: DataFrame, airports: DataFrame, start: date
) -> DataFrame:
    """Return ``forecast`` and ``actual`` searches for each known airport and day from ``start``.

    Forecasts use only searches with a partition date before ``start``.
    """
    daily_counts = count_daily_destination_searches(
        searches.filter(partition_date_between(last=start + HORIZON - DAY))
    )
    daily_counts = materialize(filter_known_airports(daily_counts, airports, "arrcity"))
    age_days = F.datediff(F.lit(start), "search_day")
    history = daily_counts.filter(age_days > 0).withColumn(
        "faded", F.col("searches") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
    )
    daily_rates = [
        F.struct(F.lit(day).alias("search_day"), F.lit(rate).alias("rate"))
        for day, rate in _forecast_daily_rates(history, start).items()
    ]
    return (
        airports.select(F.col("airportcode").alias("arrcity"))
        .distinct()
        .join(
            history.groupBy("arrcity").agg(F.sum("faded").alias("faded")),
            "arrcity",
            "left",
        )
        .select("arrcity", "faded", F.inline(F.array(*daily_rates)))
        .join(daily_counts.filter(age_days <= 0), ["arrcity", "search_day"], "left")
        .select(
            "arrcity",
            "search_day",
            F.col("searches").alias("actual"),
            (F.col("faded") * F.col("rate")).alias("forecast"),
        )
        .fillna(0)
    )


def _forecast_daily_rates(history: DataFrame, start: date) -> dict[date, float]:
    """Return each horizon day's network-wide forecast divided by the time-decayed search total."""

    def sum_searches_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("searches"))), F.lit(0))

    def is_in_period(first_day: date, duration: timedelta) -> Column:
        return F.col("search_day").between(first_day, first_day + duration - DAY)

    in_last_year = is_in_period(start - YEAR, YEAR)
    weekday_totals = [
        sum_searches_if(in_last_year & (F.weekday("search_day") == n)) for n in range(7)
    ]
    network_stats = history.agg(
        F.sum("faded").alias("faded"),
        F.min("search_day").alias("since"),
        F.array(*weekday_totals).alias("weekdays"),
        sum_searches_if(is_in_period(start - HORIZON, HORIZON)).alias("lately"),
        sum_searches_if(is_in_period(start - YEAR - HORIZON, HORIZON)).alias(
            "lately_a_year_ago"
        ),
        sum_searches_if(is_in_period(start - YEAR, HORIZON)).alias("ahead_a_year_ago"),
    ).first()

    level = network_stats["lately"] / HORIZON.days / (network_stats["faded"] or 1)
    if network_stats["since"] and network_stats["since"] <= start - YEAR - HORIZON:
        level *= _smoothed_ratio(
            network_stats["ahead_a_year_ago"], network_stats["lately_a_year_ago"]
        )
    weekday_mean = sum(network_stats["weekdays"]) / 7
    forecast_dates = [start + offset * DAY for offset in range(HORIZON.days)]
    return {
        day: level
        * _smoothed_ratio(network_stats["weekdays"][day.weekday()], weekday_mean)
        for day in forecast_dates
    }


def _smoothed_ratio(searches: float, baseline: float) -> float:
    return (searches + PRIOR_SEARCHES) / (baseline + PRIOR_SEARCHES)


def destination_demand_forecast(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each airport's daily searches for the four weeks that end on ``as_of``.

    Set ``as_of`` to four weeks from now for a forecast, or to an earlier date for a backtest.
    """
    datasets = open_datasets(spark, source)
    return forecast_searches(
        datasets.searches, datasets.airports, start=as_of - HORIZON + DAY
    )
