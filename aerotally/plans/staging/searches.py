"""Search filtering, aggregation, and attribution to buyers and orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.functions.rules import in_search_scope
from aerotally.operators.joins import skew_join_aggregate

USER_ROUTE_KEYS = ["user_id", "dep_code", "arr_code"]


def filter_in_scope_searches(search_log: DataFrame) -> DataFrame:
    """Filter to in-scope searches and add ``search_day``, which is null for malformed dates."""
    return search_log.filter(in_search_scope()).withColumn(
        "search_day", partition_date()
    )


def get_distinct_timed_searches(searches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct searches with a device and timestamp. Redeliveries are exact duplicates."""
    valid_searches = searches.filter(all_not_null("phoneid", "search_time"))
    return valid_searches.select(
        "search_id", "phoneid", "search_time", *extra_columns
    ).distinct()


def select_user_route_days(searches: DataFrame) -> DataFrame:
    """Select user, route and ``day`` using the paths column names, dropping rows with nulls."""
    renamed = searches.select("phoneid", "depcity", "arrcity", "search_day").toDF(
        *USER_ROUTE_KEYS, "day"
    )
    return renamed.filter(all_not_null(*renamed.columns))


def count_searches_by_airport(searches: DataFrame, *airport_columns: str) -> DataFrame:
    """Count distinct users and searches per airport ``code`` and route ``end`` in a single scan."""
    airport_structs = [
        F.struct(F.lit(name).alias("end"), F.col(name).alias("code"))
        for name in airport_columns
    ]
    return (
        searches.select(F.inline(F.array(*airport_structs)), "uid")
        .groupBy("end", "code")
        .agg(
            F.count_distinct("uid").alias("peoplesnum"), F.count("*").alias("timesnum")
        )
    )


def count_by_device(searches: DataFrame) -> DataFrame:
    """Count searches per device. Null device IDs form a single group."""
    return searches.groupBy("phoneid").agg(F.count("*").alias("searches"))


def count_by_booked_route(searches: DataFrame, paths: DataFrame) -> DataFrame:
    """Count searches per user, route and day, limited to user-route pairs in ``paths``."""
    # Most searches never convert. When paths is small, Catalyst filters them out at the scan.
    return (
        select_user_route_days(searches)
        .groupBy(*USER_ROUTE_KEYS, "day")
        .agg(F.count("*").alias("searches"))
        .join(paths.select(*USER_ROUTE_KEYS).distinct(), USER_ROUTE_KEYS, "semi")
    )


def summarize_device_searches(
    searches: DataFrame, buyers: DataFrame, *, counted: bool = False
) -> DataFrame:
    """Return each device's search count and ``bought`` flag. Null device IDs form a single group.

    Set ``counted`` if ``searches`` is already aggregated by ``count_by_device``.
    """
    device_counts = searches if counted else count_by_device(searches)
    joined = device_counts.join(buyers, F.col("phoneid") == F.col("user_id"), "left")
    return joined.select(
        "phoneid", "searches", F.col("user_id").isNotNull().alias("bought")
    )


def count_prior_searches(
    paths: DataFrame, searches: DataFrame, *, counted: bool = False
) -> DataFrame:
    """Count the buyer's searches for each order's route, up to and including the booking day.

    Searches are counted once per matching path, and orders with no prior searches are omitted.
    Set ``counted`` if ``searches`` is already aggregated by ``count_by_booked_route`` for
    ``paths`` or a superset of them.
    """
    bookings = (
        paths.filter(all_not_null(*USER_ROUTE_KEYS, "create_time"))
        .groupBy("order_id", *USER_ROUTE_KEYS, F.to_date("create_time").alias("day"))
        .agg(F.count("*").alias("paths"))
    )
    search_counts = searches if counted else count_by_booked_route(searches, paths)
    return (
        skew_join_aggregate(
            bookings,
            _compute_cumulative_searches(search_counts, bookings),
            [*USER_ROUTE_KEYS, "day"],
        )
        .groupBy("order_id")
        .agg(
            F.sum(F.col("paths") * F.col("searches_so_far")).alias("searchnum"),
            F.min("first_search").alias("first_search"),
            F.max("day").alias("booking_day"),
        )
        .withColumn("hesitation_days", F.datediff("booking_day", "first_search"))
    )


def _compute_cumulative_searches(
    search_counts: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return the cumulative search count and first search date per user, route and booking day.

    Joining orders to earlier searches is quadratic for hot keys, such as an agency repeatedly
    booking one route. A running total is linear, and each window partition has at most two rows
    per calendar day.
    """
    booking_days = bookings.select(
        *USER_ROUTE_KEYS, "day", F.lit(True).alias("booked")
    ).distinct()
    daily_activity = search_counts.unionByName(booking_days, allowMissingColumns=True)
    window = Window.partitionBy(*USER_ROUTE_KEYS).orderBy("day")
    running_totals = daily_activity.withColumns(
        {
            "searches_so_far": F.sum("searches").over(window),
            "first_search": F.min(F.when(F.col("searches") > 0, F.col("day"))).over(
                window
            ),
        }
    )
    return running_totals.filter(F.col("booked") & (F.col("searches_so_far") > 0))
