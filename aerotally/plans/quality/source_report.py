"""Data quality checks on the four source tables before a refresh.

Each table is pre-aggregated by a rule's inputs, with the size of each group in ``rows``. Rules are
then evaluated once per group, which avoids join skew from high-volume airports or orders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.plans.quality.reconciliation import reconcile_orders
from aerotally.sinks.folder import OutputFolder
from aerotally.sources import open_sources
from aerotally.sources.schemas import AIRPORTS, LEGS, ORDERS, SEARCHES, Table

REPORT_TABLE = "source_quality_report"


def run_quality_checks(
    orders: DataFrame, order_legs: DataFrame, search_log: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the checked and failed row counts for each table and rule."""
    results = [
        *_check_orders(orders, order_legs),
        *_check_legs(order_legs, airports),
        *_check_searches(search_log, airports),
        *_check_airports(airports),
    ]
    return reduce(DataFrame.unionByName, results)


def _check_orders(orders: DataFrame, order_legs: DataFrame) -> list[DataFrame]:
    outcomes = reconcile_orders(orders, order_legs)
    headers = outcomes.withColumn("rows", F.col("header_rows"))
    legs = outcomes.withColumn("rows", F.col("leg_rows"))
    return [
        _count_rule_failures(
            ORDERS, _count_by_keys(orders, "dt"), bad_day=partition_date().isNull()
        ),
        _count_rule_failures(
            ORDERS,
            headers,
            repeated_key=F.col("rows") > 1,
            no_legs=F.col("leg_rows") == 0,
        ),
        _count_rule_failures(LEGS, legs, no_header=F.col("header_rows") == 0),
    ]


def _check_legs(order_legs: DataFrame, airports: DataFrame) -> list[DataFrame]:
    arrives_before_departure = F.col("arr_time") < F.col("dep_time")
    has_invalid_times = (
        ~all_not_null("dep_time", "arr_time", "create_time") | arrives_before_departure
    )
    has_invalid_price = F.col("price").isNull() | (F.col("price") <= 0)
    key_counts = _count_by_keys(order_legs, "order_id", "passenger_uid", "tripsequency")
    route_counts = _count_by_keys(
        order_legs,
        "dep_code",
        "arr_code",
        has_invalid_times.alias("bad_times"),
        has_invalid_price.alias("bad_price"),
    )
    return [
        _count_rule_failures(LEGS, key_counts, repeated_key=F.col("rows") > 1),
        _count_rule_failures(
            LEGS,
            _flag_unknown_airports(route_counts, airports, "dep_code", "arr_code"),
            unknown_airport=F.col("unlisted"),
            bad_times=F.col("bad_times"),
            bad_price=F.col("bad_price"),
        ),
    ]


def _check_searches(search_log: DataFrame, airports: DataFrame) -> list[DataFrame]:
    route_counts = _count_by_keys(
        search_log,
        "depcity",
        "arrcity",
        partition_date().isNull().alias("bad_day"),
        F.col("phoneid").isNull().alias("no_device"),
    )
    return [
        _count_rule_failures(
            SEARCHES,
            _count_by_keys(search_log, "search_id"),
            repeated_key=F.col("rows") > 1,
        ),
        _count_rule_failures(
            SEARCHES,
            _flag_unknown_airports(route_counts, airports, "depcity", "arrcity"),
            unknown_airport=F.col("unlisted"),
            bad_day=F.col("bad_day"),
            no_device=F.col("no_device"),
        ),
    ]


def _check_airports(airports: DataFrame) -> list[DataFrame]:
    return [
        _count_rule_failures(
            AIRPORTS,
            _count_by_keys(airports, "airportcode"),
            repeated_key=F.col("rows") > 1,
        ),
        _count_rule_failures(
            AIRPORTS,
            _count_by_keys(airports, "cityname"),
            no_city=F.col("cityname").isNull(),
        ),
    ]


def _count_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("rows"))


def _flag_unknown_airports(
    routes: DataFrame, airports: DataFrame, dep_col: str, arr_col: str
) -> DataFrame:
    """Add an ``unlisted`` flag, true if either airport code is null or missing from the lookup."""
    codes = airports.select("airportcode").distinct()
    return (
        routes.join(
            codes.toDF("listed_start"), F.col(dep_col) == F.col("listed_start"), "left"
        )
        .join(codes.toDF("listed_end"), F.col(arr_col) == F.col("listed_end"), "left")
        .withColumn("unlisted", ~all_not_null("listed_start", "listed_end"))
    )


def _count_rule_failures(
    table: Table, group_counts: DataFrame, **rules: Column
) -> DataFrame:
    """Return one report row per rule. ``rules`` maps rule names to per-group failure conditions."""
    results = [
        F.struct(
            F.lit(table.name).alias("source_table"),
            F.lit(rule_name).alias("rule_name"),
            F.sum("rows").alias("checked_rows"),
            F.sum(F.when(failure_condition, F.col("rows"))).alias("failed_rows"),
        )
        for rule_name, failure_condition in rules.items()
    ]
    return (
        group_counts.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .fillna(0)
    )


def source_quality_report(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Count the source rows that would silently distort the metrics, and write the report.

    Raises ``SchemaError`` if a source column is missing or has the wrong type.
    """
    sources = open_sources(spark, source)
    sources.check(ORDERS, LEGS, SEARCHES, AIRPORTS)
    report = run_quality_checks(
        sources.orders, sources.legs, sources.searches, sources.airports
    )
    return OutputFolder(spark, output).write(REPORT_TABLE, report.hint("rebalance"))
