"""Tests for model accuracy on holdout data and the absence of target leakage."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from aerotally.models import fares, insurance, propensity, recommendations, segments
from aerotally.models.forecast import destination_demand_forecast
from aerotally.models.robots import search_robot_scores
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import OutputFolder
from tests.support.comparing import run_query, collect_sorted_rows
from tests.support.tables import (
    make_airport,
    offset_from_noon,
    make_leg,
    make_order,
    search,
)

CUTOFF = date(2024, 2, 29)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_same_predictions(left_df, right_df, column: str) -> None:
    assert np.allclose(
        collect_sorted_rows(left_df.select(column)),
        collect_sorted_rows(right_df.select(column)),
        rtol=1e-6,
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_insurance_model_scores_every_recent_order(spark, request, dataset, output):
    source = request.getfixturevalue(dataset)
    scored_df = insurance.insurance_uptake_model(spark, source, output=output)
    assert collect_sorted_rows(scored_df.drop("probability")) == run_query(
        source,
        "SELECT order_id, insured FROM $order_summary WHERE booked_at >= '2024-02-29'",
    )
    assert scored_df.toPandas()["probability"].between(0, 1).all()
    saved_model = LogisticRegressionModel.load(f"{output}/{insurance.MODEL}")
    assert saved_model.numFeatures == len(insurance.order_features())


def test_insurance_model_is_accurate_without_target_leakage(spark, sample, output):
    legs_df = open_datasets(spark, sample).legs
    scored_df = insurance.predict_insurance(legs_df, CUTOFF, f"{output}/as_filed")
    orders_pdf = scored_df.toPandas()
    assert area_under_curve(orders_pdf["insured"], orders_pdf["probability"]) > 0.63
    assert orders_pdf["probability"].mean() == pytest.approx(
        orders_pdf["insured"].mean(), abs=0.05
    )

    is_scored = F.col("order_id").isin(orders_pdf["order_id"].tolist())
    perturbed_df = legs_df.withColumn(
        "insure_type", F.when(is_scored, "A").otherwise(F.col("insure_type"))
    )
    rescored_df = insurance.predict_insurance(perturbed_df, CUTOFF, f"{output}/altered")
    assert_same_predictions(scored_df, rescored_df, "probability")


@pytest.mark.parametrize(("older_orders", "probability"), [([], 0.5), ([2, 3], 0.0)])
def test_insurance_model_handles_empty_or_single_class_training_set(
    spark, tables, older_orders, probability
):
    source = tables(
        orders=[make_order(order_id) for order_id in [1, *older_orders]],
        legs=[
            make_leg(1),
            *[
                make_leg(order_id, create_time=datetime(2023, 1, 1))
                for order_id in older_orders
            ],
        ],
    )
    assert collect_sorted_rows(insurance.insurance_uptake_model(spark, source)) == [
        (1, False, probability)
    ]


def test_propensity_model_is_accurate_without_target_month_leakage(
    spark, sample, output
):
    datasets = open_datasets(spark, sample)
    july = date(2024, 7, 1)
    scored_df = propensity.predict_purchases(
        datasets.headers, datasets.searches, july, f"{output}/all"
    )
    devices_pdf = scored_df.toPandas()
    assert area_under_curve(devices_pdf["bought"], devices_pdf["probability"]) > 0.7

    headers_df, searches_df = (
        df.where("dt < '2024-08-01'") for df in (datasets.headers, datasets.searches)
    )
    rescored_df = propensity.predict_purchases(
        headers_df, searches_df, july, f"{output}/until_july"
    )
    assert_same_predictions(scored_df, rescored_df, "probability")


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_fare_model_scores_every_recent_paid_leg(spark, request, dataset, output):
    source = request.getfixturevalue(dataset)
    scored_df = fares.fare_model(spark, source, output=output)
    assert collect_sorted_rows(scored_df.drop("predicted_price")) == run_query(
        source,
        """
        SELECT order_id, passenger_uid, tripsequency, dep_code, arr_code, price
        FROM $international_legs
        WHERE price > 0 AND create_time >= '2024-02-29'
        """,
    )
    assert (
        scored_df.toPandas()["predicted_price"]
        .between(0, np.inf, inclusive="neither")
        .all()
    )
    saved_model = LinearRegressionModel.load(f"{output}/{fares.REGRESSION_MODEL_PATH}")
    assert saved_model.numFeatures == len(fares.leg_features())


def test_fare_model_is_accurate_without_target_leakage(spark, sample):
    legs_df = open_datasets(spark, sample).legs
    scored_df = fares.predict_fares(legs_df, CUTOFF, OutputFolder(spark))
    is_within_tolerance = F.abs(F.col("predicted_price") / F.col("price") - 1) <= 0.25
    assert scored_df.agg(F.avg(is_within_tolerance.cast("int"))).first()[0] > 0.7

    factor = F.when(F.to_date("create_time") >= F.lit(CUTOFF), 3).otherwise(1)
    perturbed_df = legs_df.withColumn("price", F.col("price") * factor)
    rescored_df = fares.predict_fares(perturbed_df, CUTOFF, OutputFolder(spark))
    assert_same_predictions(scored_df, rescored_df, "predicted_price")


def test_fare_model_trains_on_single_leg(spark, tables):
    training_leg = make_leg(1, create_time=datetime(2023, 1, 1))
    dissimilar_leg = make_leg(1, None, "ZZZ", dep_time=None, price=Decimal(1))
    scored_df = fares.fare_model(
        spark, tables(orders=[make_order(1)], legs=[training_leg, dissimilar_leg])
    )
    assert scored_df.first()["predicted_price"] == pytest.approx(500)


def test_segments_explain_most_variance(spark, sample, output):
    segments_pdf = segments.traveller_segments(spark, sample, output=output).toPandas()
    features = np.log1p(segments_pdf[segments.MEASURES].astype(float))
    features /= features.std()
    squared_residuals = (
        features - features.groupby(segments_pdf["segment"]).transform("mean")
    ) ** 2
    assert (
        squared_residuals.to_numpy().sum()
        < 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
    )

    centroids_df = spark.read.parquet(f"{output}/{segments.CENTRES_TABLE}").select(
        "segment", "users"
    )
    assert collect_sorted_rows(centroids_df) == sorted(
        Counter(segments_pdf["segment"]).items()
    )
    assert set(segments_pdf["segment"]) == {0, 1, 2, 3, 4}


def test_users_with_identical_features_share_a_segment(spark, tables):
    source = tables(searches=[search(device) for device in range(3)])
    assert (
        collect_sorted_rows(
            segments.traveller_segments(spark, source).select("segment")
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize("dataset", ["small_sample", "awkward"])
def test_recommendations_match_with_and_without_broadcast(
    spark, request, dataset, monkeypatch
):
    source = request.getfixturevalue(dataset)
    broadcast_rows = collect_sorted_rows(
        recommendations.destination_recommendations(spark, source)
    )
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_DESTINATIONS", 0)
    assert (
        collect_sorted_rows(recommendations.destination_recommendations(spark, source))
        == broadcast_rows
    )


def test_recommendations_handle_few_candidates_and_ignore_searches_after_cutoff(
    spark, tables
):
    device_destinations = [
        (1, "AAA"),
        (1, "BBB"),
        (2, "AAA"),
        (3, "CCC"),
        (4, "CCC"),
        (4, "unlisted"),
    ]
    source = tables(
        searches=[
            search(device, arrcity=code, dt="2024-05-31")
            for device, code in device_destinations
        ]
        + [search(1, arrcity="DDD", dt="2024-06-01")],
        airports=[make_airport(code, None) for code in ("AAA", "BBB", "CCC", "DDD")],
    )
    recommendations_df = recommendations.destination_recommendations(spark, source)
    assert collect_sorted_rows(recommendations_df.where("phoneid < 4")) == [
        (1, 1, "CCC"),
        (2, 1, "BBB"),
        (2, 2, "CCC"),
        (3, 1, "AAA"),
        (3, 2, "BBB"),
    ]


def test_forecast_without_history_is_zero(spark, tables):
    source = tables(
        searches=[search(dt="2024-08-04"), search(dt=None), search(arrcity=None)],
        airports=[make_airport("BBB", "B"), make_airport("BBB", None)],
    )
    forecast_df = destination_demand_forecast(spark, source).select(
        "actual", "forecast"
    )
    assert collect_sorted_rows(forecast_df) == [(0, 0.0)] * 27 + [(1, 0.0)]


def test_robot_detection_flags_only_synthetic_robots(spark, tables):
    rng = Random(1)
    human_searches = [
        search(
            device,
            arrcity=str(rng.randrange(4)),
            search_time=offset_from_noon(days=day, minutes=minute),
        )
        for device in range(100)
        for day in range(rng.choice([1, 1, 2, 3, 8]))
        for minute in range(rng.randint(1, 4))
    ]
    scraper_searches = [
        search(101, arrcity=str(n % 60), search_time=offset_from_noon(seconds=9 * n))
        for n in range(300)
    ]
    gateway_searches = [
        search(102, uid=n % 90, arrcity=str(n), search_time=offset_from_noon(hours=n))
        for n in range(400)
    ]
    duplicate_searches = [search(103)] * 200
    searches_with_nulls = [
        search(104, search_time=None, uid=None, arrcity=None),
        search(None),
    ]
    source = tables(
        searches=human_searches
        + scraper_searches
        + gateway_searches
        + duplicate_searches
        + searches_with_nulls
    )

    scores_pdf = search_robot_scores(spark, source).toPandas().set_index("phoneid")
    assert len(scores_pdf) == 104
    assert scores_pdf["score"].between(0, 1).all()
    assert set(scores_pdf.index[scores_pdf["robot"]]) == {101, 102}
    assert scores_pdf.loc[102, "reason"] == "accounts"
