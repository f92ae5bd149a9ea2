"""Recommend new destinations to each device using item-based collaborative filtering.

The model stores transition probabilities between destinations, derived from devices that searched
for both. A device's score for a candidate is the sum of these probabilities over its search
history. Ties and candidates with no affinity are ranked by popularity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import DAY, add_months, partition_date_between
from aerotally.operators.cooccurrence import build_baskets, cooccurrence
from aerotally.operators.lookup import filter_known_airports
from aerotally.operators.ranking import top_n_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF
from aerotally.sinks.folder import OutputFolder, materialize

DESTINATIONS_TABLE = "recommendation_model/destinations"
AFFINITIES_TABLE = "recommendation_model/affinities"

NUM_RECOMMENDATIONS = 5
HOLDOUT_MONTHS = 3

# Probabilities are stored as fixed-point integers so that scores do not depend on summation order.
PROBABILITY_SCALE = 10**9

# Broadcast the model up to this many destinations, which caps the affinity matrix at 32 MB.
MAX_BROADCAST_DESTINATIONS = 2048


@dataclass(frozen=True)
class AffinityModel:
    """Destination and affinity tables. The zero-based ``popularity`` rank is the destination ID."""

    destinations: DataFrame
    affinities: DataFrame


def train(histories: DataFrame, folder: OutputFolder) -> AffinityModel:
    """Train on each device's ``items``, save the model in ``folder``, and reload it."""
    # This unpartitioned window has at most one row per known airport, regardless of search volume.
    popularity_window = Window.orderBy(F.desc("count"), "arrcity")
    device_counts = (
        histories.select(F.explode("items").alias("arrcity")).groupBy("arrcity").count()
    )
    destinations = folder.write(
        DESTINATIONS_TABLE,
        device_counts.select(
            "arrcity", (F.row_number().over(popularity_window) - 1).alias("popularity")
        ),
    )
    probability = F.col("weight") / F.sum("weight").over(Window.partitionBy("item"))
    affinities = (
        cooccurrence(histories, weight=1 / F.size("items"))
        .filter(F.col("item") != F.col("other"))
        .withColumn("affinity", F.round(probability * PROBABILITY_SCALE).cast("long"))
        .join(destinations.toDF("item", "searched"), "item")
        .join(destinations.toDF("other", "popularity"), "other")
        .select("searched", "popularity", "affinity")
    )
    return AffinityModel(destinations, folder.write(AFFINITIES_TABLE, affinities))


def recommend(
    histories: DataFrame, model: AffinityModel, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``length`` destinations per device, excluding those it already searched."""
    if model.destinations.count() <= MAX_BROADCAST_DESTINATIONS:
        return recommend_by_broadcast(histories, model, length)
    return recommend_by_join(histories, model, length)


def recommend_by_broadcast(
    histories: DataFrame, model: AffinityModel, length: int
) -> DataFrame:
    """Score each partition against a broadcast copy of the model to avoid a shuffle."""
    codes = (
        model.destinations.toArrow().sort_by("popularity")["arrcity"].combine_chunks()
    )
    entries = model.affinities.toArrow()
    matrix = np.zeros((len(codes), len(codes)), dtype=np.int64)
    matrix[entries["searched"].to_numpy(), entries["popularity"].to_numpy()] = entries[
        "affinity"
    ]
    broadcast_model = histories.sparkSession.sparkContext.broadcast((codes, matrix))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        airport_codes, affinities = broadcast_model.value
        for batch in batches:
            device_indices = np.repeat(
                np.arange(batch.num_rows), batch["items"].value_lengths()
            )
            searched = np.zeros((batch.num_rows, len(airport_codes)))
            searched[
                device_indices,
                pc.index_in(batch["items"].flatten(), airport_codes).to_numpy(),
            ] = 1.0
            scores = np.where(searched, -1.0, searched @ affinities)
            for rank in range(1, length + 1):
                eligible_rows = np.flatnonzero(scores.max(axis=1) >= 0)
                top_indices = scores.argmax(axis=1)[eligible_rows]
                scores[eligible_rows, top_indices] = -1.0
                yield pa.record_batch(
                    {
                        "phoneid": batch["phoneid"].take(eligible_rows),
                        "place": np.full(len(eligible_rows), rank, dtype=np.int32),
                        "arrcity": airport_codes.take(top_indices),
                    }
                )

    return histories.mapInArrow(
        score_batches, "phoneid bigint, place int, arrcity string"
    )


def recommend_by_join(
    histories: DataFrame, model: AffinityModel, length: int
) -> DataFrame:
    """Compute the same recommendations with joins, for a model that is too large to broadcast."""
    searched = histories.select("phoneid", F.explode("items").alias("arrcity")).join(
        model.destinations, "arrcity"
    )
    related_candidates = searched.select(
        "phoneid", F.col("popularity").alias("searched")
    ).join(model.affinities, "searched")
    # Generate extra popular candidates so that enough remain after excluding searched destinations.
    popular_candidates = histories.select(
        "phoneid",
        F.explode(F.sequence(F.lit(0), F.size("items") + length - 1)).alias(
            "popularity"
        ),
        F.lit(0).alias("affinity"),
    )
    scores = (
        related_candidates.select(*popular_candidates.columns)
        .unionByName(popular_candidates)
        .groupBy("phoneid", "popularity")
        .agg(F.sum("affinity").alias("score"))
        .join(searched, ["phoneid", "popularity"], "anti")
        .join(model.destinations, "popularity")
    )
    recommendations = top_n_per_group(scores, "phoneid", "score", "popularity", length)
    return recommendations.select("phoneid", "place", "arrcity")


def destination_recommendations(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Recommend five new destinations to each device, based on searches by similar devices.

    The last ``holdout_months`` up to ``as_of`` are held out for evaluation. Pass 0 to train on all
    data up to ``as_of``.
    """
    datasets = open_datasets(spark, source)
    last_day = add_months(as_of + DAY, -holdout_months) - DAY
    searches = datasets.searches.filter(
        F.col("phoneid").isNotNull() & partition_date_between(last=last_day)
    )
    valid_searches = filter_known_airports(searches, datasets.airports, "arrcity")
    histories = materialize(build_baskets(valid_searches, "phoneid", "arrcity"))
    return recommend(histories, train(histories, OutputFolder(spark, output)))
