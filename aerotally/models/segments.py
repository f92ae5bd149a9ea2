"""User segmentation by search and purchase activity."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.models.training import feature_vector, clipped_log1p
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import OutputFolder, materialize

CENTRES_TABLE = "segment_centres"
MEASURES = ["searches", "destinations", "orders", "spend"]
NUM_SEGMENTS = 5
SEED = 7


def user_measures(legs: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate ``MEASURES`` per user with searches or orders. Spend sums only positive prices."""
    search_stats = searches.groupBy(F.col("phoneid").alias("user_id")).agg(
        F.count("*").alias("searches"),
        F.count_distinct("arrcity").alias("destinations"),
    )
    order_stats = legs.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(F.col("price") > 0, F.col("price"))).alias("spend"),
    )
    users = search_stats.join(order_stats, "user_id", "full")
    return users.filter(F.col("user_id").isNotNull()).fillna(0, MEASURES)


def assign_segments(users: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each user a ``segment`` using k-means on log measures scaled to unit variance."""
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    log_features = feature_vector(
        {name: clipped_log1p(F.col(name)) for name in MEASURES}
    )
    features_df = users.withColumn("logarithms", log_features)
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="logarithms", outputCol="features"),
            # The block solver fails when there are fewer distinct points than clusters.
            KMeans(k=segments, seed=SEED, predictionCol="segment", solver="row"),
        ]
    )
    return (
        pipeline.fit(features_df)
        .transform(features_df)
        .select(*users.columns, "segment")
    )


def segment_centres(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted back to the original units."""
    return segmented_users.groupBy("segment").agg(
        F.count("*").alias("users"),
        *[F.expm1(F.avg(clipped_log1p(F.col(name)))).alias(name) for name in MEASURES],
    )


def traveller_segments(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users by search and purchase activity, and write the segment centroids."""
    datasets = open_datasets(spark, source)
    segmented_users = assign_segments(
        materialize(user_measures(datasets.legs, datasets.searches)), segments
    )
    OutputFolder(spark, output).write(CENTRES_TABLE, segment_centres(segmented_users))
    return segmented_users
