"""All-pairs shortest paths in a directed graph, by cost and by hop count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.iteration import iterate
from aerotally.sinks.folder import materialize


def all_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return shortest-path metrics from each ``src`` to every other reachable ``dst``.

    ``edges`` has one row per ``src`` and ``dst``, with a positive ``cost`` whose type is wide
    enough for any path total. The result has the minimum ``cost``, the fewest ``hops`` at that
    cost, and the ``fewest_hops`` at any cost.

    This is Bellman-Ford from all sources at once. Iteration *n* evaluates paths of *n* edges, and
    extends only those that improved in the previous iteration.
    """
    edges = materialize(edges.select("src", "dst", "cost"))
    best_paths = iterate(
        edges.withColumns(
            {"hops": F.lit(1), "fewest_hops": F.lit(1), "improved": F.lit(True)}
        ),
        step=lambda paths: _relax_paths(paths, edges),
        until=lambda paths: paths.filter("improved").isEmpty(),
    )
    return best_paths.drop("improved")


def _relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each ``improved`` path by one edge and keep the best path per node pair."""
    candidates = (
        paths.filter("improved")
        .select(
            "src",
            F.col("dst").alias("via"),
            "cost",
            (F.col("hops") + 1).alias("offer_hops"),
        )
        .join(edges.toDF("via", "dst", "link_cost"), "via")
        .filter(F.col("src") != F.col("dst"))
        .select(
            "src",
            "dst",
            (F.col("cost") + F.col("link_cost")).alias("offer"),
            "offer_hops",
        )
    )
    # Per-column minimums are safe: each pair has at most one existing path, and all candidates in
    # an iteration have the same hop count.
    metric_cols = ["cost", "hops", "fewest_hops", "offer", "offer_hops"]
    pairs = (
        paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(*[F.min(name).alias(name) for name in metric_cols])
    )
    is_improved = F.col("cost").isNull() | (F.col("offer") < F.col("cost")).eqNullSafe(
        True
    )
    return pairs.select(
        "src",
        "dst",
        F.least("cost", "offer").cast(edges.schema["cost"].dataType).alias("cost"),
        F.when(is_improved, F.col("offer_hops")).otherwise(F.col("hops")).alias("hops"),
        F.coalesce("fewest_hops", "offer_hops").alias("fewest_hops"),
        is_improved.alias("improved"),
    )
