"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each iteration roughly halves the longest path, so long paths converge in a few iterations, and
the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.iteration import iterate
from aerotally.operators.joins import skew_join_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node id.

    ``edges`` has two columns of node ids, in either order. The minimum node of each component is
    omitted from the ``node`` column.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    star_forest = iterate(
        links.filter(F.col("high") != F.col("low")).distinct(),
        step=lambda current: _small_star(_large_star(current)),
        until=_is_star_forest,
    )
    return star_forest.toDF("node", "component")


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("high", "low")
    joined = skew_join_aggregate(links, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.col("high")
    low = F.col("low")
    smallest = F.col("smallest")
    return (
        skew_join_aggregate(links, _smallest_neighbours(links), "high")
        .select(
            F.when(low == smallest, high).otherwise(low).alias("high"),
            smallest.alias("low"),
        )
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        links.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("links"))
        .filter((F.col("is_high") == 1) & (F.col("links") > 1))
        .isEmpty()
    )
