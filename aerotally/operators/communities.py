"""Community detection on a weighted graph by greedy modularity optimization.

This is the local-moving phase of the Louvain method (Blondel et al., 2008), with synchronous
node updates. Unlike plain label propagation it subtracts the edge weight expected from node
degrees alone, so a few hubs do not pull the whole graph into one community.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.sinks.folder import OutputFolder, scratch_folder

# Synchronous updates can oscillate forever, so most passes only let a node join a community with
# at least the volume of its own. A cycle's first pass is unrestricted to undo premature moves.
UNRESTRICTED_PASS_SCHEDULE = (True, False, False)

# Modularity gains below this threshold are floating-point noise.
MIN_GAIN = 1e-12


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return the ``community`` and weighted ``degree`` of each ``node``.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``, with every edge in both directions
    and no self-loops. Communities are labelled with arbitrary node ids.
    """
    scratch = scratch_folder(edges.sparkSession)
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = scratch.write("alone", degrees.withColumn("community", F.col("node")))
    return optimize_modularity(
        _run_cycle(singletons, edges, UNRESTRICTED_PASS_SCHEDULE[1:], scratch, "start"),
        edges,
    )


def optimize_modularity(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run local-moving cycles until modularity stops improving, and return the best assignment."""
    scratch = scratch_folder(edges.sparkSession)
    best_score = modularity(nodes, edges)
    for cycle in count():
        updated = _run_cycle(
            nodes, edges, UNRESTRICTED_PASS_SCHEDULE, scratch, f"cycle-{cycle}"
        )
        score = modularity(updated, edges)
        if score < best_score + MIN_GAIN:
            break
        nodes, best_score = updated, score
    return nodes


def modularity(nodes: DataFrame, edges: DataFrame) -> float:
    """Return the fraction of edge weight within communities, minus that expected by chance."""
    assignments = nodes.select("node", "community")
    total_weight, internal_weight, sum_squares = (
        edges.join(assignments.toDF("src", "community"), "src")
        .join(assignments.toDF("dst", "other"), "dst")
        .groupBy("community")
        .agg(
            F.sum("weight").alias("volume"),
            F.sum(F.when(F.col("other") == F.col("community"), F.col("weight"))).alias(
                "inside"
            ),
        )
        .agg(F.sum("volume"), F.sum("inside"), F.sum(F.pow("volume", 2)))
        .first()
    )
    return (
        (internal_weight or 0) / total_weight - sum_squares / total_weight**2
        if total_weight
        else 0.0
    )


def _run_cycle(
    nodes: DataFrame,
    edges: DataFrame,
    schedule: Sequence[bool],
    scratch: OutputFolder,
    prefix: str,
) -> DataFrame:
    total_degree = nodes.agg(F.sum("degree")).first()[0]
    for i, unrestricted in enumerate(schedule):
        nodes = scratch.write(
            f"{prefix}-{i}", _move_nodes(nodes, edges, total_degree, unrestricted)
        )
    return nodes


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, total_degree: float, unrestricted: bool
) -> DataFrame:
    """Assign each node to the current or neighbouring community with the best modularity gain."""
    neighbours = nodes.select(
        F.col("node").alias("dst"), F.col("community").alias("candidate")
    )
    candidate_weights = (
        edges.join(neighbours, "dst")
        .select(F.col("src").alias("node"), "candidate", "weight")
        .union(nodes.select("node", "community", F.lit(0)))
        .groupBy("node", "candidate")
        .agg(F.sum("weight").alias("tie"))
    )
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("own_volume"))
    candidates = candidate_weights.join(nodes, "node").join(
        volumes.toDF("candidate", "volume"), "candidate"
    )
    if not unrestricted:
        candidates = candidates.join(volumes, "community").filter(
            F.col("volume") >= F.col("own_volume")
        )

    is_current = F.col("candidate") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("tie") - F.col("degree") / F.lit(total_degree) * volume_without_node
    return candidates.groupBy("node", "degree").agg(
        F.max_by("candidate", F.struct(gain, is_current, "candidate")).alias(
            "community"
        )
    )
