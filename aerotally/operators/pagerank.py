"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import skew_join_aggregate
from aerotally.session import checkpoint

DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_PER_CHECKPOINT = 6


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return a ``score`` per ``node``, given edges with ``src``, ``dst`` and positive ``weight``.

    The random walk follows an edge with probability ``damping`` and otherwise teleports to a
    random node; it always teleports from dangling nodes. Scores are the stationary distribution.
    Iteration stops when a step changes the distribution by less than ``tolerance`` in L1 norm.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"Cannot converge with damping {damping} and tolerance {tolerance}."
        )
    transitions = checkpoint(_build_transitions(edges, damping))
    ranks = transitions.filter(F.col("src").isNull()).select(
        F.col("dst").alias("node"), F.col("chance").alias("share")
    )
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = _power_iteration_step(ranks, transitions)
        ranks = checkpoint(ranks)
        stats = ranks.agg(
            F.sum(F.abs(F.col("share") - F.col("share_before"))).alias("moved"),
            F.sum(F.when(F.col("node").isNotNull(), F.col("share"))).alias("on_nodes"),
        ).first()
        if (stats["moved"] or 0.0) < tolerance:
            break
    score = F.col("share") / F.lit(stats["on_nodes"])
    return ranks.filter(F.col("node").isNotNull()).select("node", score.alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return transition probabilities (``chance``) from ``src`` to ``dst``, including self-loops.

    Teleports go through a virtual node with a null id. This takes two transitions per node instead
    of one per node pair, and avoids a global sum in each step. The virtual node's self-loop has
    probability 0.5, which prevents oscillation and preserves the other nodes' relative scores.
    """
    endpoints = edges.select("src", "weight").union(edges.select("dst", F.lit(0)))
    nodes = endpoints.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    node = F.col("src")
    virtual = F.lit(None).cast(edges.schema["src"].dataType)
    edge_transitions = skew_join_aggregate(edges, nodes, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("chance")
    )
    to_virtual = nodes.select(
        node, virtual, F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    )
    from_virtual = nodes.select(virtual, node, F.lit(0.5 / max(nodes.count(), 1)))
    virtual_loop = edges.sparkSession.range(1, numPartitions=1).select(
        virtual, virtual, F.lit(0.5)
    )
    self_loops = nodes.select(node, node, F.lit(0.0))
    return (
        edge_transitions.union(to_virtual)
        .union(from_virtual)
        .union(virtual_loop)
        .union(self_loops)
    )


def _power_iteration_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one power iteration. Self-loops supply each node's previous rank as ``share_before``."""
    return (
        transitions.join(
            ranks.hint("shuffle_hash"), F.col("src").eqNullSafe(F.col("node"))
        )
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.sum(F.col("share") * F.col("chance")).alias("share"),
            F.max(F.when(F.col("src").eqNullSafe(F.col("dst")), F.col("share"))).alias(
                "share_before"
            ),
        )
    )
