"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected, so a high-degree node costs no more than its edges. State is
checkpointed to shared scratch storage, so losing an executor recomputes a few iterations at most.
Only the latest checkpoint is retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import IterationCheckpoint, materialize
from chatgauge.operators.keyed import MAX_BROADCAST_ROWS, as_lookup

_STEPS_PER_CHECKPOINT = 5


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", join_key)
    )
    return edges.join(as_lookup(min_neighbours), join_key, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.least("low", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to `root`, the minimum node of its component. Roots themselves have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a path of n edges takes about log n iterations.
    """
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(oriented_edges.where(F.col("high") != F.col("low")))
    while not _has_converged(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix as (`source`, `target`, `share`) rows. Null is the teleport node."""
    teleport_node = F.lit(None).cast(nodes.schema["node"].dataType)
    damped_edges = edges.select(
        "source", "target", (damping * F.col("share")).alias("share")
    )
    outgoing_shares = damped_edges.groupBy("source").agg(
        F.sum("share").alias("passed_on")
    )
    teleport_share = (1 - F.coalesce("passed_on", F.lit(0.0))) / node_count
    to_teleport = (
        nodes.toDF("source")
        .join(outgoing_shares, "source", "left")
        .select("source", teleport_node.alias("target"), teleport_share.alias("share"))
    )
    from_nodes = damped_edges.union(to_teleport)
    from_teleport = from_nodes.groupBy(teleport_node.alias("source"), "target").agg(
        F.sum("share")
    )
    return from_nodes.union(from_teleport)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return the `rank` of each distinct `node`.

    An edge passes a `share` of its `source`'s rank to its `target`; each source's shares sum to 1.
    Rank not passed along edges, including that of dangling nodes, is spread evenly over all nodes.

    This gives every node a base rank on top of its own weight. Modelling the base rank as a virtual
    teleport node makes each iteration a single join and sum, with no global aggregate to wait for.
    Weights are broadcast for small graphs to avoid shuffling the edges in every iteration.
    """
    node_count = max(nodes.count(), 1)
    with_join_hint = F.broadcast if node_count <= max_broadcast_nodes else as_lookup
    transitions = materialize(_build_transitions(nodes, edges, node_count, damping))
    node = F.col("node")
    weight = F.col("weight")
    checkpoint = IterationCheckpoint()
    weights = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast(nodes.schema["node"].dataType).alias("node"),
        F.lit(1 / node_count).alias("weight"),
    )
    for iteration in range(1, iterations + 1):
        weights = (
            transitions.join(with_join_hint(weights), node.eqNullSafe(F.col("source")))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(weight * F.col("share")).alias("weight"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            weights = checkpoint.advance(weights)
    base_rank = weights.where(node.isNull()).select(weight).scalar()
    rank = F.coalesce(weight, F.lit(0.0)) + base_rank
    return nodes.join(weights, "node", "left").select(node, rank.alias("rank"))
