"""Connected components by randomized contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the minimum-hash node within two hops, then merges nodes that
share a label. The graph shrinks by a constant factor per iteration regardless of its topology, so
even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import HotKeys


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list ``(node, neighbour)``.

    A component is identified by an arbitrary one of its members. Self-loops are ignored.
    """
    iterations: list[tuple[DataFrame, int]] = []
    edges, remaining_edges = _materialize_edges(edges)
    while remaining_edges:
        hot_nodes = HotKeys.find(edges, "node", at_most=remaining_edges)
        labels = materialize(_labels(edges, hot_nodes, seed=len(iterations)), "labels")
        iterations.append((labels, remaining_edges))
        edges, remaining_edges = _materialize_edges(
            _relabel_edges(edges, labels, hot_nodes)
        )

    # Resolve labels in reverse order, joining each iteration to the smaller result of the later ones.
    components = edges.select("node", F.col("node").alias("component")).filter(
        F.lit(False)
    )
    for labels, edge_count in reversed(iterations):
        members = labels.select(
            F.col("node").alias("member"), F.col("label").alias("node")
        )
        hot_labels = HotKeys.find(members, "node", at_most=edge_count)
        resolved = hot_labels.join(
            members, components, scatter_by=["member"], how="left"
        )
        components = resolved.select(
            F.col("member").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return components


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct edges in both directions, without self-loops, and return them with their row count."""
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    symmetric = non_loops.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    materialized, metrics = materialize_with_metrics(
        symmetric.distinct(), "links", count=F.count("*")
    )
    return materialized, metrics["count"]


def _labels(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    def propagate_labels(labelled_edges: DataFrame) -> DataFrame:
        """Assign each node the minimum-hash label among its own and its neighbours' labels."""
        candidates = labelled_edges.select(
            F.explode(F.array("node", "neighbour")).alias("node"), "label"
        )
        return candidates.groupBy("node").agg(
            F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
        )

    one_hop_labels = propagate_labels(edges.withColumn("label", F.col("node")))
    return propagate_labels(
        hot_nodes.join(edges, one_hop_labels, scatter_by=["neighbour"])
    )


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their labels: relabel one endpoint, reverse the edge, and repeat."""
    edges = edges.filter(F.col("node") < F.col("neighbour"))
    for _ in range(2):
        relabelled = hot_nodes.join(edges, labels, scatter_by=["neighbour"])
        edges = relabelled.select(
            F.col("neighbour").alias("node"), F.col("label").alias("neighbour")
        )
    return edges
