"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.scale.joins import join_lookup
from slotwright.storage.scratch import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(node, neighbour)`` edges.

    Each iteration merges every node into the member of its neighbourhood with the smallest hash. This
    shrinks the graph by a constant factor, so even a long chain converges in a logarithmic number of
    iterations. Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    """
    state = IterationState()
    labels = edges.select("node", F.col("node").alias("component")).limit(0)
    merge_maps = []
    graph = state.advance(_normalize_edges(edges))
    while not graph.isEmpty():
        merge_maps.append(
            materialize(_choose_merge_targets(graph, seed=len(merge_maps)))
        )
        graph = state.advance(_normalize_edges(_contract_graph(graph, merge_maps[-1])))

    for merge_map in reversed(merge_maps):
        target_labels = labels.withColumnRenamed("node", "target")
        labels = join_lookup(merge_map, target_labels, ["target"]).select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(str(seed)), endpoint).alias("draw"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("node", "neighbour")
    ]
    choices = (
        graph.select(
            F.explode(F.array("node", "neighbour")).alias("node"),
            F.least(*candidates).alias("lot"),
        )
        .groupBy("node")
        .agg(F.min_by("lot.target", "lot.draw").alias("choice"))
    )
    # Apply one step of pointer jumping to merge more nodes per iteration.
    return join_lookup(choices, choices.toDF("choice", "target"), ["choice"]).drop(
        "choice"
    )


def _contract_graph(graph: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        targets = merge_map.withColumnRenamed("node", endpoint)
        graph = (
            join_lookup(graph, targets, [endpoint])
            .withColumn(endpoint, F.col("target"))
            .drop("target")
        )
    return graph
