"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from moodtape.execution import Materializer
from moodtape.llm.batches import Batches, Columns, map_partitions, columns_to_numpy
from moodtape.operators.skew import join_lookup

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each node of a (``node``, ``parent``) edge list to its component's smallest node.

    The smallest nodes (the roots) get no row. Each iteration shortens paths and never adds edges.
    Large components are aggregated and joined in shards, never collected in one place.
    ``materializer`` writes each iteration's result to truncate its lineage.
    """
    while True:
        contracted = map_partitions(
            edges.distinct(), _contract_partition, "node long, parent long"
        )
        edges = materializer(contracted)
        if _is_forest_of_stars(edges):
            return edges
        edges = _hook_and_jump(edges)


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal equivalent edge list, linking each node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, columns_to_numpy(batch, "node", "parent")]
        )
        if edge_buffer.shape[1] >= MAX_EDGES_IN_MEMORY:
            yield dict(zip(("node", "parent"), contract_edges(*edge_buffer)))
            edge_buffer = edge_buffer[:, :0]
    yield dict(zip(("node", "parent"), contract_edges(*edge_buffer)))


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and reattach its other edges to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    grandparents = min_parents.toDF("parent", "above")
    new_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("lowest")
    )
    return (
        join_lookup(edges, grandparents, ["parent"], "left")
        .join(min_parents, "node")
        .select(new_node.alias("node"), coalesce("above", "parent").alias("parent"))
        .filter(col("node") != col("parent"))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
