"""Connected components by star contraction.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and no task has to hold a node's entire neighbourhood.
Before each iteration, edges are contracted locally within each partition, which resolves most
small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import ship_with_tasks
from tillhouse.storage.scratch import materialize

ship_with_tasks(__name__)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum id in each node's component, for in-memory edges with ids in ``range(num_nodes)``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the minimum node of its local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    root = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
    is_non_root = nodes != nodes[root]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("root")).alias("least")
    )
    return join_null_safe(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _with_min_neighbour(edges.union(edges.select("root", "node")))
    return (
        neighbours.filter("root > node")
        .select("root", "least")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")), "least"
    )
    return new_edges.toDF("node", "root").filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id in its component as ``root``.

    ``edges`` must have two bigint columns. Root nodes have no row of their own in the result.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(
            edges.hint("rebalance", "root").mapInArrow(
                _contract_local_components, "node bigint, root bigint"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
