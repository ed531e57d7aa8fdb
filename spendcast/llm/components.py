"""Connected components of an edge list, each labeled with its minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from spendcast.sources.scratch import ScratchWorkspace

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Return ``node`` and ``component`` for every node except the minimum of each component.

    ``edges`` has two id columns. Each iteration assigns a node its minimum neighbor as parent,
    applies one step of pointer jumping, and relabels its edges with the resulting ancestor. The
    distance covered doubles per iteration, so long chains converge quickly. High-degree nodes are
    reduced before the shuffle, and all join inputs are materialized so Spark can split skewed keys.
    """
    forests = edges.toDF("node", "parent").mapInArrow(_contract_batches, EDGE_SCHEMA)
    edges = scratch.store(forests, "links")
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "picks"
        )
        labels = scratch.store(_relabel_endpoint(parents, "parent", parents), "labels")
        relabeled = _relabel_endpoint(
            _relabel_endpoint(edges, "node", labels), "parent", labels
        )
        cross_edges = relabeled.filter(col("node") != col("parent")).select(
            greatest("node", "parent").alias("node"),
            least("node", "parent").alias("parent"),
        )
        remaining_edges = scratch.store(cross_edges.distinct(), "links")
        if remaining_edges.isEmpty():
            return labels.withColumnRenamed("parent", "component")
        edges = labels.unionByName(remaining_edges)


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, parent = spanning_forest(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield pa.record_batch({"node": node, "parent": parent})


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace one endpoint of every edge with its parent, if it has one."""
    joined = edges.join(parents.toDF(endpoint_col, "next"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, coalesce("next", endpoint_col)).select(
        "node", "parent"
    )
