"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewmart.operators.skew import skew_join
from viewmart.sources.scratch import materialize

# Target number of edges that a task contracts in memory per batch.
BATCH_EDGES = 1 << 19


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` with a representative node, ``component``.

    Each iteration uses a new hash seed and merges every node into the lowest-hashed node reachable
    locally. The graph shrinks by a constant factor in expectation, so even a long chain converges
    in O(log n) iterations, and no task has to hold a whole component or all neighbours of a hub.
    The first iteration keeps the existing edge partitioning. The loop ends once the contracted
    edges fit in a single batch.
    """
    leader_mappings = []
    while True:
        edges = _normalize_edges(edges)
        num_batches = math.ceil(edges.count() / batch_edges)
        is_last = num_batches <= 1 if leader_mappings else num_batches == 0
        partitioned_edges = (
            edges.coalesce(max(num_batches, 1)) if leader_mappings else edges
        )
        leader_mappings.append(
            materialize(
                _leaders(partitioned_edges, len(leader_mappings), batch_edges),
                "leaders",
            )
        )
        if is_last:
            break
        edges = _contract_edges(edges, leader_mappings[-1])

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labelled_df = skew_join(
            leaders, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = labelled_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops, materializing the result to truncate lineage."""
    endpoint_exprs = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return materialize(
        edges.filter("node <> neighbour").selectExpr(*endpoint_exprs).distinct(),
        "edges",
    )


def _leaders(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hashed node reachable within any one edge batch.

    Searching beyond direct neighbours avoids many extra iterations on the last few thousand edges.
    """

    def find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
        """Map each node index to the smallest index in its component, using union-find."""
        root = np.arange(num_nodes)
        while (root[src] != root[dst]).any():
            low, high = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        return root

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            num_rows = num_rows + len(batch)
            if num_rows >= batch_edges:
                yield pa.concat_batches(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            endpoints = [batch["node"], batch["neighbour"]]
            hash_order = np.argsort(
                np.concatenate([batch["node_hash"], batch["neighbour_hash"]])
            )
            nodes = pa.concat_arrays(endpoints).take(hash_order).unique()
            src, dst = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            roots = find_roots(src, dst, len(nodes))
            yield pa.record_batch({"node": nodes, "neighbour": nodes.take(roots)})

    hash_exprs = (f"xxhash64({seed}, {name}) AS {name}_hash" for name in edges.columns)
    candidates_df = edges.selectExpr("*", *hash_exprs).mapInArrow(
        find_local_leaders, edges.schema
    )
    leader = expr(
        f"min_by(neighbour, struct(xxhash64({seed}, neighbour), neighbour)) AS leader"
    )
    return candidates_df.groupBy("node").agg(leader)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    src_mapped_df = skew_join(edges, leaders, "node").select("neighbour", "leader")
    both_mapped_df = skew_join(src_mapped_df.toDF("node", "neighbour"), leaders, "node")
    return both_mapped_df.selectExpr("leader AS node", "neighbour")
