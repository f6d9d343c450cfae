"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected within its partition of the edges, and each node is mapped to
the candidate representative with the lowest random priority. The graph shrinks by a constant factor each time, so the
iteration count is logarithmic in the graph's size rather than proportional to its diameter (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable
from spokehouse.schema import LONG, struct
from spokehouse.sources.scratch import materialise_with_metrics

EDGES_PER_CHUNK = 1_000_000


def find_min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index reachable from each node. Indexes are zero-based."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = pd.DataFrame(
        {
            "node": pd.concat([edges["a"], edges["b"]]),
            "priority": pd.concat([edges["priority_a"], edges["priority_b"]]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values(
        ["priority", "node"], ignore_index=True
    )
    to_index = pd.Index(nodes["node"]).get_indexer
    representatives = nodes.iloc[
        find_min_reachable_nodes(to_index(edges["a"]), to_index(edges["b"]), len(nodes))
    ]
    return nodes.assign(
        priority=representatives["priority"].to_numpy(),
        leader=representatives["node"].to_numpy(),
    )


def _contract_edges(edges: DataFrame, seed: int, edges_per_chunk: int) -> LookupTable:
    """Map every ``node`` in the edges to a representative (``leader``) from the same component."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _find_local_representatives(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _find_local_representatives(pd.concat(chunk))

    node_type = edges.schema["a"].dataType
    candidates = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .withColumns(
            {
                f"priority_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in "ab"
            }
        )
        .mapInPandas(
            contract_partition, struct(node=node_type, priority=LONG, leader=node_type)
        )
    )
    min_candidate = F.min(F.struct("priority", "leader"))
    return LookupTable(
        candidates.groupBy("node").agg(min_candidate["leader"].alias("leader")),
        ["node"],
    )


def _map_to_representatives(
    mapping: LookupTable, df: DataFrame, node_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = mapping.attach(df.withColumn("node", F.col(node_col)))
    return joined_df.withColumn(node_col, F.coalesce("leader", node_col)).drop(
        "node", "leader"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node."""
    mappings: list[LookupTable] = []
    while True:
        mappings.append(_contract_edges(edges, len(mappings), edges_per_chunk))
        contracted = _map_to_representatives(
            mappings[-1], _map_to_representatives(mappings[-1], edges, "a"), "b"
        ).where(F.col("a") != F.col("b"))
        contracted = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges, metrics = materialise_with_metrics(contracted, edges=F.count("*"))
        if not metrics["edges"]:
            break

    # Compose the mappings in reverse so that each is joined only to the smaller one that follows it.
    result = mappings.pop()
    for mapping in reversed(mappings):
        mapped = _map_to_representatives(
            result, mapping.table.toDF("member", "component"), "component"
        )
        result = LookupTable(
            mapped.select(
                F.col("member").alias("node"), F.col("component").alias("leader")
            ),
            ["node"],
        )
    return result.table.withColumnRenamed("leader", "component")
