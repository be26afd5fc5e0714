"""Connected components by repeated local contraction.

Each task merges its edges into trees with union-find. The trees become nodes of a smaller graph,
where two are adjacent if they share a node. Roots are chosen at random, so the graph shrinks by a
constant factor per level (Lacki et al., "Connected Components at Scale via Local Contractions").
A node appears once per task, so high-degree nodes do not become hot keys.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, broadcast, collect_set

from afterbell.llm.arrays import mix64, union_sets
from afterbell.llm.batches import coalesce_batches, map_batches
from afterbell.llm.scratch import ScratchSpace

# Number of edges a task holds in memory at a time.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchSpace,
    task_links: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Map each endpoint (``node`` and ``other``) in ``edges`` to its component's representative.

    The result has the columns ``node`` and ``component``, and is backed by ``scratch``.
    """
    local_components = _local_components(edges, task_links, level)
    roots = scratch.save(
        local_components.groupBy("node").agg(collect_set("component").alias("roots"))
    )
    min_roots = roots.withColumn("home", array_min("roots"))
    contracted_edges = min_roots.selectExpr(
        "home AS node", "explode(roots) AS other"
    ).filter("node != other")
    edge_count = contracted_edges.count()
    if edge_count == 0:
        return min_roots.selectExpr("node", "home AS component")
    if edge_count <= task_links:
        root_components = broadcast(
            _local_components(contracted_edges.coalesce(1), task_links, level + 1)
        )
    else:
        symmetric_edges = scratch.save(contracted_edges.distinct()).selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Range partitioning colocates a typical node's edges but splits a high-degree node's.
        sorted_edges = symmetric_edges.repartitionByRange(
            "node", "other"
        ).sortWithinPartitions("node", "other")
        root_components = connected_components(
            sorted_edges, scratch, task_links, level + 1
        )
    joined = min_roots.join(
        root_components.withColumnRenamed("node", "home"), "home", "left"
    )
    return scratch.save(
        joined.selectExpr("node", "coalesce(component, home) AS component")
    )


def min_by_component(
    nodes: DataFrame, components: DataFrame, column: str, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``node`` with the minimum of ``column`` over its component, as ``lowest``."""
    labeled_nodes = scratch.save(components.join(nodes.select("node", column), "node"))
    minimums = scratch.save(
        labeled_nodes.groupBy("component").agg(F.min(column).alias("lowest"))
    )
    return labeled_nodes.join(minimums, "component").select("node", "lowest")


def _local_components(edges: DataFrame, task_links: int, level: int) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _batch_components(batch, level)
            for batch in coalesce_batches(batches, task_links)
        )

    return map_batches(
        edges.select("node", "other"), contract_partition, "node long, component long"
    )


def _batch_components(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    _, first_idx, inverse = np.unique(
        mix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = union_sets(
        np.arange(len(nodes)), inverse[: len(edges)], inverse[len(edges) :]
    )
    return pa.record_batch({"node": nodes, "component": nodes[roots]})
