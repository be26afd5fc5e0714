"""Cluster matching items within buckets of any size, without materialising all pairs.

A bucket too large for one task is split into cells twice, with different salts. This is enough to
connect a large cluster of near-duplicates at linear cost. Items still outside the bucket's largest
component are then compared with the whole bucket, tile by tile, so that no match is missed. Cells
emit only spanning tree edges and skip pairs that are already known to be connected.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, struct

from afterbell.llm.arrays import mix64, offsets_to_segment_ids, run_offsets, union_sets
from afterbell.llm.batches import (
    to_list_array,
    coalesce_batches,
    map_batches,
    map_groups,
)
from afterbell.llm.components import connected_components
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small
from afterbell.runtime import fits_broadcast

# Takes a batch of items and returns a vectorised predicate over pairs of row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Target weight per cell. An item's weight is 1, plus 1 for every WEIGHT_BYTES of payload.
CELL_WEIGHT = 1024
WEIGHT_BYTES = 16_384

# Approximate number of items whose keys a task holds while aggregating bucket weights.
_ITEMS_PER_SHARD = 10_000
_SHARDS_PER_PARTITION = 8


def find_match_components(
    items: DataFrame,
    matcher: Matcher,
    scratch: ScratchSpace,
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Return ``node`` and ``component`` for each item that matches another in a shared bucket.

    ``items`` has one row per ``node``, with an array of its ``buckets``, its ``weight``, and the
    columns that ``matcher`` reads.
    """
    sizes = _find_shared_buckets(items)
    payloads = items.drop("buckets", "weight")
    cell_counts = sizes.select(
        "bucket", ceil(col("total") / cell_weight).alias("parts")
    )
    members = items.selectExpr("explode_outer(buckets) AS bucket", "node", "weight")
    members = scratch.save(
        members.join(broadcast_if_small(scratch.save(cell_counts)), "bucket")
    )
    can_broadcast = fits_broadcast(members)

    def find_edges(assignments: DataFrame, cells_sql: str) -> DataFrame:
        joined = payloads.join(
            broadcast(assignments) if can_broadcast else assignments, "node"
        )
        exploded = joined.selectExpr(*payloads.columns, "label", f"inline({cells_sql})")
        match_cells = partial(_match_within_cells, matcher)
        return scratch.save(
            map_groups(exploded, "cell", match_cells, "node long, other long")
        )

    edges = find_edges(members.withColumn("label", col("node")), _SALTED_CELLS_SQL)
    components = connected_components(edges, scratch)
    salted_members = members.filter("parts > 1")
    if salted_members.isEmpty():
        return components
    unresolved = scratch.save(
        split_unresolved_buckets(salted_members, components, scratch, cell_weight)
    )
    if unresolved.isEmpty():
        return components
    tile_edges = find_edges(unresolved, TILES_SQL)
    if tile_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("node", "other").union(tile_edges), scratch
    )


_SALTED_CELLS_SQL = """transform(sequence(1, if(parts > 1, 2, 1)), deal -> struct(
    xxhash64(bucket, deal, pmod(xxhash64(node, bucket, deal), parts)) AS cell, 0 AS side))"""

# Pair all blocks, except where both belong to the largest component and are already connected.
TILES_SQL = """transform(sequence(0, if(block < stray_blocks, blocks, stray_blocks) - 1), other ->
    struct(xxhash64(bucket, least(block, other), greatest(block, other)) AS cell,
           int(sign(block - other)) AS side))"""


def _find_shared_buckets(items: DataFrame) -> DataFrame:
    """Return each ``bucket`` whose ``total`` weight exceeds 1.

    Nearly all buckets have a single member, so a ``groupBy`` would hash and shuffle a row for each.
    Instead, tasks pre-aggregate by sorting and shuffle the partial sums as one array per shard.
    """
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        _SHARDS_PER_PARTITION * n_partitions, items.count() // _ITEMS_PER_SHARD
    )

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _ITEMS_PER_SHARD):
            weights = chunk["weight"].take(chunk["buckets"].value_parent_indices())
            buckets, totals = _sum_by_bucket(chunk["buckets"].flatten(), weights)
            shard_ids = (mix64(buckets) % n_shards).astype(np.min_scalar_type(n_shards))
            order = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(shard_ids[order])
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
                    "buckets": to_list_array(offsets, buckets[order]),
                    "totals": to_list_array(offsets, totals[order]),
                }
            )

    def merge_and_filter(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, totals = _sum_by_bucket(
            batch["buckets"].flatten(), batch["totals"].flatten()
        )
        return pa.record_batch({"bucket": buckets, "total": totals}).filter(totals > 1)

    schema = "shard long, buckets array<long>, totals array<long>"
    partial_sums = map_batches(items.select("buckets", "weight"), pre_aggregate, schema)
    return map_groups(
        partial_sums, "shard", merge_and_filter, "bucket long, total long"
    )


def _sum_by_bucket(
    buckets: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(buckets.to_numpy())
    sorted_buckets = buckets.to_numpy()[order]
    starts = run_offsets(sorted_buckets)[:-1]
    return sorted_buckets[starts], np.add.reduceat(weights.to_numpy()[order], starts)


def split_unresolved_buckets(
    salted_members: DataFrame,
    components: DataFrame,
    scratch: ScratchSpace,
    cell_weight: int,
) -> DataFrame:
    """Split each multi-component bucket into blocks, with the largest component's blocks last."""
    labelled = scratch.save(
        salted_members.join(components, "node", "left").selectExpr(
            "bucket", "node", "weight", "coalesce(component, node) AS label"
        )
    )
    weights = labelled.groupBy("bucket", "label").agg(F.sum("weight").alias("weight"))
    buckets = (
        weights.groupBy("bucket")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "bucket",
            "main.label AS main_label",
            f"ceil((total - main.weight) / {cell_weight}) AS stray_blocks",
            f"ceil(main.weight / {cell_weight}) AS main_blocks",
        )
    )
    return labelled.join(scratch.save(buckets), "bucket").selectExpr(
        "bucket",
        "node",
        "label",
        "stray_blocks",
        "stray_blocks + main_blocks AS blocks",
        """if(label = main_label, stray_blocks + pmod(xxhash64(node), main_blocks),
              pmod(xxhash64(node), stray_blocks)) AS block""",
    )


def _match_within_cells(matcher: Matcher, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compare rows within each cell at increasing offsets and return spanning tree edges.

    A cell is skipped once it forms a single component. Rows on the same side of a tile are not
    compared. Larger offsets leave few pairs, so several are batched into one predicate call.
    """
    matches = matcher(batch)
    bounds = run_offsets(batch["cell"].to_numpy())
    cell_ids = offsets_to_segment_ids(bounds)
    side = batch["side"].to_numpy()
    labels, label_ids = np.unique(batch["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    row_roots = label_ids
    active, offset = np.arange(len(batch)), 0
    while len(active):
        pairs, capacity = [], len(batch)
        for offset in range(offset + 1, offset + 2 + offset // 4):
            active = active[active + offset < bounds[cell_ids[active] + 1]]
            disconnected = row_roots[active] != row_roots[active + offset]
            left = active[disconnected & (side[active] * side[active + offset] <= 0)]
            pairs.append([left, left + offset])
            if (capacity := capacity - len(left)) < len(batch) // 2:
                break
        candidates = np.hstack(pairs)
        left, right = (
            candidates[:, matches(*candidates)] if candidates.size else candidates
        )
        if len(left):
            roots = union_sets(roots, label_ids[left], label_ids[right])
            row_roots = roots[label_ids]
            pending = np.logical_or.reduceat(
                row_roots != row_roots[bounds[cell_ids]], bounds[:-1]
            )
            active = active[pending[cell_ids[active]]]
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"node": labels[merged], "other": labels[roots[merged]]})
