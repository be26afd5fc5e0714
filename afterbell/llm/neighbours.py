"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, WWW 2011).

Every distinct vector has a short list of its nearest known neighbours, seeded from
random-hyperplane LSH buckets. Each iteration groups a node's forward and reverse neighbours into
one candidate pool (the neighbours-of-neighbours join), and updates the lists with the best results.

A link is a pair with cosine similarity at or above the threshold. A list that is saturated with
links grows to hold them all, up to ``max_neighbours``. Nodes that reach this cap are high-degree:
their links are counted exactly, tile by tile, against their whole component instead of being
listed. Storage therefore stays linear even for a huge cluster, while compute is quadratic in its size.

A pool too large for one task is first split at random, which connects a dense cluster at linear
cost. Members outside its main component are then compared with the whole pool, and every component
with a member in such a pool is also counted exactly, so splitting loses no links.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from afterbell.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    union_sets,
)
from afterbell.llm.batches import (
    with_arrow_columns,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    rebatch_by_bytes,
    from_list_array,
    lengths,
    map_groups,
)
from afterbell.llm.components import connected_components, min_by_component
from afterbell.llm.matching import TILES_SQL, split_unresolved_buckets
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small, save

_NEIGHBOUR_LIST_SCHEMA = (
    "node long, others array<long>, cosines array<double>, roots array<long>"
)
_GRAPH_SCHEMA = f"{_NEIGHBOUR_LIST_SCHEMA}, links long, joins array<long>"

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""

# Per-task batch limits: cosines held in memory at a time, and vector elements hashed at a time.
_MATRIX_CELLS = 1 << 20
_HASHED_VALUES = 1 << 17

# The configured LSH table counts assume at most this many hyperplanes per table.
_STATED_BITS = 8

# Maximum number of samples that the recall audit broadcasts per scan.
_SAMPLES_PER_SCAN = 4


@dataclass(frozen=True)
class NNDescent:
    """Similarity threshold and search parameters for NN-descent.

    Seeding uses ``seed_tables`` LSH tables with about ``seed_pool`` vectors per bucket, and each
    iteration adds ``fresh_tables`` more to escape local optima. Larger inputs use more hyperplanes
    per table, and the table count is scaled to keep the probability of missing a link constant.
    Pools larger than ``max_pool`` are processed in tiles.

    The search stops once an iteration grows the link count by a fraction of at most ``min_growth``
    and the audited recall reaches ``min_recall``. Large clusters would dominate both metrics, so
    high-degree nodes are excluded, and nodes with up to ``neighbours`` links must pass separately
    from those with more. It warns if that recall is not reached within ``max_passes`` iterations.

    The recall audit compares hash-based samples of ``audit_vectors`` vectors with all others, until
    ``audit_linked`` of the sampled vectors have between one and ``neighbours`` links. It stops after
    ``audit_samples`` samples, to avoid an all-pairs comparison on a table without duplicates.
    """

    min_cosine: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 256
    seed_tables: int = 12
    fresh_tables: int = 4
    seed_pool: int = 64
    max_pool: int = 768
    min_growth: float = 0.001
    min_recall: float = 0.98
    audit_vectors: int = 2000
    max_passes: int = 30
    audit_linked: int = 200
    audit_samples: int = 64

    def tables(self, base_tables: int, bits: int) -> int:
        """Scale ``base_tables`` to keep the same miss probability with ``bits`` hyperplanes."""
        collision_prob = 1 - math.acos(min(max(self.min_cosine, 0), 1)) / math.pi
        if bits <= _STATED_BITS or collision_prob == 1:
            return base_tables
        base_log_miss, log_miss = (
            math.log1p(-(collision_prob**n_planes)) for n_planes in (_STATED_BITS, bits)
        )
        return math.ceil(base_tables * base_log_miss / log_miss)


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescent = NNDescent()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` by cosine similarity, in double precision.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of directly linked vectors;
    ``component_id``, the smallest id in the connected component; ``kept``, whether that equals
    ``vec_id``; and ``audited_recall``, the same on all rows: the lower of the recalls for nodes with
    few and with many links, excluding high-degree nodes, or null if the audit finds no such link.

    No link is below the threshold, which is inclusive. Vectors that are null, empty or zero, or
    contain a null or non-finite value, match nothing and are kept, as are rows without an id.
    Vectors of different dimensions never match.
    Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    content_key = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    rows = rows.withColumn("content", when(expr(_IS_VALID_VECTOR), content_key))
    with ScratchSpace(embeddings.sparkSession) as scratch:
        distinct = (
            rows.dropna(subset="content")
            .groupBy("content")
            .agg(
                F.min("vec_id").alias("first"),
                count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        nodes = scratch.save(distinct.withColumn("node", xxhash64("first", "content")))
        graph, split_pools, recall = _run_nn_descent(
            nodes.select("embedding", "node"), descent, scratch
        )
        components = _graph_components(graph, scratch)
        link_counts = _count_links(
            nodes, graph, split_pools, components, descent, scratch
        )
        assignments = (
            nodes.join(link_counts, "node", "left")
            .join(min_by_component(nodes, components, "first", scratch), "node", "left")
            .selectExpr(
                "content",
                "copies - 1 + coalesce(linked, 0) AS n_links",
                "coalesce(lowest, first) AS component_id",
            )
        )
        assignments = broadcast_if_small(
            scratch.save(assignments.filter("n_links > 0"))
        )
        return save(
            rows.join(assignments, "content", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id = vec_id, true) AS kept",
                f"double({'NULL' if recall is None else recall}) AS audited_recall",
            )
        )


def _run_nn_descent(
    vectors: DataFrame, descent: NNDescent, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame], float | None]:
    """Return the refined neighbour graph, the members of split pools, and the audited recall."""
    n_vectors = vectors.count()
    bits = max(round(math.log2(max(n_vectors, 1) / descent.seed_pool)), 0)
    seed_tables = descent.tables(descent.seed_tables, bits)
    fresh_tables = descent.tables(descent.fresh_tables, bits)
    ground_truth = _sample_ground_truth(vectors, n_vectors, descent)
    split_pools, pending_pools = [], []

    def build_lsh_pools(tables: range) -> DataFrame:
        assign_buckets = partial(_hyperplane_cells, tables, bits)
        bucketed = with_arrow_columns(
            vectors, ["embedding"], "pools array<long>", assign_buckets, _HASHED_VALUES
        )
        return bucketed.selectExpr("explode(pools) AS pool", "node")

    def refine_graph(
        members: DataFrame, previous_graph: DataFrame | None, number: int
    ) -> DataFrame:
        with ScratchSpace(vectors.sparkSession) as step_scratch:
            members = step_scratch.save(members.distinct())
            oversized_pools = (
                members.groupBy("pool").count().filter(col("count") > descent.max_pool)
            )
            oversized_pools = broadcast_if_small(step_scratch.save(oversized_pools))
            if not oversized_pools.isEmpty():
                pending_pools.append(
                    scratch.save(
                        members.join(oversized_pools, "pool").select("pool", "node")
                    )
                )
            n_splits = coalesce(ceil(col("count") / descent.max_pool), lit(1))
            salted_key = xxhash64(
                "pool", pmod(xxhash64("pool", "node", lit(number)), n_splits)
            )
            with_sizes = members.join(oversized_pools, "pool", "left")
            pools = with_sizes.select(salted_key.alias("cell"), "node").join(
                vectors, "node"
            )
            candidates = map_groups(
                pools,
                "cell",
                partial(_join_pools, descent),
                _NEIGHBOUR_LIST_SCHEMA,
                ["node"],
            )
            lists = (
                candidates
                if previous_graph is None
                else candidates.union(previous_graph.select(candidates.columns))
            )
            merge = partial(_merge_neighbour_lists, descent, number)
            return scratch.save(map_groups(lists, "node", merge, _GRAPH_SCHEMA))

    def complete_pending_pools(graph: DataFrame, number: int) -> DataFrame:
        if not pending_pools:
            return graph
        split_pools.append(reduce(DataFrame.union, pending_pools))
        pending_pools.clear()
        return _complete_split_pools(
            vectors, graph, split_pools[-1], descent, number, scratch
        )

    graph = refine_graph(build_lsh_pools(range(seed_tables)), None, 0)
    for iteration in range(1, descent.max_passes + 1):
        join_edges = graph.selectExpr(
            "node", "explode(array_append(joins, node)) AS other"
        )
        neighbour_pools = join_edges.selectExpr(
            "stack(2, node, other, other, node) AS (pool, node)"
        )
        first_table = seed_tables + (iteration - 1) * fresh_tables
        lsh_pools = build_lsh_pools(range(first_table, first_table + fresh_tables))
        graph, previous_graph = (
            complete_pending_pools(
                refine_graph(neighbour_pools.union(lsh_pools), graph, iteration),
                iteration,
            ),
            graph,
        )
        if _has_converged(graph, previous_graph, descent):
            recall = _estimate_recall(graph, ground_truth, descent)
            if recall is None or recall >= descent.min_recall:
                return graph, split_pools, recall
    graph = complete_pending_pools(graph, 0)
    recall = _estimate_recall(graph, ground_truth, descent)
    if recall is not None and recall < descent.min_recall:
        warnings.warn(
            f"The neighbour search ended at a recall of {recall:.3f}", stacklevel=3
        )
    return graph, split_pools, recall


def _graph_components(graph: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return connected_components(
        graph.selectExpr("node", "explode(roots) AS other"), scratch
    )


def _complete_split_pools(
    vectors: DataFrame,
    graph: DataFrame,
    split_pools: DataFrame,
    descent: NNDescent,
    number: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add to the graph all links in each split pool that are not within its main component."""
    with ScratchSpace(vectors.sparkSession) as step_scratch:
        members = split_pools.distinct().selectExpr(
            "pool AS bucket", "node", "1 AS weight"
        )
        components = _graph_components(graph, step_scratch)
        blocks = step_scratch.save(
            split_unresolved_buckets(
                members, components, step_scratch, descent.max_pool
            )
        )
        if blocks.isEmpty():
            return graph
        tiles = blocks.join(vectors, "node").selectExpr(
            "node", "embedding", f"inline({TILES_SQL})"
        )
        candidates = map_groups(
            tiles,
            "cell",
            partial(_join_tiles, descent),
            _NEIGHBOUR_LIST_SCHEMA,
            ["node"],
        )
        lists = candidates.union(graph.select(candidates.columns))
        merge = partial(_merge_neighbour_lists, descent, number)
        return scratch.save(map_groups(lists, "node", merge, _GRAPH_SCHEMA))


def _unit_vectors(embeddings: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalised vectors, grouped by embedding dimension."""
    dims = lengths(embeddings)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = list_array_to_matrix(embeddings.take(rows)).astype(np.float64)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hyperplane_cells(
    tables: range, bits: int, embeddings: pa.ListArray
) -> list[pa.Array]:
    buckets = np.empty((len(embeddings), len(tables)), np.uint64)
    for rows, vectors in _unit_vectors(embeddings):
        for column, table in enumerate(tables):
            planes = np.random.default_rng(table).normal(size=(vectors.shape[1], bits))
            signatures = (vectors @ planes > 0) @ (1 << np.arange(bits))
            buckets[rows, column] = mix64(mix64(signatures, table), vectors.shape[1])
    return [matrix_to_list_array(buckets.view(np.int64))]


def _join_pools(descent: NNDescent, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all pairs in each pool, and return each member's nearest neighbours and links.

    Each member also records its union-find root within this batch, so connectivity is preserved
    when a full neighbour list has to drop a link.
    """
    node_ids, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(node_ids))
    empty = np.zeros(0, np.int64)
    candidates = [(empty, empty, np.zeros(0))]
    for rows, vectors in _unit_vectors(batch["embedding"]):
        for pools in _batch_pools_by_size(run_offsets(batch["cell"].to_numpy()[rows])):
            size = pools.shape[1]
            stacked = vectors[pools]
            members = node_idx[rows[pools]]
            cosines = stacked @ stacked.transpose(0, 2, 1)
            cosines[:, range(size), range(size)] = -np.inf
            pool, src, dst = np.nonzero(is_link := cosines >= descent.min_cosine)
            roots = union_sets(roots, members[pool, src], members[pool, dst])
            top_k = is_link.sum(axis=2).clip(descent.neighbours, descent.max_neighbours)
            ranks = (size - top_k).clip(min=1)[..., None]
            cutoffs = np.take_along_axis(np.sort(cosines), ranks, axis=2)
            pool, src, dst = np.nonzero(selected := cosines >= cutoffs)
            candidates.append(
                (members[pool, src], node_ids[members[pool, dst]], cosines[selected])
            )
    return _build_candidate_lists(descent, node_ids, candidates, roots)


def _join_tiles(descent: NNDescent, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each tile's links as candidates for both endpoints, with roots as in ``_join_pools``."""
    node_ids, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(node_ids))
    empty = np.zeros(0, np.int64)
    candidates = [(empty, empty, np.zeros(0))]
    for left, right, cosines in _tile_cosines(batch):
        row, column = np.nonzero(is_link := cosines >= descent.min_cosine)
        if len(row):
            src = node_idx[left[row]]
            dst = node_idx[right[column]]
            roots = union_sets(roots, src, dst)
            endpoints = np.append(src, dst), node_ids[np.append(dst, src)]
            offsets, *nearest = _select_nearest(
                descent, len(node_ids), *endpoints, np.tile(cosines[is_link], 2)
            )
            candidates.append((offsets_to_segment_ids(offsets), *nearest))
    return _build_candidate_lists(descent, node_ids, candidates, roots)


def _tile_cosines(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left and right row indices and cosine matrix, covering every pair once."""
    sides = batch["side"].to_numpy()
    for rows, vectors in _unit_vectors(batch["embedding"]):
        boundaries = run_offsets(batch["cell"].to_numpy()[rows])[1:-1]
        for tile, tile_vectors in zip(
            np.split(rows, boundaries), np.split(vectors, boundaries)
        ):
            left, right = sides[tile] <= 0, sides[tile] >= 0
            cosines = tile_vectors[left] @ tile_vectors[right].T
            if not sides[tile].any():
                cosines[np.tri(len(tile), dtype=bool)] = -np.inf
            yield tile[left], tile[right], cosines


def _build_candidate_lists(
    descent: NNDescent, node_ids: np.ndarray, candidates: list[tuple], roots: np.ndarray
) -> pa.RecordBatch:
    offsets, neighbours, cosines = _select_nearest(
        descent, len(node_ids), *map(np.concatenate, zip(*candidates))
    )
    has_parent = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {
            "node": node_ids,
            "others": to_list_array(offsets, neighbours),
            "cosines": to_list_array(offsets, cosines),
            "roots": to_list_array(
                lengths_to_offsets(has_parent), node_ids[roots[has_parent]]
            ),
        }
    )


def _batch_pools_by_size(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row-index matrices of equally sized pools, for batched matrix multiplication."""
    sizes = np.diff(offsets)
    for size in np.unique(sizes[sizes > 1]):
        starts = offsets[:-1][sizes == size]
        step = max(_MATRIX_CELLS // size**2, 1)
        for first in range(0, len(starts), step):
            yield starts[first : first + step, None] + np.arange(size)


def _select_nearest(
    descent: NNDescent,
    n_nodes: int,
    src: np.ndarray,
    neighbours: np.ndarray,
    cosines: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's top-k distinct candidates, nearest first; k grows to fit links, up to the cap."""
    neighbour_ids, neighbour_idx = np.unique(neighbours, return_inverse=True)
    _, distinct = np.unique(src * len(neighbour_ids) + neighbour_idx, return_index=True)
    order = distinct[np.lexsort((-cosines[distinct], src[distinct]))]
    n_candidates = np.bincount(src[distinct], minlength=n_nodes)
    n_links = np.bincount(
        src[distinct][cosines[distinct] >= descent.min_cosine], minlength=n_nodes
    )
    sizes = np.minimum(
        n_candidates, n_links.clip(descent.neighbours, descent.max_neighbours)
    )
    selected = order[concat_ranges(lengths_to_offsets(n_candidates)[:-1], sizes)]
    return lengths_to_offsets(sizes), neighbours[selected], cosines[selected]


def _merge_neighbour_lists(
    descent: NNDescent, number: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Merge each node's neighbour lists, and sample the neighbours for the next iteration's join.

    An enlarged list contributes a random sample plus its smallest linked node id. A whole cluster
    is thus compared in the single pool of its smallest node, instead of in one large pool per node.
    """
    node_ids, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    offsets, neighbours = from_list_array(batch["others"])
    src = np.repeat(node_idx, np.diff(offsets))
    cosines = from_list_array(batch["cosines"])[1]
    offsets, neighbours, cosines = _select_nearest(
        descent, len(node_ids), src, neighbours, cosines
    )

    sizes = np.diff(offsets)
    is_link = cosines >= descent.min_cosine
    src = np.repeat(np.arange(len(node_ids)), sizes)
    min_linked_id = np.full(len(node_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_linked_id, src[is_link], neighbours[is_link])
    sort_keys = mix64(mix64(neighbours, number) + node_ids[src].view(np.uint64)) * (
        neighbours != min_linked_id[src]
    )
    sample_sizes = np.minimum(sizes, descent.neighbours)
    sampled = neighbours[np.lexsort((sort_keys, src))][
        concat_ranges(offsets[:-1], sample_sizes)
    ]

    root_offsets, roots = from_list_array(batch["roots"])
    root_edges = np.unique(
        np.column_stack([np.repeat(node_idx, np.diff(root_offsets)), roots]), axis=0
    )
    return pa.record_batch(
        {
            "node": node_ids,
            "others": to_list_array(offsets, neighbours),
            "cosines": to_list_array(offsets, cosines),
            "roots": to_list_array(
                np.searchsorted(root_edges[:, 0], np.arange(len(offsets))),
                root_edges[:, 1],
            ),
            "links": np.bincount(src[is_link], minlength=len(node_ids)),
            "joins": to_list_array(lengths_to_offsets(sample_sizes), sampled),
        }
    )


def _sample_ground_truth(
    vectors: DataFrame, n_vectors: int, descent: NNDescent
) -> dict[int, int]:
    """Return exact link counts for sampled nodes, excluding isolated and high-degree nodes."""
    n_samples = max(n_vectors // descent.audit_vectors, 1)
    ground_truth, end, max_samples = {}, 0, min(n_samples, descent.audit_samples)
    while end < max_samples:
        start = end
        end = min(end + min(max(end, 1), _SAMPLES_PER_SCAN), max_samples)
        sample = vectors.filter(pmod("node", lit(n_samples)).between(start, end - 1))
        ground_truth |= _count_exact_links(
            vectors, sample.toArrow().combine_chunks(), descent
        )
        if (
            sum(n_links <= descent.neighbours for n_links in ground_truth.values())
            >= descent.audit_linked
        ):
            break
    return ground_truth


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, descent: NNDescent
) -> dict[int, int]:
    """Count links by brute force for the nodes in ``sample``, omitting isolated and high-degree ones."""
    if not len(sample):
        return {}
    node_ids = sample["node"].to_numpy()
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        list(_unit_vectors(sample["embedding"].chunk(0)))
    )

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_counts = np.zeros(len(node_ids), np.int64)
        for chunk in rebatch_by_bytes(batches, _HASHED_VALUES):
            for _, targets in _unit_vectors(chunk["embedding"]):
                for rows, queries in broadcast_queries.value:
                    if queries.shape[1] != targets.shape[1]:
                        continue
                    for block in np.array_split(
                        targets, 1 + len(rows) * len(targets) // _MATRIX_CELLS
                    ):
                        match_counts[rows] += (
                            queries @ block.T >= descent.min_cosine
                        ).sum(axis=1)
        yield pa.record_batch({"node": node_ids, "near": match_counts}).filter(
            match_counts > 0
        )

    totals = (
        vectors.mapInArrow(count_matches, "node long, near long")
        .groupBy("node")
        .sum("near")
    )
    eligible = totals.filter(
        col("sum(near)").between(2, descent.max_neighbours)
    ).collect()
    broadcast_queries.destroy()
    return {node: n_matches - 1 for node, n_matches in eligible}


def _estimate_recall(
    graph: DataFrame, ground_truth: dict[int, int], descent: NNDescent
) -> float | None:
    """Return the lower mean recall of two strata: audited nodes with few links and with many."""
    if not ground_truth:
        return None
    sample = graph.filter(f"node IN ({', '.join(map(str, ground_truth))})")
    recalls = defaultdict(list)
    for node, n_links in sample.select("node", "links").collect():
        recalls[ground_truth[node] <= descent.neighbours].append(
            min(n_links / ground_truth[node], 1)
        )
    return min(map(fmean, recalls.values()))


def _has_converged(
    graph: DataFrame, previous_graph: DataFrame, descent: NNDescent
) -> bool:
    """Return whether link growth is within ``min_growth`` in both strata, ignoring high-degree nodes."""
    below_cap = graph.filter(col("links").between(1, descent.max_neighbours - 1))
    previous_counts = previous_graph.filter("links > 0").selectExpr(
        "node", "links AS before"
    )
    strata = below_cap.join(previous_counts, "node", "left").groupBy(
        col("links") <= descent.neighbours
    )
    totals = strata.agg(F.sum("links"), expr("sum(coalesce(before, 0))")).collect()
    return all(
        current - previous <= descent.min_growth * current
        for _, current, previous in totals
    )


def _count_links(
    nodes: DataFrame,
    graph: DataFrame,
    split_pools: list[DataFrame],
    components: DataFrame,
    descent: NNDescent,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each linked ``node`` and, as ``linked``, the sum of ``copies`` over its linked nodes.

    Neighbour lists may be incomplete in a component with a high-degree node or a member of
    ``split_pools``, so all nodes of such a component are counted in tiles.
    """
    below_cap = graph.filter(col("links") < descent.max_neighbours)
    high_degree = graph.filter(col("links") >= descent.max_neighbours)
    needs_recount = reduce(
        DataFrame.union, [df.select("node") for df in (high_degree, *split_pools)]
    )
    counts = []
    if not needs_recount.isEmpty():
        flags = needs_recount.distinct().withColumn("unsure", lit(True))
        blocks = (
            components.join(flags, "node", "left")
            .groupBy("component")
            .agg(
                ceil(count("*") / descent.max_pool).alias("blocks"),
                F.max("unsure").alias("needed"),
            )
        )
        tiled = components.join(
            broadcast_if_small(scratch.save(blocks.filter("needed"))), "component"
        )
        members = scratch.save(
            tiled.join(nodes.select("node", "copies", "embedding"), "node")
        )
        replicated = members.selectExpr(
            "*",
            "pmod(node, blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS facing",
        )
        tiles = replicated.selectExpr(
            "xxhash64(component, least(block, facing), greatest(block, facing)) AS cell",
            "int(sign(block - facing)) AS side",
            "node",
            "copies",
            "embedding",
        )
        count_tile_links = partial(_count_in_tiles, descent.min_cosine)
        counts.append(
            map_groups(tiles, "cell", count_tile_links, "node long, linked long")
        )
        below_cap = below_cap.join(members, "node", "left_anti")
    pairs = below_cap.selectExpr(
        "node", "explode(slice(others, 1, int(links))) AS other"
    )
    weights = nodes.selectExpr("node AS other", "copies AS linked")
    counts.append(pairs.join(weights, "other").select("node", "linked"))
    return (
        reduce(DataFrame.union, counts)
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )


def _count_in_tiles(min_cosine: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count each node's links to the paired block of its tile, which may be its own block."""
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    for left, right, cosines in _tile_cosines(batch):
        is_link = cosines >= min_cosine
        link_counts[left] += is_link @ copies[right]
        link_counts[right] += copies[left] @ is_link
    return pa.record_batch({"node": batch["node"], "linked": link_counts})
