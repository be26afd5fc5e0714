"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame

from afterbell.operators.cleaning import aggregate_by
from afterbell.operators.ranking import with_group_totals
from afterbell.runtime import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``parent``, with ``parent <= node``. The result has
    the same columns, and one row for each node except the smallest in its component.
    """
    edges = materialize(_clean_edges(edges))
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "node", "other", lowest=("min", "other")
    )
    return _clean_edges(
        neighbours.filter("other > node").selectExpr(
            "other AS node", "least(node, lowest) AS parent"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest of those parents."""
    neighbours = with_group_totals(edges, "node", "parent", lowest=("min", "parent"))
    return _clean_edges(
        neighbours.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    symmetric_edges = _symmetrize_edges(edges)
    nodes = aggregate_by(
        symmetric_edges, ["node"], "count(*) AS links", "any(other < node) AS child"
    )
    return nodes.filter("child AND links > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != parent").distinct()
