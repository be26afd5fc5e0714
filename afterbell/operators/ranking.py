"""Ranks, medians and totals of groups that may be too large for one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from afterbell.operators.cleaning import aggregate_by
from afterbell.runtime import broadcast_if_small, materialize

_NUM_SALT_BUCKETS = 1024


def with_row_position(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based ``row_position`` by ``order``, and ``group_size``, for each ``within`` group.

    A window would sort each group in a single task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the sizes of the preceding partitions. The sorted rows
    are materialized first, so that counting and numbering see the same partitions.

    With ``weight``, a row counts as that many rows and gets the position of the last one.
    The ``within`` columns must be non-null. Without ``within`` or ``weight``, the result also
    stays sorted by ``order``.
    """
    partitioned = materialize(
        df.orderBy(*within, *order).selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    keys = ["slice_no", *within]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    size_expr = "count(*)"
    last_serial_expr = "max(serial)"
    serial_expr = "serial"
    if weight:
        size_expr = last_serial_expr = f"sum({weight})"
        serial_expr = (
            f"sum({weight}) OVER (PARTITION BY {', '.join(keys)} ORDER BY serial)"
        )
    offsets = aggregate_by(
        partitioned, keys, f"{size_expr} AS size", f"{last_serial_expr} AS last_serial"
    ).selectExpr(
        *keys,
        f"sum(size) OVER ({partition_clause} ORDER BY slice_no) - last_serial AS shift",
        f"sum(size) OVER ({partition_clause}) AS group_size",
    )
    # Without groups there is only one offset per partition, so broadcasting is always safe.
    offsets = broadcast_if_small(offsets) if within else broadcast(offsets)
    return partitioned.join(offsets, keys).selectExpr(
        *df.columns, f"{serial_expr} + shift AS row_position", "group_size"
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value: str, tiebreaker: str
) -> DataFrame:
    """Return each group's ``median`` of ``value`` and ``group_size``, ignoring nulls.

    Unlike the built-in aggregate, this never holds a group's values in the memory of one task.
    ``tiebreaker`` is a column that varies within a group; it spreads equal values over partitions.
    """
    values = df.filter(f"{value} IS NOT NULL").select(*keys, value, tiebreaker)
    ranked = with_row_position(values, [value, tiebreaker], keys)
    middle_rows = ranked.filter("abs(2 * row_position - group_size - 1) <= 1")
    return aggregate_by(
        middle_rows, keys, "max(group_size) AS group_size", f"avg({value}) AS median"
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **totals: tuple[Literal["sum", "min", "max"], str],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but salted to avoid skew.

    Each aggregate is given as ``name=(function, SQL value)``. ``salt_by`` is a column that varies
    within a key; it splits a hot key over many tasks.
    """
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {_NUM_SALT_BUCKETS}) AS salt"
    )
    partial_aggs = (
        f"{function}({value}) AS {name}" for name, (function, value) in totals.items()
    )
    final_aggs = (
        f"{function}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (function, _) in totals.items()
    )
    per_salt = aggregate_by(salted, [key, "salt"], *partial_aggs).selectExpr(
        key, "salt", *final_aggs
    )
    return salted.join(per_salt, [key, "salt"]).selectExpr(*df.columns, *totals)


def find_group_extremes(
    df: DataFrame, keys: Sequence[str], name: str, measure: str
) -> DataFrame:
    """Find the highest and lowest ``measure`` per group, breaking ties by the smallest ``name``.

    Returns ``keys``, ``candidates``, ``highest_name``, ``highest``, ``lowest_name`` and
    ``lowest``. Rows with a null measure are ignored.
    """
    candidates = df.selectExpr(*keys, name, f"{measure} AS measure").filter(
        "measure IS NOT NULL"
    )
    return aggregate_by(
        candidates,
        keys,
        "count(*) AS candidates",
        f"{argmin_expr(name, '-measure')} AS highest_name",
        "max(measure) AS highest",
        f"{argmin_expr(name, 'measure')} AS lowest_name",
        "min(measure) AS lowest",
    )


def argmin_expr(name: str, measure: str, among: str = "true") -> str:
    """Return a SQL aggregate for the smallest ``name`` with the lowest ``measure``."""
    return f"min(if({among}, struct({measure} AS measure, {name} AS name), NULL)).name"
