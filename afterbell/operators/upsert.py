"""Upsert incoming rows into a time-series table.

Every row has a ``revision``, an array that orders its versions. The highest revision is retained,
so merges are idempotent and independent of run order. ``origin`` records a row's status relative
to the table's initial load: ``kept``, ``replaced`` or ``inserted``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Revision per source, as SQL expressions over ``row_id``, from lowest to highest precedence:
# a migrated export, backfill files, the feed, and the exchange's end-of-day deliveries.
MIGRATED_REVISION = "array(0L)"
FILE_REVISION = "array(0L) || row_id"
FEED_REVISION = "array(1L, row_id)"
ARCHIVE_REVISION = "array(2L) || row_id"

# File ID of a stored row's source archive, or null for other sources.
ARCHIVE_FILE_ID = "if(revision[0] = 2, revision[1], NULL)"


def prepare_initial_load(
    df: DataFrame, columns: Sequence[str], revision: str
) -> DataFrame:
    """Select ``columns`` and add ``origin`` and ``revision`` for a table's initial load."""
    return df.selectExpr(*columns, "'kept' AS origin", f"{revision} AS revision")


def prepare_for_merge(
    df: DataFrame, columns: Sequence[str], revision: str
) -> DataFrame:
    """Select ``columns`` and add the ``revision`` that ``merge`` requires."""
    return df.selectExpr(*columns, f"{revision} AS revision")


def merge(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the entire highest-revision row for each key and ``trade_date``, including nulls.

    Each input must have at most one row per key and date. Ties keep the existing row. The result
    is partitioned by key and sorted by date, so moving averages need no additional shuffle.
    If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    revision_window = (
        f"OVER ({partition_clause} ORDER BY trade_date, revision, origin NULLS FIRST)"
    )
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    flagged = (
        versions.repartition(num_partitions, *keys) if num_partitions else versions
    ).selectExpr(
        "*",
        f"lead(trade_date) {revision_window} <=> trade_date AS is_beaten",
        f"lag(trade_date) {revision_window} <=> trade_date AS has_rival",
        f"lag(origin) {revision_window} AS rival_origin",
    )
    new_origin = "if(has_rival AND rival_origin != 'inserted', 'replaced', 'inserted')"
    return flagged.filter("NOT is_beaten").selectExpr(
        "* EXCEPT (origin, revision, is_beaten, has_rival, rival_origin)",
        f"coalesce(origin, {new_origin}) AS origin",
        "revision",
    )
