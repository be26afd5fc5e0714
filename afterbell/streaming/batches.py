"""Apply each micro-batch to a table store exactly once."""

from collections.abc import Callable, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from afterbell.functions.dates import is_in_dates
from afterbell.operators.cleaning import keep_latest_per_key
from afterbell.sinks.history import MONTH_COLUMN
from afterbell.sinks.store import TableStore, Write

ApplyBatch = Callable[[TableStore, DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()
_BATCHES_PER_COMPACTION = 32


def run_until_caught_up(
    store: TableStore,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    mode: str = "append",
    num_state_stores: int | None = None,
) -> TableStore:
    """Process all available data in ``stream`` and return the updated store.

    ``apply_batch`` stages its writes, which are committed together with the batch id. Spark
    replays a batch if it stops before checkpointing; the committed id makes the replay idempotent
    by showing whether the batch has already been applied.
    """
    spark, root = store.spark, store.root

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        current_store = TableStore(spark, root)
        last_batch_ids = current_store.notes.setdefault("last_batches", {})
        if batch_id <= last_batch_ids.get(name, -1):
            # Consume the replayed batch anyway so that stateful operators commit their state.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(current_store, batch, batch_id)
        last_batch_ids[name] = batch_id
        current_store.commit()

    writer = (
        stream.writeStream.foreachBatch(apply_batch_once)
        .outputMode(mode)
        .option("checkpointLocation", f"{root}/_progress/{name}")
        .trigger(availableNow=True)
    )
    query = _start(spark, writer, num_state_stores)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return TableStore(spark, root)


def build_upsert(
    store: TableStore,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> Write:
    """Build a write that upserts rows by key. ``batch_id`` records when a row last changed."""
    df = _with_batch_id(updates, batch_id)
    if table in store.tables:
        df = keep_latest_per_key(
            df.unionByName(store.read(table)), keys, order="batch_id"
        )
    return Write(table, df)


def maintain_aggregate_table(
    store: TableStore,
    table: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    num_state_stores: int | None = None,
) -> DataFrame:
    """Update ``table`` from a streaming aggregate and return the latest row for each key.

    Each batch appends only its changed rows, so a key's current row has the highest ``batch_id``.
    Periodic compaction removes superseded rows. Spark commits one state store per shuffle partition
    after every batch; ``num_state_stores`` overrides that partition count.
    """

    def apply_batch(
        current_store: TableStore, updates: DataFrame, batch_id: int
    ) -> None:
        if batch_id % _BATCHES_PER_COMPACTION:
            current_store.stage(
                Write(table, _with_batch_id(updates, batch_id), "append")
            )
        else:
            current_store.stage(
                build_upsert(current_store, table, updates, keys, batch_id)
            )

    updated_store = run_until_caught_up(
        store, table, aggregate_df, apply_batch, "update", num_state_stores
    )
    if table in updated_store.tables and len(updated_store.folders(table)) > 1:
        return keep_latest_per_key(
            updated_store.read(table), keys, "batch_id"
        ).selectExpr(*aggregate_df.columns)
    return read_or_empty(updated_store, table, like=aggregate_df)


def read_or_empty(store: TableStore, table: str, like: DataFrame) -> DataFrame:
    """Read the columns of ``like`` from a table, or return an empty DataFrame if it is missing."""
    if table in store.tables:
        return store.read(table).selectExpr(*like.columns)
    return store.spark.createDataFrame([], like.schema)


def collect_trade_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of ``trade_date`` in a batch."""
    return sorted(day for (day,) in df.select("trade_date").distinct().collect())


def read_rows_for_dates(
    store: TableStore, table: str, days: Sequence[date]
) -> DataFrame:
    """Read the rows for ``days`` from a month-partitioned table, pruning all other months."""
    months = {str(day.replace(day=1)) for day in days}
    return (
        store.read(table, months)
        .filter(is_in_dates("trade_date", days))
        .drop(MONTH_COLUMN)
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS batch_id")


def _start(
    spark: SparkSession, writer: DataStreamWriter, partitions: int | None
) -> StreamingQuery:
    """Start a streaming query, optionally overriding its shuffle partition count.

    The query copies the session config at startup, so the original value can be restored at once.
    """
    with _QUERY_START_LOCK:
        if partitions is None:
            return writer.start()
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
