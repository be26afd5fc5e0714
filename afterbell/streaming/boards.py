"""Streaming aggregates over the price feed, with one state row per symbol, day or index bar."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.dates import parse_file_date
from afterbell.functions.measures import fractional_change, range_ratio
from afterbell.operators.bars import equity_lines, index_bars
from afterbell.operators.cleaning import (
    with_column_evaluated_once,
    keep_latest_per_key,
    aggregate_by,
    cast_exprs,
)
from afterbell.sinks.store import open_store
from afterbell.sources.feeds import read_feed, stream_feed
from afterbell.streaming.batches import maintain_aggregate_table

# State keyed by date has only a few thousand keys, regardless of feed size.
_NUM_STATE_STORES = 4


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest quote for each stock from the price stream.

    Quotes are ordered by trade date first, so a correction for an earlier date never replaces one.
    """
    value_cols = ("security", "close_price", "prev_cl_pr")
    prices = stream_feed(spark, data_dir, "price_feed", files_per_batch)
    lines = equity_lines(prices).select("symbol", "trade_date", "row_id", *value_cols)
    latest_quotes = (
        keep_latest_per_key(
            lines, ["symbol"], order="struct(trade_date, row_id)", count_as="rows_seen"
        )
        .selectExpr(
            "symbol", "trade_date", "row_id", *cast_exprs(*value_cols), "rows_seen"
        )
        .selectExpr(
            "* EXCEPT (prev_cl_pr, rows_seen)",
            f"{fractional_change()} AS pct_change",
            "rows_seen",
        )
    )
    return maintain_aggregate_table(
        open_store(spark, state, "quotes"), "latest_quotes", latest_quotes, ["symbol"]
    )


def stream_index_changes(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest record per tracked index and trade date from the price stream."""
    prices = stream_feed(spark, data_dir, "price_feed", files_per_batch)
    tracked_indices = read_feed(spark, data_dir, "tracked_indices")
    bars = index_bars(
        prices, tracked_indices, "close_price", "prev_cl_pr", "high_price", "low_price"
    )
    keys = ["trade_date", "security"]
    index_changes = bars.selectExpr(
        *keys,
        "code",
        "close_price",
        f"{fractional_change()} AS pct_change",
        f"{range_ratio()} AS adr",
    )
    store = open_store(spark, state, "index-moves")
    return maintain_aggregate_table(
        store, "index_moves", index_changes, keys, _NUM_STATE_STORES
    )


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate price stream row counts and lateness by arrival date to monitor upstream delays."""
    prices = stream_feed(spark, data_dir, "price_feed", files_per_batch)
    arrivals = prices.selectExpr("date(received_at) AS arrival_date", "file_name")
    arrival_stats = aggregate_by(
        with_column_evaluated_once(
            arrivals, "delay", f"datediff(arrival_date, {parse_file_date('file_name')})"
        ),
        ["arrival_date"],
        "count(*) AS rows_received",
        "count_if(delay IS NULL) AS undated_rows",
        "count_if(delay > 0) AS late_rows",
        "max(delay) AS max_delay_days",
    )
    store = open_store(spark, state, "arrivals")
    return maintain_aggregate_table(
        store, "arrivals", arrival_stats, ["arrival_date"], _NUM_STATE_STORES
    )
