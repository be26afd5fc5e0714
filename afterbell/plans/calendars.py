"""Jobs for trading days, holidays and gaps in a stock's price history."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import LOOKBACK_DAYS
from afterbell.functions.dates import is_weekday, format_report_date
from afterbell.operators.bars import filter_equities, stock_histories
from afterbell.operators.cleaning import with_file_date, aggregate_by
from afterbell.operators.sessions import (
    forward_fill_daily,
    forward_fill_with_lookback,
    find_session_gaps,
    get_trading_calendar,
)
from afterbell.sources.feeds import read_feed


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and delivery counts for each calendar date to help identify missing files.

    Holidays and missing files are indistinguishable: both appear as weekdays with no rows.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    deliveries = aggregate_by(prices, ["file_name", "received_at"], "count(*) AS size")
    daily_counts = aggregate_by(
        with_file_date(deliveries),
        ["trade_date"],
        "sum(size) AS size",
        "count(*) AS files",
    )
    has_data = "calendar_date = trade_date"
    return forward_fill_daily(daily_counts).selectExpr(
        "calendar_date",
        f"CASE WHEN NOT {is_weekday('calendar_date')} THEN 'weekend' "
        f"WHEN {has_data} THEN 'trading' ELSE 'unavailable' END AS day_kind",
        f"if({has_data}, size, 0) AS feed_rows",
        f"if({has_data}, files, 0) AS deliveries",
    )


def resolve_trading_day(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    days_after: int = 14,
) -> DataFrame:
    """Map each possible run date to the trading session and archive it should load."""
    calendar = get_trading_calendar(read_feed(spark, data_dir, "price_feed"))
    return forward_fill_with_lookback(
        calendar, "trade_date", (), lookback_days, days_after
    ).selectExpr(
        "calendar_date AS request_date",
        "source_date AS trading_day",
        "datediff(calendar_date, source_date) AS days_back",
        f"'PR' || {format_report_date('source_date', 'DDMMYY')} || '.zip' AS short_name",
        f"'PR' || {format_report_date('source_date', 'DDMMYYYY')} || '.zip' AS long_name",
    )


def calendar_day_closes(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Forward-fill each stock's close over weekends and holidays so reports can query any date.

    A close is forward-filled for fewer than ``lookback_days`` days and is never backward-filled.
    """
    bars = stock_histories(read_feed(spark, data_dir, "price_feed"), "close_price")
    closes = forward_fill_with_lookback(bars, "close_price", ["symbol"], lookback_days)
    return closes.withColumnRenamed("source_value", "close_price")


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which the market was open but a stock has no bars.

    Moving averages are row-based, so across a gap they span more than their nominal period.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    return find_session_gaps(
        stock_histories(prices), get_trading_calendar(filter_equities(prices))
    )
