"""Datasets for the dashboard cards, charts and rankings of the tracked indices.

The index flag filter is pushed down to the scan, and the result has one bar per index and session.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import MOVING_AVERAGE_PERIODS
from afterbell.functions.dates import date_literal
from afterbell.functions.measures import fractional_change, range_ratio
from afterbell.operators.averages import with_moving_averages
from afterbell.operators.bars import index_bars
from afterbell.operators.index_tables import filter_latest_session
from afterbell.operators.ranking import find_group_extremes
from afterbell.operators.returns import with_returns
from afterbell.operators.sessions import get_latest_trade_date, cumulative_window_sql
from afterbell.runtime import materialize
from afterbell.sources.feeds import read_feeds

_IS_SECTOR = "kind = 'sector'"
_PRICE_CHANGE_EXPRS = (
    "close_price",
    "close_price - prev_cl_pr AS point_change",
    f"{fractional_change()} AS pct_change",
)


def index_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked index's close and daily change for the latest trading day.

    Indices with no bar on that day are excluded rather than reported with stale values.
    """
    latest_bars = filter_latest_session(
        _read_bars(spark, data_dir, "close_price", "prev_cl_pr")
    )
    return latest_bars.selectExpr(
        "security", "trade_date", "kind", *_PRICE_CHANGE_EXPRS
    )


def headline_index_trend(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = MOVING_AVERAGE_PERIODS
) -> DataFrame:
    """Return the headline index's close, daily change and moving averages over time."""
    bars = _read_bars(spark, data_dir, "close_price", "prev_cl_pr").filter(
        "kind = 'headline'"
    )
    levels = bars.selectExpr(
        "trade_date", "security", "close_price", f"{fractional_change()} AS pct_change"
    )
    return with_moving_averages(levels, "security", lengths)


def volatility_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility index as published, flagging the latest day for its dashboard card."""
    bars = materialize(_read_bars(spark, data_dir, "close_price", "prev_cl_pr"))
    is_today_expr = (
        f"trade_date = {date_literal(get_latest_trade_date(bars))} AS is_today"
    )
    return bars.filter("kind = 'volatility'").selectExpr(
        "trade_date", "security", *_PRICE_CHANGE_EXPRS, is_today_expr
    )


def sector_returns(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute 1-day, 1-week, 1-month and 1-year returns for the sector heatmap."""
    bars = materialize(_read_bars(spark, data_dir, "close_price", "prev_cl_pr"))
    latest_date = get_latest_trade_date(bars, as_of)
    history = bars.filter(_IS_SECTOR)
    quotes = history.filter(f"trade_date = {date_literal(latest_date)}").selectExpr(
        "security",
        "trade_date",
        "close_price",
        f"{fractional_change()} AS return_today",
    )
    return with_returns(quotes, history, "security", latest_date, "1w", "1m", "1y")


def sector_trend(
    spark: SparkSession, data_dir: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Return each sector index rebased to 100 at its first non-null close in the date range."""
    first_close_expr = f"first(close_price, true) {cumulative_window_sql('security')}"
    return (
        _read_bars(spark, data_dir, "close_price")
        .filter(
            f"{_IS_SECTOR} AND trade_date BETWEEN {date_literal(start)} AND {date_literal(end)}"
        )
        .selectExpr(
            "trade_date",
            "security",
            "close_price",
            f"try_divide(100 * close_price, {first_close_expr}) AS rebased",
        )
    )


def sector_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by descending range ratio per trading day; ties share a rank."""
    window_spec = "PARTITION BY trade_date ORDER BY adr DESC"
    return (
        _read_bars(spark, data_dir, "high_price", "low_price", "close_price")
        .filter(_IS_SECTOR)
        .selectExpr("trade_date", "security", f"{range_ratio()} AS adr")
        .filter("adr IS NOT NULL")
        .selectExpr("*", f"rank() OVER ({window_spec}) AS volatility_rank")
    )


def best_worst_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best- and worst-performing sector index for each trading day."""
    bars = _read_bars(spark, data_dir, "close_price", "prev_cl_pr").filter(_IS_SECTOR)
    return (
        find_group_extremes(bars, ["trade_date"], "security", fractional_change())
        .drop("candidates")
        .toDF(
            "trade_date", "best_sector", "best_change", "worst_sector", "worst_change"
        )
    )


def _read_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    prices, tracked_indices = read_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    return index_bars(prices, tracked_indices, *columns)
