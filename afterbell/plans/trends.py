"""Trend indicators computed over each equity's history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import MOVING_AVERAGE_PERIODS, BREADTH_PERIODS
from afterbell.functions.dates import date_literal
from afterbell.operators.adjustments import with_adjustment_factors
from afterbell.operators.averages import with_moving_averages, filter_windows_with_flag
from afterbell.operators.bars import filter_equities, stock_histories
from afterbell.operators.exponential import with_exponential_averages
from afterbell.operators.sessions import date_window_sql
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed


def stock_moving_averages(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = MOVING_AVERAGE_PERIODS
) -> DataFrame:
    """Compute simple moving averages of each stock's close (default: 20, 50, 100 and 200 bars).

    An average is null until its window is full, and whenever the window contains a null close.
    """
    return with_moving_averages(_read_closes(spark, data_dir), "symbol", lengths)


def stock_exponential_averages(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = BREADTH_PERIODS
) -> DataFrame:
    """Compute exponential moving averages of each stock's close over its full history."""
    return with_exponential_averages(_read_closes(spark, data_dir), "symbol", lengths)


def moving_average_crossovers(
    spark: SparkSession, data_dir: str, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Find the bars on which the fast moving average crosses the slow one.

    Bars on which the two are equal are skipped, so touching does not count as a crossover.
    """
    closes = _read_closes(spark, data_dir)
    ma_columns = (f"ma_{fast}", f"ma_{slow}")
    return (
        with_moving_averages(closes, "symbol", [fast, slow], side=(fast, slow))
        .filter("side != 0")
        .selectExpr("*", "if(side > 0, 'up', 'down') AS direction")
        .selectExpr(
            "*", f"lag(direction) {date_window_sql('symbol')} AS direction_before"
        )
        .filter("direction != direction_before")
        .select("trade_date", "symbol", "direction", "close_price", *ma_columns)
    )


def refresh_averages_after_corrections(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = MOVING_AVERAGE_PERIODS
) -> DataFrame:
    """Recompute only the moving averages that rows from the latest arrival date could affect.

    ``is_fresh`` flags bars received on that date. Symbols with no new rows are skipped.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    (latest_arrival_date,) = prices.selectExpr("date(max(received_at))").first()
    is_fresh = (
        f"received_at >= CAST({date_literal(latest_arrival_date)} AS TIMESTAMP_NTZ)"
    )
    affected_symbols = (
        filter_equities(prices.filter(is_fresh)).select("symbol").distinct()
    )
    bars = stock_histories(
        prices, "close_price", "received_at", symbols=affected_symbols
    ).selectExpr("trade_date", "symbol", "close_price", f"{is_fresh} AS is_fresh")
    bars_with_averages = with_moving_averages(bars, "symbol", lengths)
    return filter_windows_with_flag(
        bars_with_averages, "symbol", "is_fresh", max(lengths)
    )


def volume_trend(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Compute each stock's daily volume relative to its moving average, to highlight spikes."""
    bars = stock_histories(read_feed(spark, data_dir, "price_feed"), "net_trdqty")
    return with_moving_averages(
        bars.select("trade_date", "symbol", "net_trdqty"),
        "symbol",
        [length],
        value="net_trdqty",
        prefix="avg_qty",
    ).selectExpr("*", f"try_divide(net_trdqty, avg_qty_{length}) AS relative_volume")


def split_adjusted_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
) -> DataFrame:
    """Back-adjust prices for splits to remove discontinuities from charts and moving averages.

    On a date flagged as a corporate action, the exchange reports an adjusted previous close. Its
    ratio to the last actual close scales every earlier bar. Unflagged price jumps are not adjusted.
    """
    price_columns = {
        f"adj_{field}": f"{field}_price" for field in ("open", "high", "low", "close")
    }
    price_feed = read_feed(spark, data_dir, "price_feed")
    bars = stock_histories(
        price_feed, "corp_ind", "prev_cl_pr", *price_columns.values()
    )
    adjusted_bars = with_adjustment_factors(bars).selectExpr(
        *("trade_date", "symbol", "close_price", "action_ratio", "adj_factor"),
        *(
            f"{column} * adj_factor AS {alias}"
            for alias, column in price_columns.items()
        ),
    )
    adjusted_history = with_moving_averages(
        adjusted_bars, "symbol", lengths, "adj_close", "adj_ma"
    )
    return publish(output, Write("adjusted_history", adjusted_history))


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = stock_histories(read_feed(spark, data_dir, "price_feed"), "close_price")
    return bars.select("trade_date", "symbol", "close_price")
