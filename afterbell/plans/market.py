"""Daily market dashboard metrics: advances and declines, breadth, turnover and top movers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import BREADTH_PERIODS, UNIVERSE_SIZE
from afterbell.functions.measures import fractional_change, range_ratio
from afterbell.functions.text import trimmed
from afterbell.operators.averages import with_moving_average_sides
from afterbell.operators.bars import stock_bars, stock_histories
from afterbell.operators.breadth import (
    ADVANCES_SQL,
    DECLINES_SQL,
    above_average_count_exprs,
    count_advances_declines,
)
from afterbell.operators.cleaning import with_file_date, aggregate_by
from afterbell.operators.exponential import with_exponential_averages
from afterbell.operators.ranking import find_group_extremes, argmin_expr
from afterbell.operators.sessions import cumulative_window_sql
from afterbell.operators.valuations import (
    select_top_by_market_cap,
    get_latest_market_caps,
)
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed, read_feeds


def market_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
    lengths: Sequence[int] = BREADTH_PERIODS,
) -> DataFrame:
    """Publish the universe's breadth, traded value and top movers, one row per trading day."""
    prices, caps = read_feeds(spark, data_dir, "price_feed", "mcap_feed")
    universe = select_top_by_market_cap(get_latest_market_caps(caps), universe_size)
    bars = stock_bars(
        prices, "close_price", "prev_cl_pr", "net_trdval", symbols=universe
    )
    daily_summary = aggregate_by(
        with_moving_average_sides(bars, "symbol", lengths).selectExpr(
            "*", f"{fractional_change()} AS change"
        ),
        ["trade_date"],
        "count(*) AS stocks",
        ADVANCES_SQL,
        DECLINES_SQL,
        *(f"count_if(side_{n} > 0) AS above_{n}" for n in lengths),
        "sum(net_trdval) AS traded_value",
        f"{argmin_expr('symbol', '-change', among='change > 0')} AS top_gainer",
        f"{argmin_expr('symbol', 'change', among='change < 0')} AS top_loser",
    )
    return publish(output, Write("market_dashboard", daily_summary))


def advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts, the A/D ratio and the cumulative A/D line.

    Each bar's close is compared with its own previous close; if either is null, it is ``unpriced``.
    """
    bars = stock_bars(
        read_feed(spark, data_dir, "price_feed"), "close_price", "prev_cl_pr"
    )
    return count_advances_declines(bars).selectExpr(
        "*",
        "try_divide(advances, declines) AS ad_ratio",
        f"sum(advances - declines) {cumulative_window_sql()} AS ad_line",
    )


def moving_average_breadth(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = BREADTH_PERIODS
) -> DataFrame:
    """Count the equities that close above their simple moving averages, per trading day."""
    bars = stock_histories(read_feed(spark, data_dir, "price_feed"), "close_price")
    bars_with_sides = with_moving_average_sides(bars, "symbol", lengths)
    return aggregate_by(
        bars_with_sides, ["trade_date"], *above_average_count_exprs(lengths)
    )


def ema_breadth(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = BREADTH_PERIODS
) -> DataFrame:
    """Count the equities that close above their exponential moving averages, per trading day."""
    bars = stock_histories(
        read_feed(spark, data_dir, "price_feed"), "close_price"
    ).drop("row_id")
    side_exprs = (f"sign(close_price - ema_{n}) AS side_{n}" for n in lengths)
    bars_with_sides = with_exponential_averages(bars, "symbol", lengths).selectExpr(
        "*", *side_exprs
    )
    return aggregate_by(
        bars_with_sides, ["trade_date"], *above_average_count_exprs(lengths)
    )


def top_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the ``top`` daily gainers and losers from prices rather than the exchange's mover list.

    Spark applies the rank limit in each task before the shuffle, so no task sorts a full day.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    window_spec = (
        "PARTITION BY trade_date, direction ORDER BY abs(pct_change) DESC, symbol"
    )
    return (
        stock_bars(prices, "security", "close_price", "prev_cl_pr")
        .selectExpr("*", f"{fractional_change()} AS pct_change")
        .filter("pct_change != 0")
        .selectExpr("*", "if(pct_change > 0, 'gainer', 'loser') AS direction")
        .selectExpr(
            "trade_date",
            "direction",
            f"row_number() OVER ({window_spec}) AS move_rank",
            "symbol",
            "security",
            "close_price",
            "pct_change",
        )
        .filter(f"move_rank <= {top}")
    )


def market_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's total traded value and volume per trading day."""
    return aggregate_by(
        stock_bars(
            read_feed(spark, data_dir, "price_feed"), "net_trdval", "net_trdqty"
        ),
        ["trade_date"],
        "count(*) AS stocks",
        "count(net_trdval) AS valued_stocks",
        "sum(net_trdval) AS traded_value",
        "try_sum(net_trdqty) AS traded_qty",
    )


def daily_range_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least volatile stock per trading day, by ``(high - low) / close``."""
    prices = read_feed(spark, data_dir, "price_feed")
    bars = stock_bars(prices, "high_price", "low_price", "close_price")
    return find_group_extremes(bars, ["trade_date"], "symbol", range_ratio()).toDF(
        "trade_date", "stocks", "most_symbol", "most_adr", "least_symbol", "least_adr"
    )


def breakout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct securities at new highs and new lows, and the net highs, per report date."""
    breakouts = with_file_date(
        read_feed(spark, data_dir, "breakout_feed"), "report_date"
    ).selectExpr("report_date", "new_status", f"{trimmed('security')} AS security")
    return aggregate_by(
        breakouts.distinct(),
        ["report_date"],
        "count(security) FILTER (WHERE new_status = 'H') AS new_highs",
        "count(security) FILTER (WHERE new_status = 'L') AS new_lows",
    ).selectExpr("*", "new_highs - new_lows AS net_highs")
