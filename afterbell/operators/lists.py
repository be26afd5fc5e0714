"""The exchange's daily mover and 52-week high/low lists, keyed by security name, not symbol."""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.operators.bars import stock_bars
from afterbell.operators.cleaning import with_file_date, cast_exprs
from afterbell.operators.valuations import (
    select_top_by_market_cap,
    get_latest_market_caps,
)
from afterbell.runtime import broadcast_if_small
from afterbell.schemas import BREAKOUT_REPORT, MOVER_REPORT, ReportSpec

IS_MOVER = "gain_loss IN ('G', 'L')"


def get_known_security_names(stocks: DataFrame) -> DataFrame:
    """Return a stock table's distinct non-null ``security`` names, broadcast if small enough."""
    return broadcast_if_small(
        stocks.select("security").filter("security IS NOT NULL").distinct()
    )


def get_universe_security_names(
    prices: DataFrame, cap_feed: DataFrame, size: int
) -> DataFrame:
    """Return every name that the top ``size`` equities by market cap have traded under."""
    universe = select_top_by_market_cap(get_latest_market_caps(cap_feed), size)
    return get_known_security_names(stock_bars(prices, "security", symbols=universe))


def build_mover_list(
    movers: DataFrame, day: date | None, names: DataFrame
) -> DataFrame:
    """Return one day's distinct gainers and losers among ``names``."""
    return _build_daily_list(movers.filter(IS_MOVER), MOVER_REPORT, day, names)


def build_breakout_list(
    breakouts: DataFrame, day: date | None, names: DataFrame
) -> DataFrame:
    """Return one day's distinct 52-week highs and lows among ``names``."""
    return _build_daily_list(breakouts, BREAKOUT_REPORT, day, names)


def _build_daily_list(
    feed: DataFrame, report: ReportSpec, day: date | None, names: DataFrame
) -> DataFrame:
    entries = with_file_date(feed, "report_date", [day]).selectExpr(
        "report_date", *cast_exprs(*report.columns)
    )
    return (
        entries.distinct()
        .join(names, "security", "left_semi")
        .selectExpr(*entries.columns)
    )
