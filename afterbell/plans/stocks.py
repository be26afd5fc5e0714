"""Jobs for the stock page: prices, valuations, returns and chart series for every equity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from afterbell.defaults import MOVING_AVERAGE_PERIODS, UNIVERSE_SIZE
from afterbell.functions.dates import date_literal
from afterbell.functions.measures import fractional_change, position_in_52_week_range
from afterbell.operators.averages import with_moving_averages
from afterbell.operators.bars import (
    filter_equities,
    equity_lines,
    index_bars,
    stock_bars,
)
from afterbell.operators.cleaning import keep_latest_per_key, aggregate_by, cast_exprs
from afterbell.operators.returns import HORIZONS, with_returns
from afterbell.operators.sessions import (
    get_latest_trade_date,
    get_latest_file_date,
    collect_session_dates,
)
from afterbell.operators.short_sales import (
    validate_short_sales,
    aggregate_daily_short_sales,
)
from afterbell.operators.valuations import (
    newest_valuations,
    build_universe,
    with_valuations,
    with_valuations_as_of,
)
from afterbell.runtime import materialize, estimate_sort_tasks
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed, read_feeds

_OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
_YEAR_RANGE_COLUMNS = ("close_price", "hi_52_wk", "lo_52_wk")


def stock_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
    as_of: date | None = None,
) -> DataFrame:
    """Publish one row of key metrics per universe stock traded in the latest session."""
    prices, mcap_feed, pe_feed = read_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "pe_feed"
    )
    latest_date = get_latest_file_date(filter_equities(prices), as_of)
    universe = build_universe(
        newest_valuations(mcap_feed, pe_feed, as_of), universe_size
    )
    value_columns = ("security", "prev_cl_pr", *_YEAR_RANGE_COLUMNS)
    bars = stock_bars(prices, *value_columns, days=[latest_date], symbols=universe)
    quotes = bars.join(universe, "symbol").selectExpr(
        "symbol",
        "cap_rank",
        "trade_date",
        "security",
        "close_price",
        "mcap",
        "adjusted_pe",
        f"{position_in_52_week_range()} AS position_52w",
        f"{fractional_change()} AS return_1d",
    )
    history = stock_bars(prices, "close_price", symbols=universe)
    dashboard = with_returns(quotes, history, "symbol", latest_date, *HORIZONS)
    return publish(output, Write("stock_dashboard", dashboard))


def stock_returns(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute returns from one day to one year for every equity traded in the latest session.

    Prices are used as published, without adjusting for splits.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    latest_date = get_latest_file_date(filter_equities(prices), as_of)
    quotes = stock_bars(
        prices, "close_price", "prev_cl_pr", days=[latest_date]
    ).selectExpr(
        "symbol", "trade_date", "close_price", f"{fractional_change()} AS return_1d"
    )
    return with_returns(
        quotes, stock_bars(prices, "close_price"), "symbol", latest_date, *HORIZONS
    )


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available quote for each stock, including suspended and delisted stocks.

    ``days_stale`` is the number of days between the quote and the market's latest session.
    """
    prices, mcap_feed, pe_feed = read_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "pe_feed"
    )
    equity_rows = equity_lines(prices).select(
        "symbol", "trade_date", "row_id", "security", "close_price"
    )
    latest_bars = materialize(
        keep_latest_per_key(
            equity_rows, ["symbol"], order="struct(trade_date, row_id)"
        ).selectExpr("symbol", "trade_date", *cast_exprs("security", "close_price"))
    )
    days_stale_expr = f"datediff({date_literal(get_latest_trade_date(latest_bars))}, trade_date) AS days_stale"
    return with_valuations(
        latest_bars, newest_valuations(mcap_feed, pe_feed)
    ).selectExpr(*latest_bars.columns, "adjusted_pe", "mcap", days_stale_expr)


def position_52_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close's position within the 52-week range the exchange published for that bar."""
    return stock_bars(
        read_feed(spark, data_dir, "price_feed"), *_YEAR_RANGE_COLUMNS
    ).selectExpr(
        "trade_date",
        "symbol",
        *_YEAR_RANGE_COLUMNS,
        f"{position_in_52_week_range()} AS position_52w",
    )


def fundamentals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to its point-in-time valuations, avoiding look-ahead bias in backtests.

    ``mcap_date`` and ``pe_date`` identify the snapshots that were used.
    """
    prices, mcap_feed, pe_feed = read_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "pe_feed"
    )
    bars = stock_bars(prices, "close_price")
    return with_valuations_as_of(
        bars, collect_session_dates(prices), mcap_feed, pe_feed
    ).select(
        "trade_date",
        "symbol",
        "close_price",
        "mcap_date",
        "mcap",
        "pe_date",
        "adjusted_pe",
    )


def stock_price_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: int = 12,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
) -> DataFrame:
    """Publish the stock chart time series, laid out for fast lookups by symbol.

    Moving averages use the full history. Their single shuffle range-partitions by symbol, so
    each file covers a separate range and a filter on ``symbol`` can skip the other files.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    latest_date = get_latest_file_date(filter_equities(prices))
    bars = stock_bars(prices, *_OHLC_COLUMNS).select(
        "symbol", "trade_date", *_OHLC_COLUMNS
    )
    num_partitions = estimate_sort_tasks(prices)
    partitioned_bars = (
        bars.repartitionByRange(num_partitions, "symbol")
        if num_partitions
        else bars.repartitionByRange("symbol")
    )
    chart_series = with_moving_averages(partitioned_bars, "symbol", lengths).filter(
        f"trade_date > add_months({date_literal(latest_date)}, {-months})"
    )
    return publish(output, Write("stock_price_history", chart_series))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's daily bars into weekly and monthly OHLC bars.

    Weeks start on Monday. Missing prices are skipped, and partial periods are included.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    bars = stock_bars(prices, *_OHLC_COLUMNS, "net_trdqty", "net_trdval")
    # Repartition before exploding: this halves the shuffled rows and serves both period types.
    period_rows = bars.repartition("symbol").selectExpr(
        "*",
        "inline(array(('week', trunc(trade_date, 'week')), ('month', trunc(trade_date, 'month')))) "
        "AS (period_kind, period_start)",
    )
    return aggregate_by(
        period_rows,
        ["symbol", "period_kind", "period_start"],
        "min_by(open_price, if(open_price IS NOT NULL, trade_date, NULL)) AS open_price",
        "max(high_price) AS high_price",
        "min(low_price) AS low_price",
        "max_by(close_price, if(close_price IS NOT NULL, trade_date, NULL)) AS close_price",
        "try_sum(net_trdqty) AS net_trdqty",
        "sum(net_trdval) AS net_trdval",
        "count(*) AS bars",
    )


def short_sale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each stock's daily volume sold short, and its value at the close."""
    short_sales, prices = read_feeds(spark, data_dir, "short_sale_feed", "price_feed")
    bars = stock_bars(prices, "net_trdqty", "close_price")
    return (
        aggregate_daily_short_sales(validate_short_sales(short_sales))
        .join(bars, ["symbol", "trade_date"], "left")
        .selectExpr(
            "symbol",
            "trade_date",
            "short_qty",
            "net_trdqty",
            "try_divide(short_qty, net_trdqty) AS short_share",
            "short_qty * close_price AS short_value",
        )
    )


def stock_market_beta(
    spark: SparkSession, data_dir: str, min_pairs: int = 20
) -> DataFrame:
    """Fit a least-squares regression of each equity's daily changes on the headline index's."""
    prices, tracked_indices = read_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    stocks = stock_bars(prices, "close_price", "prev_cl_pr").selectExpr(
        "trade_date", "symbol", f"{fractional_change()} AS y"
    )
    market = index_bars(
        prices, tracked_indices.filter("kind = 'headline'"), "close_price", "prev_cl_pr"
    )
    market = market.selectExpr(
        "trade_date", "security AS index_name", f"{fractional_change()} AS x"
    )
    # Broadcast the market side, which has only one row per headline index and session.
    moments = aggregate_by(
        stocks.join(broadcast(market), "trade_date").filter(
            "x IS NOT NULL AND y IS NOT NULL"
        ),
        ["symbol", "index_name"],
        "count(*) AS pairs",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "covar_pop(x, y) AS covariance",
        "if(min(x) < max(x), var_pop(x), NULL) AS variance_x",
        "if(min(y) < max(y), var_pop(y), NULL) AS variance_y",
    )
    beta_expr = "try_divide(covariance, variance_x)"
    return moments.filter(f"pairs >= {min_pairs}").selectExpr(
        "symbol",
        "index_name",
        "pairs",
        f"{beta_expr} AS beta",
        f"mean_y - {beta_expr} * mean_x AS alpha",
        "try_divide(covariance, sqrt(variance_x * variance_y)) AS correlation",
    )
