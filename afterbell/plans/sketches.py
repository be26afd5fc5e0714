"""Approximate reports using mergeable sketches, which stay small regardless of group size."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.measures import fractional_change
from afterbell.operators.bars import stock_bars
from afterbell.operators.cleaning import with_file_date, clean_key_column, aggregate_by
from afterbell.operators.valuations import get_positive_pe_ratios
from afterbell.runtime import spread
from afterbell.sources.feeds import read_feed, read_feeds

# A percentile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# Counts are exact up to 2**14 symbols; beyond that their standard error is 0.8%.
_SKETCH_LOG_SIZE = 14


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each session's stock price changes."""
    bars = stock_bars(
        read_feed(spark, data_dir, "price_feed"), "close_price", "prev_cl_pr"
    )
    changes = bars.selectExpr("trade_date", f"{fractional_change()} AS change").filter(
        "change IS NOT NULL"
    )
    return _compute_approx_percentiles(
        changes, "trade_date", "change", (5, 25, 50, 75, 95), count_as="stocks"
    )


def approx_sector_pe_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate P/E percentile bands for each sector, as a benchmark for its stocks."""
    pe_ratios = get_positive_pe_ratios(
        *read_feeds(spark, data_dir, "pe_feed", "sector_map")
    )
    return _compute_approx_percentiles(
        pe_ratios, "sector", "adjusted_pe", (10, 50, 90), count_as="observations"
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct symbol counts for each series.

    Theta sketches are unaffected by duplicates or row order, and the monthly sketches
    merge into the cumulative count without another scan of the feed.
    """
    prices = spread(read_feed(spark, data_dir, "price_feed"), "row_id")
    cleaned_prices = with_file_date(
        clean_key_column(clean_key_column(prices, "symbol"), "series")
    )
    monthly_sketches = aggregate_by(
        cleaned_prices.selectExpr(
            "series", "symbol", "trunc(trade_date, 'month') AS month_start"
        ),
        ["series", "month_start"],
        "count(*) AS feed_rows",
        f"theta_sketch_agg(symbol, {_SKETCH_LOG_SIZE}) AS symbols",
    )
    cumulative_sketch_expr = (
        f"theta_union_agg(symbols, {_SKETCH_LOG_SIZE}) "
        "OVER (PARTITION BY series ORDER BY month_start ROWS UNBOUNDED PRECEDING)"
    )
    return monthly_sketches.selectExpr(
        "* EXCEPT (symbols)",
        "theta_sketch_estimate(symbols) AS symbols_in_month",
        f"theta_sketch_estimate({cumulative_sketch_expr}) AS symbols_to_date",
    )


def _compute_approx_percentiles(
    df: DataFrame, key: str, value: str, percentiles: tuple[int, ...], count_as: str
) -> DataFrame:
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx({value}, array({fractions}), {_QUANTILE_ACCURACY}) AS found"
    )
    columns = (
        f"found[{i}] AS p{percentile:02}" for i, percentile in enumerate(percentiles)
    )
    aggregated = aggregate_by(df, [key], f"count(*) AS {count_as}", percentiles_expr)
    return aggregated.selectExpr(key, count_as, *columns)
