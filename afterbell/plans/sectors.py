"""Jobs for the sector page: sector metrics aggregated from constituent stocks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.measures import fractional_change, range_ratio
from afterbell.operators.averages import with_moving_average_sides
from afterbell.operators.bars import (
    index_bars,
    index_lines,
    stock_bars,
    stock_histories,
)
from afterbell.operators.breadth import (
    ADVANCES_SQL,
    DECLINES_SQL,
    above_average_count_exprs,
)
from afterbell.operators.cleaning import aggregate_by
from afterbell.operators.ranking import compute_exact_median
from afterbell.operators.sessions import get_latest_trade_date, collect_session_dates
from afterbell.operators.valuations import (
    join_as_of,
    get_market_caps,
    newest_valuations,
    get_positive_pe_ratios,
    get_latest_sectors,
    resolve_snapshot_dates,
    with_valuations,
)
from afterbell.runtime import materialize
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feeds


def sector_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the latest session's performance of each sector index and its constituents.

    Constituents are mapped stocks traded that session; they determine market cap and median P/E.
    """
    prices, tracked_indices, sector_map, mcap_feed, pe_feed = read_feeds(
        spark,
        data_dir,
        "price_feed",
        "tracked_indices",
        "sector_map",
        "mcap_feed",
        "pe_feed",
    )
    trade_dates = [get_latest_trade_date(index_lines(prices, tracked_indices), as_of)]
    index_changes = index_bars(
        prices,
        tracked_indices,
        "close_price",
        "prev_cl_pr",
        "high_price",
        "low_price",
        days=trade_dates,
    ).selectExpr(
        "security AS index_name",
        "close_price",
        f"{fractional_change()} AS pct_change",
        f"{range_ratio()} AS adr",
    )
    bars = stock_bars(prices, "close_price", "prev_cl_pr", days=trade_dates)
    enriched_bars = with_valuations(bars, newest_valuations(mcap_feed, pe_feed, as_of))
    constituents = materialize(
        enriched_bars.join(get_latest_sectors(sector_map), "symbol")
    )
    totals = aggregate_by(
        constituents,
        ["sector"],
        "count(*) AS stocks",
        ADVANCES_SQL,
        DECLINES_SQL,
        "sum(mcap) AS total_mcap",
    )
    medians = compute_exact_median(
        constituents.filter("adjusted_pe > 0"), ["sector"], "adjusted_pe", "symbol"
    )
    dashboard = (
        tracked_indices.filter("kind = 'sector'")
        .selectExpr("code AS sector", "index_name")
        .join(index_changes, "index_name", "left")
        .join(totals, "sector", "left")
        .join(medians, "sector", "left")
        .selectExpr(
            "sector",
            *index_changes.columns,
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("stocks", "advances", "declines")
            ),
            "total_mcap",
            "median AS median_pe",
        )
    )
    return publish(output, Write("sector_dashboard", dashboard))


def sector_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's exact median P/E per snapshot date, using only positive ratios."""
    pe_ratios = get_positive_pe_ratios(
        *read_feeds(spark, data_dir, "pe_feed", "sector_map")
    )
    medians = compute_exact_median(
        pe_ratios, ["snapshot_date", "sector"], "adjusted_pe", "symbol"
    )
    return medians.toDF("snapshot_date", "sector", "stocks", "median_pe")


def sector_breadth(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Count advances, declines and stocks above their moving average, per sector and session."""
    prices, sector_map = read_feeds(spark, data_dir, "price_feed", "sector_map")
    bars = stock_histories(prices, "close_price", "prev_cl_pr").join(
        get_latest_sectors(sector_map), "symbol"
    )
    return aggregate_by(
        with_moving_average_sides(bars, "symbol", [length]),
        ["trade_date", "sector"],
        "count(*) AS stocks",
        ADVANCES_SQL,
        DECLINES_SQL,
        *above_average_count_exprs([length]),
    )


def cap_weighted_sector_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's cap-weighted and equal-weighted daily change.

    Weights come from the market-cap snapshot in effect on each trade date.
    """
    prices, mcap_feed, sector_map = read_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "sector_map"
    )
    changes = (
        stock_bars(prices, "close_price", "prev_cl_pr")
        .selectExpr("trade_date", "symbol", f"{fractional_change()} AS change")
        .filter("change IS NOT NULL")
    )
    snapshot_dates = resolve_snapshot_dates(mcap_feed, collect_session_dates(prices))
    weights = get_market_caps(mcap_feed, snapshot_dates.values()).join(
        get_latest_sectors(sector_map), "symbol"
    )
    return aggregate_by(
        join_as_of(changes, snapshot_dates, weights).filter("mcap > 0"),
        ["trade_date", "sector"],
        "count(*) AS stocks",
        "sum(mcap) AS total_mcap",
        "sum(mcap * change) / sum(mcap) AS weighted_change",
        "avg(change) AS equal_change",
    )
