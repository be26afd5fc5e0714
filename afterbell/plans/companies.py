"""Company reference data: the universe, market-cap categories, and name and symbol history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import LARGE_CAP_MAX_RANK, MID_CAP_MAX_RANK, UNIVERSE_SIZE
from afterbell.functions.measures import cap_category
from afterbell.operators.bars import (
    filter_equities,
    exported_bars,
    filter_symbols,
    stock_bars,
)
from afterbell.operators.cleaning import with_file_date, aggregate_by, cast_exprs
from afterbell.operators.components import find_connected_components
from afterbell.operators.ranking import with_group_totals
from afterbell.operators.sessions import (
    broadcast_calendar,
    date_window_sql,
    get_latest_file_date,
    get_trading_calendar,
)
from afterbell.operators.valuations import (
    select_top_by_market_cap,
    get_market_caps,
    get_latest_market_caps,
    get_latest_sectors,
    with_cap_rank,
)
from afterbell.runtime import broadcast_if_small, materialize
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed, read_feeds


def top_market_cap_universe(
    spark: SparkSession, data_dir: str, universe_size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Preview the universe a backfill would select now, with data availability per symbol."""
    caps, prices, export = read_feeds(
        spark, data_dir, "mcap_feed", "price_feed", "stored_stocks"
    )
    universe = materialize(
        select_top_by_market_cap(get_latest_market_caps(caps), universe_size)
    )
    feed_bars = stock_bars(prices, symbols=universe)
    stored_bars = filter_symbols(exported_bars(export, "symbol"), universe)
    return (
        universe.join(
            feed_bars.selectExpr("symbol", "true AS priced").distinct(),
            "symbol",
            "left",
        )
        .join(
            stored_bars.selectExpr("symbol", "true AS stored").distinct(),
            "symbol",
            "left",
        )
        .selectExpr(
            "cap_rank",
            "symbol",
            "mcap",
            "priced IS NOT NULL AS has_prices",
            "stored IS NOT NULL AS is_stored",
        )
    )


def build_stock_metadata(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_large_rank: int = LARGE_CAP_MAX_RANK,
    last_mid_rank: int = MID_CAP_MAX_RANK,
) -> DataFrame:
    """Publish metadata for listed stocks, used for dashboard labels and filters.

    A stock is listed if it appears in the latest market-cap snapshot.
    """
    caps, sector_map = read_feeds(spark, data_dir, "mcap_feed", "sector_map")
    latest_snapshot = with_file_date(
        filter_equities(caps), "snapshot_date", [get_latest_file_date(caps)]
    )
    listed_stocks = aggregate_by(
        latest_snapshot.selectExpr(
            "symbol", *cast_exprs("security_name", "market_cap")
        ),
        ["symbol"],
        "min(security_name) AS security_name",
        "max(market_cap) AS mcap",
    )
    # Stocks below the mid-cap cutoff are all small caps, so they do not need a rank.
    ranks = select_top_by_market_cap(listed_stocks, last_mid_rank).select(
        "symbol", "cap_rank"
    )
    category_expr = f"{cap_category(last_large_rank, last_mid_rank)} AS cap_category"
    metadata = (
        listed_stocks.join(ranks, "symbol", "left")
        .join(get_latest_sectors(sector_map), "symbol", "left")
        .selectExpr("symbol", "security_name", "sector", "mcap", category_expr)
    )
    return publish(output, Write("stock_metadata", metadata))


def market_cap_category(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot_date: date | None = None,
    last_large_rank: int = LARGE_CAP_MAX_RANK,
    last_mid_rank: int = MID_CAP_MAX_RANK,
) -> DataFrame:
    """Publish each stock's market-cap rank and category (large, mid or small) per snapshot.

    Overwrites only the loaded partitions: ``snapshot_date`` if given, else all dates in the feed.
    """
    snapshot_dates = None if snapshot_date is None else [snapshot_date]
    caps = get_market_caps(read_feed(spark, data_dir, "mcap_feed"), snapshot_dates)
    ranked_caps = with_cap_rank(caps, "snapshot_date").selectExpr(
        *caps.columns,
        "if(mcap IS NULL, NULL, cap_rank) AS cap_rank",
        f"{cap_category(last_large_rank, last_mid_rank)} AS cap_category",
    )
    return publish(
        output, Write("market_caps", ranked_caps, "replace_partitions", "snapshot_date")
    )


def universe_turnover(
    spark: SparkSession, data_dir: str, universe_size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Return the entries and exits between weekly snapshots that a fixed universe would miss."""
    feed = read_feed(spark, data_dir, "mcap_feed")
    ranked_caps = with_cap_rank(get_market_caps(feed), "snapshot_date")
    all_time_members = (
        ranked_caps.filter(f"cap_rank <= {universe_size}").select("symbol").distinct()
    )
    snapshot_calendar = get_trading_calendar(feed).selectExpr(
        "trade_date AS snapshot_date",
        f"lag(trade_date) {date_window_sql()} IS NULL AS is_first",
        f"lead(trade_date) {date_window_sql()} AS next_date",
    )
    # Emit each rank twice, to compare it with both the previous and the next snapshot.
    stacked_ranks = (
        filter_symbols(ranked_caps, broadcast_if_small(all_time_members))
        .join(broadcast_calendar(snapshot_calendar), "snapshot_date")
        .selectExpr(
            "symbol",
            "stack(2, if(is_first, NULL, snapshot_date), cap_rank, NULL, next_date, NULL, cap_rank)"
            " AS (compared_on, later, earlier)",
        )
        .filter("compared_on IS NOT NULL")
    )
    keys = ["compared_on", "symbol"]
    is_member, was_member = (
        f"coalesce({rank_col} <= {universe_size}, false)"
        for rank_col in ("later", "earlier")
    )
    return (
        aggregate_by(
            stacked_ranks, keys, "max(later) AS later", "max(earlier) AS earlier"
        )
        .filter(f"{is_member} != {was_member}")
        .selectExpr(
            "compared_on AS snapshot_date",
            "symbol",
            f"if({is_member}, 'entered', 'left') AS movement",
            "later AS cap_rank",
            "earlier AS previous_rank",
        )
    )


def security_name_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each symbol and security name, for resolving name-only lists.

    ``symbols_with_name`` greater than 1 indicates an ambiguous name.
    """
    bars = stock_bars(read_feed(spark, data_dir, "price_feed"), "security")
    spans = _aggregate_name_spans(bars.filter("security IS NOT NULL"))
    return with_group_totals(
        spans, "security", "symbol", symbols_with_name=("sum", "1")
    )


def company_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into companies using connected components over shared security names.

    A company is identified by its minimum symbol; ``current_symbol`` is the most recently traded.
    """
    spans = _aggregate_name_spans(
        stock_bars(read_feed(spark, data_dir, "price_feed"), "security")
    )
    # Link each symbol to the minimum symbol with the same name to avoid generating all pairs.
    edges = with_group_totals(
        spans.filter("security IS NOT NULL"),
        "security",
        "symbol",
        parent=("min", "symbol"),
    )
    components = find_connected_components(edges.selectExpr("symbol AS node", "parent"))
    members = (
        aggregate_by(spans, ["symbol"], "max(last_date) AS last_date")
        .join(components.withColumnRenamed("node", "symbol"), "symbol", "left")
        .selectExpr("symbol", "coalesce(parent, symbol) AS company", "last_date")
    )
    return with_group_totals(
        members,
        "company",
        "symbol",
        company_symbols=("sum", "1"),
        latest=("min", "struct(-unix_date(last_date), symbol)"),
    ).selectExpr(
        "symbol", "company", "company_symbols", "latest.symbol AS current_symbol"
    )


def _aggregate_name_spans(bars: DataFrame) -> DataFrame:
    """Aggregate bars to one row per symbol and security name, materialized for reuse."""
    spans = aggregate_by(
        bars,
        ["symbol", "security"],
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
        "count(*) AS bars",
    )
    return materialize(spans)
