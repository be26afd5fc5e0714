"""Market caps, P/E ratios, sectors and the universe of the largest equities.

A *snapshot* is a valuation feed's data for one file date. It is deduplicated to the maximum
parseable value per symbol, so joins to it never fan out. These tables grow with the number of
companies, so their joins have no broadcast hint and rely on Spark's auto-broadcast threshold.
"""

from bisect import bisect_right
from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc_nulls_last, row_number

from afterbell.defaults import UNIVERSE_SIZE
from afterbell.operators.bars import filter_equities
from afterbell.operators.cleaning import (
    DateFilter,
    with_file_date,
    can_push_down_dates,
    keep_latest_per_key,
    clean_key_column,
    aggregate_by,
    cast_exprs,
)
from afterbell.operators.ranking import with_row_position
from afterbell.operators.sessions import (
    broadcast_calendar,
    get_latest_file_date,
    collect_session_dates,
)
from afterbell.runtime import run_concurrently, materialize, spread

# Largest N for which the top N rows are selected without a full sort and ranked in a single task.
_LONGEST_SHORT_LIST = 100_000


class Valuations(NamedTuple):
    """Lookup tables with one ``mcap`` and one ``adjusted_pe`` per symbol."""

    caps: DataFrame
    ratios: DataFrame


def get_market_caps(cap_feed: DataFrame, days: DateFilter = None) -> DataFrame:
    """Return the ``mcap`` for each equity and ``snapshot_date``."""
    dated_rows = with_file_date(
        filter_equities(_repartition_unless_selective(cap_feed, days)),
        "snapshot_date",
        days,
    )
    parsed = dated_rows.selectExpr("snapshot_date", "symbol", *cast_exprs("market_cap"))
    return aggregate_by(parsed, ["snapshot_date", "symbol"], "max(market_cap) AS mcap")


def get_pe_ratios(pe_feed: DataFrame, days: DateFilter = None) -> DataFrame:
    """Return the ``adjusted_pe`` for each symbol and ``snapshot_date``."""
    dated_rows = with_file_date(
        clean_key_column(_repartition_unless_selective(pe_feed, days), "symbol"),
        "snapshot_date",
        days,
    )
    parsed = dated_rows.selectExpr(
        "snapshot_date", "symbol", *cast_exprs("adjusted_pe")
    )
    return aggregate_by(
        parsed, ["snapshot_date", "symbol"], "max(adjusted_pe) AS adjusted_pe"
    )


def get_latest_market_caps(cap_feed: DataFrame, up_to: date | None = None) -> DataFrame:
    """Return ``symbol`` and ``mcap`` from the latest snapshot on or before ``up_to``."""
    return get_market_caps(cap_feed, [get_latest_file_date(cap_feed, up_to)]).drop(
        "snapshot_date"
    )


def get_latest_pe_ratios(pe_feed: DataFrame, up_to: date | None = None) -> DataFrame:
    """Return ``symbol`` and ``adjusted_pe`` from the latest snapshot on or before ``up_to``."""
    return get_pe_ratios(pe_feed, [get_latest_file_date(pe_feed, up_to)]).drop(
        "snapshot_date"
    )


def newest_valuations(
    cap_feed: DataFrame, pe_feed: DataFrame, up_to: date | None = None
) -> Valuations:
    """Return the latest market caps and the latest P/E ratios."""
    market_caps, pe_ratios = run_concurrently(
        cap_feed.sparkSession,
        lambda: get_latest_market_caps(cap_feed, up_to),
        lambda: get_latest_pe_ratios(pe_feed, up_to),
    )
    return Valuations(market_caps, pe_ratios)


def with_valuations(bars: DataFrame, valuations: Valuations) -> DataFrame:
    """Left-join each symbol's ``mcap`` and ``adjusted_pe`` to all of its bars."""
    return bars.join(valuations.caps, "symbol", "left").join(
        valuations.ratios, "symbol", "left"
    )


def resolve_snapshot_dates(feed: DataFrame, days: Iterable[date]) -> dict[date, date]:
    """Map each of ``days`` to the feed's latest file date on or before it, if any."""
    file_dates = collect_session_dates(feed)
    return {
        day: file_dates[pos - 1]
        for day in days
        if (pos := bisect_right(file_dates, day))
    }


def join_as_of(
    bars: DataFrame, snapshot_dates: dict[date, date], snapshots: DataFrame
) -> DataFrame:
    """Join each bar to its effective ``snapshot_date`` and its symbol's values in that snapshot.

    A symbol missing from that snapshot gets null, never an older value. Resolving the snapshot
    dates first turns the range join into two equi-joins.
    """
    arrays = [
        pa.array(dates, pa.date32())
        for dates in (snapshot_dates.keys(), snapshot_dates.values())
    ]
    calendar = bars.sparkSession.createDataFrame(
        pa.table(arrays, ["trade_date", "snapshot_date"])
    )
    bars_with_snapshot_date = bars.join(
        broadcast_calendar(calendar), "trade_date", "left"
    )
    return bars_with_snapshot_date.join(snapshots, ["snapshot_date", "symbol"], "left")


def with_valuations_as_of(
    bars: DataFrame, days: Collection[date], cap_feed: DataFrame, pe_feed: DataFrame
) -> DataFrame:
    """Add point-in-time ``mcap`` and ``adjusted_pe`` to each bar, with their snapshot dates.

    ``days`` must contain every date in ``bars``. Only snapshots effective on those dates are read.
    """
    cap_dates, pe_dates = run_concurrently(
        bars.sparkSession,
        lambda: resolve_snapshot_dates(cap_feed, days),
        lambda: resolve_snapshot_dates(pe_feed, days),
    )
    bars = join_as_of(bars, cap_dates, get_market_caps(cap_feed, cap_dates.values()))
    bars = bars.withColumnRenamed("snapshot_date", "mcap_date")
    bars = join_as_of(bars, pe_dates, get_pe_ratios(pe_feed, pe_dates.values()))
    return bars.withColumnRenamed("snapshot_date", "pe_date")


def market_cap_sort_order() -> list[Column]:
    """Return the sort columns: market cap descending with nulls last, then symbol."""
    return [desc_nulls_last("mcap"), asc("symbol")]


def with_cap_rank(market_caps: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``cap_rank``, each symbol's rank by market cap within ``partition_cols``."""
    ranked = with_row_position(market_caps, market_cap_sort_order(), partition_cols)
    return ranked.selectExpr(*market_caps.columns, "int(row_position) AS cap_rank")


def select_top_by_market_cap(
    market_caps: DataFrame, size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Return the top ``size`` symbols by market cap in one snapshot, with their ``cap_rank``."""
    if size > _LONGEST_SHORT_LIST:
        return with_cap_rank(market_caps).filter(f"cap_rank <= {size}")
    sort_order = market_cap_sort_order()
    top_n = market_caps.orderBy(*sort_order).limit(size)
    return top_n.withColumn("cap_rank", row_number().over(Window.orderBy(*sort_order)))


def build_universe(valuations: Valuations, size: int = UNIVERSE_SIZE) -> DataFrame:
    """Return the ``size`` largest symbols with ``mcap``, ``cap_rank`` and ``adjusted_pe``."""
    return materialize(
        select_top_by_market_cap(
            valuations.caps.join(valuations.ratios, "symbol", "left"), size
        )
    )


def get_latest_sectors(sector_map: DataFrame) -> DataFrame:
    """Return each symbol's latest ``sector``, dropping symbols whose latest entry is blank."""
    entries = clean_key_column(sector_map, "symbol").selectExpr(
        "symbol", "row_id", *cast_exprs("sector")
    )
    return (
        keep_latest_per_key(entries, ["symbol"])
        .filter("sector IS NOT NULL")
        .drop("row_id")
    )


def get_positive_pe_ratios(pe_feed: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return P/E ratios and ``sector`` for all snapshots, excluding unprofitable companies."""
    return (
        get_pe_ratios(pe_feed)
        .filter("adjusted_pe > 0")
        .join(get_latest_sectors(sector_map), "symbol")
    )


def _repartition_unless_selective(feed: DataFrame, days: DateFilter) -> DataFrame:
    return feed if can_push_down_dates(days) else spread(feed, "file_name", "symbol")
