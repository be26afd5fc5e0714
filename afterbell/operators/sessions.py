"""Trading calendar operators. Date tables are bounded by the date range, not by feed volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from afterbell.defaults import LOOKBACK_DAYS
from afterbell.functions.dates import date_literal, is_weekday
from afterbell.operators.cleaning import with_file_date


def date_window_sql(*keys: str, frame: str = "") -> str:
    """Return a SQL ``OVER`` clause partitioned by ``keys`` and ordered by ``trade_date``."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY trade_date {frame})"


def cumulative_window_sql(*keys: str, rows_back: int = 0) -> str:
    """Return a cumulative SQL ``OVER`` clause ending ``rows_back`` rows before the current row.

    The frame is expanding, so Spark updates aggregates incrementally instead of recomputing them.
    """
    return date_window_sql(
        *keys, frame=f"ROWS BETWEEN UNBOUNDED PRECEDING AND {rows_back} PRECEDING"
    )


def broadcast_calendar(days: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with one row per date (only 36,525 rows per century)."""
    return broadcast(days)


def get_trading_calendar(feed: DataFrame) -> DataFrame:
    """Return the distinct file dates of a feed, as ``trade_date``."""
    return _parse_distinct_file_dates(feed).distinct()


def collect_session_dates(feed: DataFrame) -> list[date]:
    """Collect the distinct file dates of a feed into a sorted list."""
    return sorted(day for (day,) in get_trading_calendar(feed).collect())


def get_latest_file_date(feed: DataFrame, up_to: date | None = None) -> date | None:
    """Return a feed's latest file date, on or before ``up_to`` if given."""
    return get_latest_trade_date(_parse_distinct_file_dates(feed), up_to)


def get_latest_trade_date(bars: DataFrame, up_to: date | None = None) -> date | None:
    """Return a table's latest ``trade_date``, on or before ``up_to`` if given."""
    dates = bars.select("trade_date")
    if up_to is not None:
        dates = dates.filter(f"trade_date <= {date_literal(up_to)}")
    latest = dates.orderBy(desc("trade_date")).first()
    return latest and latest.trade_date


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str] = (), days_after: int = 0
) -> DataFrame:
    """Forward-fill each row to every ``calendar_date`` from its own date until the key's next row.

    The last row for each key covers its own date plus ``days_after`` days.
    """
    days_to_next = f"datediff(lead(trade_date) {date_window_sql(*keys)}, trade_date)"
    return (
        df.selectExpr("*", f"coalesce({days_to_next} - 1, {days_after}) AS idle_days")
        .selectExpr("*", "explode(sequence(0, idle_days)) AS age")
        .selectExpr(
            "* EXCEPT (idle_days, age)", "date_add(trade_date, age) AS calendar_date"
        )
    )


def forward_fill_with_lookback(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    lookback_days: int = LOOKBACK_DAYS,
    days_after: int = 0,
) -> DataFrame:
    """Forward-fill ``value_col`` daily from the latest weekday session in the lookback window.

    Returns ``keys``, ``calendar_date``, ``source_date`` and ``source_value``. The last two are
    null if no weekday in the ``lookback_days`` ending on that date has a non-null value.
    """
    is_valid = f"{is_weekday('trade_date')} AND {value_col} IS NOT NULL"
    last_valid = df.selectExpr(
        *keys,
        "trade_date",
        f"last(if({is_valid}, trade_date, NULL), true) {cumulative_window_sql(*keys)} AS source_date",
        f"last(if({is_valid}, {value_col}, NULL), true) {cumulative_window_sql(*keys)} AS source_value",
    )
    within_lookback = f"datediff(calendar_date, source_date) < {lookback_days}"
    return forward_fill_daily(last_valid, keys, days_after).selectExpr(
        *keys,
        "calendar_date",
        f"if({within_lookback}, source_date, NULL) AS source_date",
        f"if({within_lookback}, source_value, NULL) AS source_value",
    )


def find_session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ranges of ``calendar`` sessions missing between a symbol's consecutive bars."""
    numbered_sessions = calendar.selectExpr(
        "trade_date",
        f"row_number() {date_window_sql()} AS session_no",
        f"lag(trade_date) {date_window_sql()} AS session_before",
        f"lead(trade_date) {date_window_sql()} AS session_after",
    )
    return (
        bars.join(broadcast_calendar(numbered_sessions), "trade_date")
        .selectExpr(
            "symbol",
            f"lag(session_after) {date_window_sql('symbol')} AS gap_start",
            "session_before AS gap_end",
            f"session_no - lag(session_no) {date_window_sql('symbol')} - 1L AS missed_sessions",
        )
        .filter("missed_sessions > 0")
    )


def _parse_distinct_file_dates(feed: DataFrame) -> DataFrame:
    """Parse the date once per distinct file name instead of once per row."""
    return with_file_date(feed.select("file_name").distinct()).select("trade_date")
