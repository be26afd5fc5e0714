"""Build stock and index bars from the combined price feed and from legacy exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from afterbell.functions.dates import parse_export_date
from afterbell.functions.text import trimmed
from afterbell.operators.cleaning import (
    IS_EQUITY,
    DateFilter,
    with_file_date,
    with_column_evaluated_once,
    can_push_down_dates,
    keep_latest_per_key,
    clean_key_column,
    aggregate_by,
    cast_exprs,
)
from afterbell.runtime import (
    prepare_lookup,
    partition_for_windows,
    estimate_sort_tasks,
    spread,
)

IS_FLAGGED_STOCK = "ind_sec = 'N'"
IS_INDEX = f"ind_sec = 'Y' AND {trimmed('series')} IS NULL"

_BAR_KEY = ["symbol", "trade_date"]

# Maximum number of hot symbols for which one row per session is broadcast.
_MOST_HOT_SYMBOLS = 32

# A symbol with more rows than this must have duplicates.
_DAYS_PER_CENTURY = 36_525


def filter_equities(feed: DataFrame) -> DataFrame:
    """Keep the equity rows with a non-blank symbol, and trim the symbol."""
    return clean_key_column(feed.filter(IS_EQUITY), "symbol")


def equity_lines(prices: DataFrame) -> DataFrame:
    """Return all dated equity price rows, without deduplicating or casting them."""
    return with_file_date(filter_equities(spread(prices, "row_id")))


def filter_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows for the given symbols."""
    return df.join(symbols, "symbol", "left_semi")


def stock_bars(
    prices: DataFrame,
    *columns: str,
    days: DateFilter = None,
    symbols: DataFrame | None = None,
    by_symbol: bool = False,
) -> DataFrame:
    """Return one bar per equity and session, keeping the most recently loaded row.

    A bar has ``trade_date``, ``symbol``, ``row_id`` and the typed ``columns``. ``days`` and
    ``symbols`` filter the bars. A symbol set small enough to broadcast is applied before parsing
    and shuffling; a larger one is joined after deduplication, when no symbol is skewed. With
    ``by_symbol``, the result is partitioned for per-symbol windows.
    """
    lookup = None if symbols is None else prepare_lookup(symbols.select("symbol"))
    equities = filter_equities(
        prices if can_push_down_dates(days) else spread(prices, "row_id")
    )
    if lookup and lookup.is_broadcast:
        equities = filter_symbols(equities, lookup.rows)
    typed = with_file_date(equities, days=days).selectExpr(
        "trade_date", "symbol", "row_id", *cast_exprs(*columns)
    )
    bars = (
        _deduplicate_bars_by_symbol(typed, prices)
        if by_symbol
        else keep_latest_per_key(typed, _BAR_KEY)
    )
    return (
        filter_symbols(bars, lookup.rows)
        if lookup and not lookup.is_broadcast
        else bars
    )


def stock_histories(
    prices: DataFrame,
    *columns: str,
    symbols: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Return the ``stock_bars`` of all sessions, partitioned for per-symbol windows.

    ``wide`` shuffles the ``columns`` once instead of twice, but first scans the key columns for
    hot symbols. This is only worthwhile if the columns are much larger than the keys.
    """
    bars = stock_bars(prices, *columns, symbols=symbols, by_symbol=wide)
    return bars if wide else partition_for_windows(bars, "symbol", prices)


def with_index_details(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep the rows whose ``security`` is a tracked index, and add its ``code`` and ``kind``."""
    return df.join(tracked.withColumnRenamed("index_name", "security"), "security")


def index_lines(
    prices: DataFrame, tracked: DataFrame, days: DateFilter = None
) -> DataFrame:
    """Return all dated price rows for tracked indices, without deduplicating or casting them."""
    return with_file_date(
        with_index_details(
            clean_key_column(prices.filter(IS_INDEX), "security"), tracked
        ),
        days=days,
    )


def index_bars(
    prices: DataFrame, tracked: DataFrame, *columns: str, days: DateFilter = None
) -> DataFrame:
    """Return one bar per tracked index and session, keeping the most recently loaded row.

    A bar has ``trade_date``, ``security``, ``code``, ``kind``, ``row_id`` and the typed
    ``columns``.
    """
    keys = ["trade_date", "security", "code", "kind"]
    typed = index_lines(prices, tracked, days).selectExpr(
        *keys, "row_id", *cast_exprs(*columns)
    )
    return keep_latest_per_key(typed, keys)


def exported_lines(export: DataFrame, key: str) -> DataFrame:
    """Add ``trade_date`` to a legacy export, and a rejection ``reason`` for invalid rows."""
    dated = with_column_evaluated_once(
        export, "trade_date", parse_export_date("date_text")
    )
    reason = (
        "CASE WHEN trade_date IS NULL THEN 'unreadable_date' "
        f"WHEN {trimmed(key)} IS NULL THEN 'missing_{key}' END"
    )
    return dated.withColumn("reason", expr(reason))


def exported_bars(export: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return an export's latest row per ``key`` and date, regardless of the date format.

    A bar has ``trade_date``, ``key``, ``row_id``, the typed ``columns`` and ``source_rows``.
    """
    valid = exported_lines(spread(export, "row_id"), key).filter("reason IS NULL")
    typed = valid.selectExpr("trade_date", "row_id", *cast_exprs(key, *columns))
    return keep_latest_per_key(typed, [key, "trade_date"], count_as="source_rows")


def _deduplicate_bars_by_symbol(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep the latest row per bar, reusing the shuffle that partitions by symbol.

    That shuffle would send all duplicates of a hot symbol to one task, so they are dropped
    map-side. A symbol is hot if it is among the largest few and has over twice the rows of any
    remaining symbol. If the remaining symbols are also heavily duplicated, all rows are
    deduplicated in a separate shuffle.
    """
    symbol_counts = aggregate_by(
        filter_equities(prices), ["symbol"], "count(*) AS size"
    )
    top_counts = symbol_counts.orderBy(desc("size")).take(_MOST_HOT_SYMBOLS + 1)
    baseline_size = max((size for _, size in top_counts[_MOST_HOT_SYMBOLS:]), default=0)
    if baseline_size > _DAYS_PER_CENTURY:
        return partition_for_windows(
            keep_latest_per_key(df, _BAR_KEY), "symbol", prices
        )
    if hot_symbols := [
        symbol for symbol, size in top_counts if size > 2 * baseline_size
    ]:
        df = _drop_superseded_lines(df, hot_symbols)
    # Sorting improves shuffle compression, as a symbol's consecutive days share many values.
    ordered = df.sortWithinPartitions(*_BAR_KEY)
    if estimate_sort_tasks(prices):
        return keep_latest_per_key(
            partition_for_windows(ordered, "symbol", prices), _BAR_KEY
        )
    return keep_latest_per_key(ordered.repartition("symbol"), _BAR_KEY)


def _drop_superseded_lines(df: DataFrame, symbols: list[str]) -> DataFrame:
    """Drop rows superseded by a later row for the same date, for a small set of ``symbols``."""
    symbol_rows = df.filter(col("symbol").isin(symbols))
    last_ids = aggregate_by(symbol_rows, _BAR_KEY, "max(row_id) AS last_id")
    joined = df.join(broadcast(last_ids), _BAR_KEY, "left")
    return joined.filter("(row_id < last_id) IS NOT TRUE").drop("last_id")
