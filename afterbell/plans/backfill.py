"""Full-history backfills of the state and dashboard tables from the raw feeds."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import MOVING_AVERAGE_PERIODS, INDEX_CODES, UNIVERSE_SIZE
from afterbell.operators.audits import row_counts
from afterbell.operators.bars import IS_INDEX, index_bars, index_lines, stock_bars
from afterbell.operators.cleaning import aggregate_by
from afterbell.operators.index_tables import (
    build_change_matrix,
    build_index_cards,
    parse_index_prices,
    find_volatility_extremes,
    warn_on_missing_codes,
)
from afterbell.operators.lists import (
    build_breakout_list,
    build_mover_list,
    get_universe_security_names,
)
from afterbell.operators.ranking import with_row_position
from afterbell.operators.sessions import get_latest_file_date
from afterbell.operators.upsert import FILE_REVISION
from afterbell.operators.valuations import (
    Valuations,
    market_cap_sort_order,
    newest_valuations,
    build_universe,
    with_valuations,
)
from afterbell.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    estimate_sort_tasks,
)
from afterbell.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, AuxiliaryFeeds
from afterbell.sinks.dashboard_files import (
    csv_export,
    describe_outputs,
    restore_export_column_names,
    build_ordered_export,
    publish_dashboards,
)
from afterbell.sinks.history import INDICES, MATRIX, STOCKS
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import (
    TableStore,
    Write,
    open_store,
    publish,
    require_separate_stores,
)
from afterbell.sources import landed
from afterbell.sources.feeds import (
    read_validated_feeds,
    read_feeds,
    read_auxiliary_feeds,
)
from afterbell.sources.prices import PriceSource
from afterbell.sources.report_feeds import build_auxiliary_feeds, valuations_in


def backfill_all_outputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Build the seven dashboard tables from the full history and publish them together as CSV.

    Also writes the state for incremental daily updates, and a ``row_counts`` audit table in the
    output store. Returns each table's row count and latest date, read back from its files.
    """
    state_store, output_store = _open_stores(spark, state, output)
    (prices,) = read_validated_feeds(spark, data_dir, "price_feed")
    feeds = read_auxiliary_feeds(spark, data_dir)
    source, universe = _prepare_source_and_universe(
        prices, feeds.caps, feeds.ratios, universe_size
    )
    return _rebuild_and_publish(
        source, feeds, universe, state_store, output_store, lengths, codes
    )


def backfill_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str | None = None,
    landing: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Build the state and the seven dashboard tables directly from the exchange's CSV files.

    This is the full backfill for deployments with a directory of reports and no feed tables.
    Invalid files and malformed lines never overwrite valid data; they go to ``reports_quarantine``
    in the state store. The reports are stored too, so daily runs read only new files.
    """
    state_store, output_store = _open_stores(spark, state, output)
    landed.ingest_new_files(
        state_store, data_dir, landing, sources=("csv_files", "side_files")
    )
    reports = landed.read_ingested_reports(state_store)
    (tracked_indices,) = read_validated_feeds(spark, data_dir, "tracked_indices")
    source, universe = run_concurrently(
        spark,
        lambda: PriceSource.of_reports(reports, FILE_REVISION),
        lambda: build_universe(valuations_in(reports), universe_size),
    )
    materialized_source = replace(source, lines=materialize(source.lines))
    feeds = build_auxiliary_feeds(reports, tracked_indices)
    return _rebuild_and_publish(
        materialized_source, feeds, universe, state_store, output_store, lengths, codes
    )


def backfill_stock_table(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
) -> DataFrame:
    """Rebuild the stock table from all bars in the universe, with valuations and moving averages.

    The latest market cap and P/E are applied to every date. The universe selected here stays
    fixed until the next backfill.
    """
    prices, cap_feed, pe_feed = read_validated_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "pe_feed"
    )
    store = open_store(spark, state, "state")
    _load_stocks(
        store,
        *_prepare_source_and_universe(prices, cap_feed, pe_feed, universe_size),
        lengths
    )
    store.commit()
    return STOCKS.read(store)


def backfill_index_table(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
) -> DataFrame:
    """Rebuild the index table from the index rows in the price files.

    Late-arriving files are ordered by trade date, so moving averages follow session order.
    """
    prices, tracked_indices = read_validated_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    store = open_store(spark, state, "state")
    _load_indices(store, PriceSource.of_feed(prices), tracked_indices, lengths)
    store.commit()
    return INDICES.read(store)


def index_change_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Publish daily index changes for the heatmap, pivoted to one column per index.

    If an index has multiple records for a date, their changes are averaged.
    """
    prices, tracked_indices = read_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    matrix = _build_full_matrix(prices, tracked_indices, codes).drop("row_id")
    return publish(output, csv_export("index_pct", matrix.orderBy("trade_date")))


def latest_index_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Publish the text and value for each index card at the top of the market page.

    The output is a single row for the latest session in which any tracked index has a change value.
    """
    prices, tracked_indices = read_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    cards = build_index_cards(_build_full_matrix(prices, tracked_indices, codes), codes)
    return publish(output, csv_export("index_latest", cards))


def sector_volatility_extremes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest session's most and least volatile sectors, by range relative to close.

    Always returns one row, which is all null if no sector has a high-low range in that session.
    """
    prices, tracked_indices = read_feeds(
        spark, data_dir, "price_feed", "tracked_indices"
    )
    bars = index_bars(prices, tracked_indices, "high_price", "low_price", "close_price")
    return publish(output, csv_export("volatility", find_volatility_extremes(bars)))


def refresh_gainers_losers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
) -> DataFrame:
    """Publish the exchange's latest gainers and losers, filtered to securities in the universe.

    Entries are deduplicated, and earlier dates are not retained.
    """
    movers, prices, cap_feed = read_feeds(
        spark, data_dir, "mover_feed", "price_feed", "mcap_feed"
    )
    security_names = get_universe_security_names(prices, cap_feed, universe_size)
    latest_movers = build_mover_list(
        movers, get_latest_file_date(movers), security_names
    )
    return publish(output, csv_export("gainers_losers", latest_movers))


def refresh_new_highs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
) -> DataFrame:
    """Publish the exchange's latest 52-week breakouts, filtered to securities in the universe.

    Despite its name, the output also includes new lows; ``new_status`` distinguishes them.
    """
    breakouts, prices, cap_feed = read_feeds(
        spark, data_dir, "breakout_feed", "price_feed", "mcap_feed"
    )
    security_names = get_universe_security_names(prices, cap_feed, universe_size)
    latest_breakouts = build_breakout_list(
        breakouts, get_latest_file_date(breakouts), security_names
    )
    return publish(output, csv_export("new_highs", latest_breakouts))


def export_stock_history_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every equity's history and valuations as CSV, sorted by market cap descending.

    Returns the rows read back from the export.
    """
    prices, cap_feed, pe_feed = read_feeds(
        spark, data_dir, "price_feed", "mcap_feed", "pe_feed"
    )
    bars = materialize(stock_bars(prices, *BAR_VALUE_COLUMNS).drop("row_id"))
    offsets = broadcast_if_small(
        _compute_symbol_offsets(bars, newest_valuations(cap_feed, pe_feed))
    )
    history = bars.join(offsets, "symbol").select(
        *STOCKS.columns, "rows_before", "total_rows"
    )
    num_files = estimate_sort_tasks(prices)
    export = build_ordered_export(
        "stock_history", history, "trade_date", placed=True, files=num_files
    )
    return restore_export_column_names(publish(output, export))


def _compute_symbol_offsets(bars: DataFrame, valuations: Valuations) -> DataFrame:
    """Return each symbol's valuations and starting row offset in descending market cap order."""
    symbols = with_valuations(
        aggregate_by(bars, ["symbol"], "count(*) AS bars"), valuations
    )
    # Range partitioning reads its input twice, so materialize the joins before sorting.
    return with_row_position(
        materialize(symbols), market_cap_sort_order(), weight="bars"
    ).selectExpr(
        "symbol",
        "adjusted_pe",
        "mcap",
        "row_position - bars AS rows_before",
        "group_size AS total_rows",
    )


def _open_stores(
    spark: SparkSession, state: str | None, output: str | None
) -> tuple[TableStore, TableStore]:
    require_separate_stores(state, output)
    return open_store(spark, state, "state"), open_store(spark, output, "dashboards")


def _prepare_source_and_universe(
    prices: DataFrame, cap_feed: DataFrame, pe_feed: DataFrame, universe_size: int
) -> tuple[PriceSource, DataFrame]:
    source, universe = run_concurrently(
        prices.sparkSession,
        lambda: PriceSource.of_feed(prices),
        lambda: build_universe(newest_valuations(cap_feed, pe_feed), universe_size),
    )
    return source, universe


def _rebuild_and_publish(
    source: PriceSource,
    feeds: AuxiliaryFeeds,
    universe: DataFrame,
    state_store: TableStore,
    output_store: TableStore,
    lengths: Sequence[int],
    codes: Sequence[str],
) -> DataFrame:
    """Rebuild all state tables, publish the dashboard tables and return an output summary."""

    def load_index_tables() -> None:
        index_source = replace(source, lines=materialize(source.lines.filter(IS_INDEX)))
        run_concurrently(
            state_store.spark,
            lambda: _load_indices(state_store, index_source, feeds.tracked, lengths),
            lambda: _load_matrix(state_store, index_source, feeds.tracked, codes),
        )

    *_, mover_date, breakout_date = run_concurrently(
        state_store.spark,
        lambda: _load_stocks(state_store, source, universe, lengths),
        load_index_tables,
        lambda: output_store.stage(
            Write("row_counts", row_counts(source.lines, feeds, False))
        ),
        lambda: get_latest_file_date(feeds.movers),
        lambda: get_latest_file_date(feeds.breakouts),
    )
    publish_dashboards(state_store, output_store, feeds, mover_date, breakout_date)
    state_store.commit()
    return describe_outputs(output_store)


def _load_stocks(
    state: TableStore, source: PriceSource, universe: DataFrame, lengths: Sequence[int]
) -> None:
    bars = stock_bars(source.lines, *BAR_VALUE_COLUMNS, symbols=universe).join(
        universe, "symbol"
    )
    STOCKS.load(state, bars, source.revision, lengths)
    WatermarkLedger(state, STOCKS.table).record_rebuild(source)


def _load_indices(
    state: TableStore,
    source: PriceSource,
    tracked_indices: DataFrame,
    lengths: Sequence[int],
) -> None:
    INDICES.load(
        state,
        index_bars(source.lines, tracked_indices, *PRICE_COLUMNS),
        source.revision,
        lengths,
    )
    WatermarkLedger(state, INDICES.table).record_rebuild(source)


def _load_matrix(
    state: TableStore,
    source: PriceSource,
    tracked_indices: DataFrame,
    codes: Sequence[str],
) -> None:
    MATRIX.load(
        state, _build_full_matrix(source.lines, tracked_indices, codes), source.revision
    )
    WatermarkLedger(state, MATRIX.table).record_rebuild(source)


def _build_full_matrix(
    prices: DataFrame, tracked_indices: DataFrame, codes: Sequence[str]
) -> DataFrame:
    warn_on_missing_codes(tracked_indices, codes)
    return build_change_matrix(
        parse_index_prices(index_lines(prices, tracked_indices)), codes
    )
