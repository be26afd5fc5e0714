"""Steps shared by the jobs that build and maintain the state tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import INDEX_CODES
from afterbell.operators.bars import (
    IS_FLAGGED_STOCK,
    exported_bars,
    index_bars,
    index_lines,
    stock_bars,
    with_index_details,
)
from afterbell.operators.cleaning import DateFilter
from afterbell.operators.index_tables import (
    build_change_matrix,
    build_latest_delivery_matrix,
    parse_index_prices,
    warn_on_missing_codes,
)
from afterbell.operators.upsert import MIGRATED_REVISION
from afterbell.operators.valuations import Valuations, with_valuations
from afterbell.runtime import run_concurrently, partition_for_windows
from afterbell.schemas import (
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    STOCK_VALUE_COLUMNS,
    AuxiliaryFeeds,
)
from afterbell.sinks.dashboard_files import (
    describe_outputs,
    publish_dashboards,
    outputs_are_current,
)
from afterbell.sinks.history import (
    INDICES,
    MATRIX,
    STOCKS,
    STATE_TABLES,
    ChangeMatrix,
    PriceHistory,
    SegmentedHistory,
)
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import TableStore, open_store
from afterbell.sources.feeds import read_validated_feeds, read_feed
from afterbell.sources.prices import PriceSource


def open_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None,
    *required_tables: PriceHistory | ChangeMatrix,
    codes: Sequence[str] = INDEX_CODES,
) -> TableStore:
    """Open the state store, bootstrapping any missing ``required_tables`` from the legacy exports.

    If the change matrix is required, add any missing columns for ``codes``.
    """
    state = open_store(spark, state_dir, "state")
    loaders = {
        STOCKS: partial(_migrate_stocks, state, data_dir),
        INDICES: partial(_migrate_indices, state, data_dir),
        MATRIX: partial(_migrate_matrix, state, data_dir, codes),
    }
    migrations = [
        loaders[spec] for spec in required_tables if spec.table not in state.tables
    ]
    if MATRIX in required_tables and MATRIX.table in state.tables:
        migrations.append(partial(_add_matrix_columns, state, data_dir, codes))
    run_concurrently(spark, *migrations)
    if state.has_changes:
        state.commit()
    return state


def open_feed_and_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None,
    *required_tables: PriceHistory | ChangeMatrix,
    codes: Sequence[str] = INDEX_CODES,
) -> tuple[PriceSource, TableStore]:
    """Open the price feed and the state store that it updates."""
    source, state = run_concurrently(
        spark,
        lambda: PriceSource.of_feed(
            *read_validated_feeds(spark, data_dir, "price_feed")
        ),
        lambda: open_state(spark, data_dir, state_dir, *required_tables, codes=codes),
    )
    return source, state


def get_next_unprocessed_day(
    state: TableStore, history: PriceHistory, source: PriceSource
) -> date | None:
    """Return the first source day after the last day stored in or processed for ``history``."""
    if (last_stored_day := history.last_day(state)) is None:
        return None
    last_processed_day = max(
        last_stored_day, WatermarkLedger(state, history.table).last_day()
    )
    return min((day for day in source.marks if day > last_processed_day), default=None)


def get_last_processed_day(state: TableStore) -> date | None:
    """Return the latest day applied to any state table."""
    days = (
        day
        for spec in STATE_TABLES
        for day in WatermarkLedger(state, spec.table).applied_days()
    )
    return max(days, default=None)


def get_incoming_bars(
    prices: DataFrame, symbols: DataFrame, days: DateFilter = None
) -> DataFrame:
    """Return the bars eligible for upsert: those flagged as stocks and listed in ``symbols``."""
    return stock_bars(
        prices.filter(IS_FLAGGED_STOCK), *BAR_VALUE_COLUMNS, days=days, symbols=symbols
    )


def update_stocks(
    state: TableStore,
    source: PriceSource,
    end_date: date | None,
    enrich: Callable[[DataFrame], DataFrame],
    history: SegmentedHistory = STOCKS,
) -> None:
    """Stage an upsert of the stored symbols' bars for pending days. New symbols are never added."""
    ledger = WatermarkLedger(state, history.table)
    if days := ledger.pending_days(source, end_date):
        bars = get_incoming_bars(source.lines, history.keys(state), days)
        history.upsert(state, enrich(bars), source.revision, days)
        ledger.record(source, days)


def update_indices(
    state: TableStore,
    source: PriceSource,
    end_date: date | None,
    tracked_indices: DataFrame,
) -> None:
    """Stage an upsert of the tracked indices' bars for pending days."""
    ledger = WatermarkLedger(state, INDICES.table)
    if days := ledger.pending_days(source, end_date):
        bars = index_bars(source.lines, tracked_indices, *PRICE_COLUMNS, days=days)
        INDICES.upsert(state, bars, source.revision)
        ledger.record(source, days)


def update_matrix(
    state: TableStore,
    source: PriceSource,
    end_date: date | None,
    tracked_indices: DataFrame,
) -> None:
    """Stage an upsert of the change matrix rows for pending days."""
    ledger = WatermarkLedger(state, MATRIX.table)
    if days := ledger.pending_days(source, end_date):
        index_prices = parse_index_prices(
            index_lines(source.lines, tracked_indices, days)
        )
        MATRIX.upsert(
            state,
            build_latest_delivery_matrix(index_prices, MATRIX.codes(state)),
            source.revision,
        )
        ledger.record(source, days)


def apply_and_publish(
    state: TableStore,
    outputs: TableStore,
    source: PriceSource,
    feeds: AuxiliaryFeeds,
    get_valuations: Callable[[date], Valuations],
    run_day: date | None,
) -> DataFrame:
    """Update all state tables up to ``run_day``, publish the dashboard tables and return a summary.

    Without ``run_day``, lagging tables (e.g. after a stocks-only catch-up or stream) are advanced
    to the latest day that any table has processed. The state is committed last, so if a run fails
    after publishing, the retry selects the same day and publishes the same tables.
    """
    last_processed_day = get_last_processed_day(state)
    if run_day and last_processed_day and run_day < last_processed_day:
        raise ValueError(
            f"The state is past {run_day}; its tables would disagree with the lists"
        )
    target_day = run_day or last_processed_day
    run_concurrently(
        state.spark,
        lambda: update_stocks(
            state,
            source,
            target_day,
            lambda bars: with_valuations(bars, get_valuations(target_day)),
        ),
        lambda: update_indices(state, source, target_day, feeds.tracked),
        lambda: update_matrix(state, source, target_day, feeds.tracked),
    )
    if run_day or not outputs_are_current(outputs, state):
        publish_dashboards(
            state, outputs, feeds, mover_day=target_day, breakout_day=target_day
        )
    state.commit()
    return describe_outputs(outputs)


def _migrate_stocks(state: TableStore, data_dir: str) -> None:
    (export,) = read_validated_feeds(state.spark, data_dir, "stored_stocks")
    bars = exported_bars(export, "symbol", *STOCK_VALUE_COLUMNS)
    STOCKS.load(state, partition_for_windows(bars, "symbol", export), MIGRATED_REVISION)


def _migrate_indices(state: TableStore, data_dir: str) -> None:
    (export,) = read_validated_feeds(state.spark, data_dir, "stored_indices")
    INDICES.load(
        state, exported_bars(export, "security", *PRICE_COLUMNS), MIGRATED_REVISION
    )


def _migrate_matrix(state: TableStore, data_dir: str, codes: Sequence[str]) -> None:
    export, tracked_indices = read_validated_feeds(
        state.spark, data_dir, "stored_indices", "tracked_indices"
    )
    bars = exported_bars(export, "security", "close_price", "prev_cl_pr")
    MATRIX.load(
        state,
        build_change_matrix(with_index_details(bars, tracked_indices), codes),
        MIGRATED_REVISION,
    )
    warn_on_missing_codes(tracked_indices, codes)


def _add_matrix_columns(state: TableStore, data_dir: str, codes: Sequence[str]) -> None:
    MATRIX.widen(state, codes)
    warn_on_missing_codes(
        read_feed(state.spark, data_dir, "tracked_indices"), MATRIX.codes(state)
    )
