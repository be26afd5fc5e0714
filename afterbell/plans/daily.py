"""Daily incremental updates of the state from the price feed.

The state is a table store, built by a backfill or bootstrapped on first use from a previous
installation's exports. A run processes the *run day* (by default the next unprocessed day)
along with any data redelivered for earlier days. Runs are idempotent, and an interrupted run
leaves the previous state intact.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import INDEX_CODES, UNIVERSE_SIZE
from afterbell.operators.bars import stock_bars
from afterbell.operators.upsert import prepare_for_merge, merge
from afterbell.operators.valuations import (
    select_top_by_market_cap,
    get_latest_market_caps,
    newest_valuations,
    with_valuations,
    with_valuations_as_of,
)
from afterbell.plans.updates import (
    apply_and_publish,
    get_last_processed_day,
    get_next_unprocessed_day,
    open_feed_and_state,
    update_indices,
    update_matrix,
    update_stocks,
)
from afterbell.runtime import broadcast_if_small, run_concurrently, materialize
from afterbell.schemas import BAR_VALUE_COLUMNS
from afterbell.sinks.dashboard_files import build_ordered_export
from afterbell.sinks.history import INDICES, MATRIX, STOCKS, STATE_TABLES
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import Write, open_store, require_separate_stores
from afterbell.sources.feeds import read_validated_feeds, read_auxiliary_feeds

RETIRED_STOCKS_TABLE = "retired_stocks"


def daily_update_all_outputs(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
    run_day: date | None = None,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Apply one trading day to all state tables and atomically publish the dashboard files.

    Returns the row count and last date of each table, as read back from its files.
    """
    require_separate_stores(state, output)
    source, store = open_feed_and_state(
        spark, data_dir, state, *STATE_TABLES, codes=codes
    )
    output_store = open_store(spark, output, "dashboards")
    if run_day is None and (
        next_day := get_next_unprocessed_day(store, STOCKS, source)
    ):
        run_day = max(next_day, get_last_processed_day(store) or next_day)
    feeds = read_auxiliary_feeds(spark, data_dir)
    get_valuations = partial(newest_valuations, feeds.caps, feeds.ratios)
    return apply_and_publish(
        store, output_store, source, feeds, get_valuations, run_day
    )


def daily_stock_upsert(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Upsert one trading day into the stock table without changing the universe.

    Incoming rows use valuations as of the run day. Returns the full table, with the
    ``origin`` of each row.
    """
    source, store = open_feed_and_state(spark, data_dir, state, STOCKS)
    caps, pe_ratios = read_validated_feeds(spark, data_dir, "mcap_feed", "pe_feed")
    run_day = run_day or get_next_unprocessed_day(store, STOCKS, source)
    valuations = newest_valuations(caps, pe_ratios, up_to=run_day)
    update_stocks(
        store, source, run_day, lambda bars: with_valuations(bars, valuations)
    )
    store.commit()
    return STOCKS.read(store, "origin")


def daily_index_upsert(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Upsert one trading day into the index table and export a sorted CSV to the same store.

    An index missing from a redelivered day keeps its existing row. Returns the export, with
    ``row_position`` ordered by index and date.
    """
    source, store = open_feed_and_state(spark, data_dir, state, INDICES)
    (tracked_indices,) = read_validated_feeds(spark, data_dir, "tracked_indices")
    update_indices(
        store,
        source,
        run_day or get_next_unprocessed_day(store, INDICES, source),
        tracked_indices,
    )
    export = build_ordered_export(
        "indices_csv", INDICES.read(store, "origin"), "security", "trade_date"
    )
    store.publish(export)
    return store.read(export.table)


def daily_matrix_upsert(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Upsert all new price files into the stored matrix of index changes.

    The latest file for a date overwrites the entire row, so indices missing from it become null.
    """
    source, store = open_feed_and_state(spark, data_dir, state, MATRIX, codes=codes)
    (tracked_indices,) = read_validated_feeds(spark, data_dir, "tracked_indices")
    update_matrix(store, source, date.max, tracked_indices)
    store.commit()
    return MATRIX.read(store, "origin")


def catch_up_after_outage(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    days_per_step: int = 366,
) -> DataFrame:
    """Upsert all pending days into the stock table, equivalent to one daily run per missed day.

    Each day uses valuations as of its own date. Progress is committed every
    ``days_per_step`` trading days, and a restart resumes from the last commit.
    """
    source, store = open_feed_and_state(spark, data_dir, state, STOCKS)
    caps, pe_ratios = read_validated_feeds(spark, data_dir, "mcap_feed", "pe_feed")
    pending_days = WatermarkLedger(store, STOCKS.table).pending_days(source)
    for batch_days in batched(pending_days, days_per_step):
        add_valuations = partial(
            with_valuations_as_of, days=batch_days, cap_feed=caps, pe_feed=pe_ratios
        )
        update_stocks(store, source, batch_days[-1], add_valuations)
        store.commit()
    return STOCKS.read(store)


def rebalance_stored_universe(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    universe_size: int = UNIVERSE_SIZE,
) -> DataFrame:
    """Rebalance the stock table to the current top equities by market cap, preserving history.

    Loads all feed bars for the members, with valuations as of each bar's date. Removed stocks are
    archived unchanged in ``retired_stocks`` and restored if they re-enter. Subsequent daily runs
    use the new universe. Returns the union of both tables, with the ``origin`` of each row.
    """
    source, store = open_feed_and_state(spark, data_dir, state, STOCKS)
    caps, pe_ratios = read_validated_feeds(spark, data_dir, "mcap_feed", "pe_feed")
    universe = materialize(
        select_top_by_market_cap(get_latest_market_caps(caps), universe_size).select(
            "symbol"
        )
    )
    history = store.read(STOCKS.table)
    if RETIRED_STOCKS_TABLE in store.tables:
        # A later backfill may have already restored some retired rows, so avoid duplicating them.
        retired = store.read(RETIRED_STOCKS_TABLE).join(
            history, ["trade_date", "symbol"], "left_anti"
        )
        history = history.unionByName(retired, allowMissingColumns=True).select(
            history.columns
        )
    members = broadcast_if_small(universe)
    member_history = STOCKS.versions(history.join(members, "symbol", "left_semi"))
    rows_to_retire = history.join(members, "symbol", "left_anti").select(
        history.columns
    )
    bars = stock_bars(source.lines, *BAR_VALUE_COLUMNS, symbols=universe)
    enriched_bars = with_valuations_as_of(bars, source.marks, caps, pe_ratios)
    merged = merge(
        member_history,
        prepare_for_merge(enriched_bars, STOCKS.columns, source.revision),
        ["symbol"],
    )
    run_concurrently(
        spark,
        partial(STOCKS.replace, store, merged, STOCKS.lengths(store)),
        partial(store.stage, Write(RETIRED_STOCKS_TABLE, rows_to_retire)),
    )
    STOCKS.admit(store, universe)
    WatermarkLedger(store, STOCKS.table).record(source, source.marks)
    store.commit()
    retired_history = store.read(RETIRED_STOCKS_TABLE).selectExpr(
        "* EXCEPT (origin, revision)", "'retired' AS origin"
    )
    return STOCKS.read(store, "origin").union(retired_history)
