"""Streaming jobs that maintain full-history tables and use those tables as their state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from afterbell.functions.text import trimmed
from afterbell.operators.bars import (
    IS_FLAGGED_STOCK,
    IS_INDEX,
    exported_bars,
    index_bars,
    index_lines,
    stock_bars,
)
from afterbell.operators.breadth import count_advances_declines
from afterbell.operators.cleaning import (
    IS_EQUITY,
    with_file_date,
    keep_latest_per_key,
    clean_key_column,
    cast_exprs,
)
from afterbell.operators.index_tables import (
    build_latest_delivery_matrix,
    parse_index_prices,
    get_tracked_codes,
)
from afterbell.operators.lists import get_known_security_names
from afterbell.operators.upsert import FEED_REVISION
from afterbell.operators.valuations import with_valuations_as_of
from afterbell.plans.updates import (
    get_last_processed_day,
    get_incoming_bars,
    open_state,
)
from afterbell.runtime import run_concurrently, materialize, prepare_lookup
from afterbell.schemas import BAR_VALUE_COLUMNS, DAILY_PRICE_COLUMNS, PRICE_COLUMNS
from afterbell.sinks.dashboard_files import (
    read_headline_metrics,
    publish_dashboards,
    outputs_are_current,
)
from afterbell.sinks.history import (
    INDICES,
    MATRIX,
    STOCKS,
    STATE_TABLES,
    build_monthly_write,
)
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import TableStore, Write, open_store, require_separate_stores
from afterbell.sources import archives, csv_reports
from afterbell.sources.feeds import (
    read_validated_feeds,
    read_feed,
    read_auxiliary_feeds,
    stream_feed,
)
from afterbell.sources.prices import PriceSource
from afterbell.streaming.batches import (
    collect_trade_dates,
    read_or_empty,
    read_rows_for_dates,
    build_upsert,
    run_until_caught_up,
)

_LINE_KEYS = ("row_id", "file_name", "series", "symbol")


def stream_daily_updates(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each micro-batch of the price stream into the stock table, including late data.

    Each row is enriched with valuations as of its trade date. The dates are recorded as processed,
    so a daily run on the same state only catches up the other tables.
    """
    initial_store = open_state(spark, data_dir, state, STOCKS)
    market_caps, pe_ratios = read_validated_feeds(
        spark, data_dir, "mcap_feed", "pe_feed"
    )

    def process_batch(store: TableStore, lines: DataFrame, _: int) -> None:
        batch = PriceSource.of_feed(lines)
        _upsert_stocks(store, batch, STOCKS.keys(store), market_caps, pe_ratios)
        WatermarkLedger(store, STOCKS.table).record_batch(STOCKS.table, batch)

    stream = _read_price_stream(spark, data_dir, files_per_batch)
    return STOCKS.read(
        run_until_caught_up(initial_store, STOCKS.table, stream, process_batch)
    )


def stream_all_outputs(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream prices and publish all seven dashboard tables together after each micro-batch.

    Every tracked index gets a column, including indices added later. The lists cover the latest
    processed date. Returns one headline metric per name and date, read from the published CSV.
    """
    require_separate_stores(state, output)
    feeds = read_auxiliary_feeds(spark, data_dir)
    initial_store = open_state(
        spark, data_dir, state, *STATE_TABLES, codes=get_tracked_codes(feeds.tracked)
    )
    output = open_store(spark, output, "dashboards").root

    def publish(store: TableStore) -> None:
        day = get_last_processed_day(store)
        publish_dashboards(store, TableStore(spark, output), feeds, day, day)

    def update_state(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        symbols = materialize(STOCKS.keys(store))
        lines = _materialize_batch(batch_df, symbols)
        batch = PriceSource.of_feed(lines)
        run_concurrently(
            spark,
            lambda: _upsert_stocks(store, batch, symbols, feeds.caps, feeds.ratios),
            lambda: _upsert_index_tables(store, lines, feeds.tracked, batch_id),
        )
        for state_table in STATE_TABLES:
            WatermarkLedger(store, state_table.table).record_batch("dashboards", batch)

    def process_batch(store: TableStore, lines: DataFrame, batch_id: int) -> None:
        update_state(store, lines, batch_id)
        publish(store)

    stream = _read_price_stream(spark, data_dir, files_per_batch)
    final_store = run_until_caught_up(
        initial_store, "dashboards", stream, process_batch
    )
    if not outputs_are_current(TableStore(spark, output), final_store):
        publish(final_store)
    return read_headline_metrics(TableStore(spark, output))


def stream_advance_decline(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain advance/decline counts per trade date from the price stream.

    Each micro-batch appends its bars to the ``stock_moves`` log and recomputes only the affected
    dates from the latest bar per stock, so a correction replaces the earlier line's contribution.
    """

    def process_batch(store: TableStore, lines: DataFrame, batch_id: int) -> None:
        bars = materialize(stock_bars(lines, "close_price", "prev_cl_pr"))
        latest_bars = bars
        if "stock_moves" in store.tables:
            existing_bars = read_rows_for_dates(
                store, "stock_moves", collect_trade_dates(bars)
            )
            latest_bars = keep_latest_per_key(
                existing_bars.unionByName(bars), ["symbol", "trade_date"]
            )
        store.stage(
            build_monthly_write("stock_moves", bars, "symbol", "append"),
            build_upsert(
                store,
                "advance_decline",
                count_advances_declines(latest_bars),
                ["trade_date"],
                batch_id,
            ),
        )

    stream = (
        stream_feed(spark, data_dir, "price_feed", files_per_batch)
        .filter(IS_EQUITY)
        .select(*_LINE_KEYS, "close_price", "prev_cl_pr")
    )
    store = run_until_caught_up(
        open_store(spark, state, "breadth"), "advance_decline", stream, process_batch
    )
    counts = count_advances_declines(stock_bars(stream, "close_price", "prev_cl_pr"))
    return read_or_empty(store, "advance_decline", like=counts)


def stream_breakout_alerts(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit deduplicated alerts for stored stocks that reach a 52-week high or low."""
    stored_stocks = read_feed(spark, data_dir, "stored_stocks")
    known_securities = get_known_security_names(
        exported_bars(stored_stocks, "symbol", "security")
    )

    def process_batch(store: TableStore, batch_df: DataFrame, _: int) -> None:
        alerts = batch_df.distinct().join(known_securities, "security", "left_semi")
        if "breakout_alerts" in store.tables:
            existing_alerts = read_rows_for_dates(
                store, "breakout_alerts", collect_trade_dates(batch_df)
            )
            alerts = alerts.join(existing_alerts, alerts.columns, "left_anti")
        store.stage(
            build_monthly_write("breakout_alerts", alerts, "security", "append")
        )

    breakouts = stream_feed(spark, data_dir, "breakout_feed", files_per_batch)
    stream = with_file_date(
        clean_key_column(breakouts.filter("new_status IN ('H', 'L')"), "security")
    ).select("trade_date", "security", "new_status")
    store = run_until_caught_up(
        open_store(spark, state, "alerts"), "breakout_alerts", stream, process_batch
    )
    alerts = read_or_empty(store, "breakout_alerts", like=stream)
    return alerts.withColumnRenamed("trade_date", "report_date")


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest price lines from incoming archives exactly once.

    Unreadable archives and malformed lines go to ``archive_prices_quarantine``.
    """

    def process_batch(store: TableStore, batch_df: DataFrame, _: int) -> None:
        members = materialize(batch_df)
        store.stage(
            Write("archive_prices", _parse_raw_prices(members), "append"),
            Write(
                "archive_prices_quarantine",
                archives.get_quarantine_records(members),
                "append",
            ),
        )

    stream = archives.unpack_archives(
        stream_feed(spark, data_dir, "zip_files", files_per_batch)
    )
    store = run_until_caught_up(
        open_store(spark, state, "archives"), "archive_prices", stream, process_batch
    )
    return read_or_empty(store, "archive_prices", like=_parse_raw_prices(stream))


def _read_price_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    prices = stream_feed(spark, data_dir, "price_feed", files_per_batch)
    return prices.select(*_LINE_KEYS, "received_at", "ind_sec", *BAR_VALUE_COLUMNS)


def _materialize_batch(lines: DataFrame, symbols: DataFrame) -> DataFrame:
    """Materialize a micro-batch to avoid rescanning all of its rows and columns on each use.

    Only index lines and bars for ``symbols`` retain all values. Other rows are only counted for
    the ledger, so they retain just ``row_id`` and ``file_name``. Materialization is skipped if
    ``symbols`` is too large to broadcast, since it would copy the entire batch.
    """
    symbol_lookup = prepare_lookup(symbols.selectExpr("symbol AS followed"))
    if not symbol_lookup.is_broadcast:
        return lines
    join_condition = expr(
        f"followed = {trimmed('symbol')} AND {IS_FLAGGED_STOCK} AND {IS_EQUITY}"
    )
    flagged_lines = lines.join(symbol_lookup.rows, join_condition, "left").selectExpr(
        "*", f"followed IS NOT NULL OR ({IS_INDEX}) AS is_needed"
    )
    ledger_columns = ("row_id", "file_name")
    value_exprs = (
        f"if(is_needed, {c}, NULL) AS {c}"
        for c in lines.columns
        if c not in ledger_columns
    )
    return materialize(flagged_lines.selectExpr(*ledger_columns, *value_exprs))


def _upsert_stocks(
    store: TableStore,
    batch: PriceSource,
    symbols: DataFrame,
    market_caps: DataFrame,
    pe_ratios: DataFrame,
) -> None:
    add_valuations = partial(
        with_valuations_as_of, days=batch.marks, cap_feed=market_caps, pe_feed=pe_ratios
    )
    STOCKS.upsert(
        store,
        get_incoming_bars(batch.lines, symbols),
        FEED_REVISION,
        batch.marks,
        add_valuations,
    )


def _upsert_index_tables(
    store: TableStore, lines: DataFrame, tracked_indices: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch's index bars and rebuild the matrix rows for the affected dates.

    A delivery may span micro-batches, so the rows are built from a log of all tracked index lines.
    """
    lines = materialize(lines.filter(IS_INDEX))
    INDICES.upsert(
        store, index_bars(lines, tracked_indices, *PRICE_COLUMNS), FEED_REVISION
    )
    updates = parse_index_prices(index_lines(lines, tracked_indices))
    store.stage(build_monthly_write("index_lines", updates, "code", "append"))
    matrix = build_latest_delivery_matrix(
        read_rows_for_dates(store, "index_lines", collect_trade_dates(updates)),
        MATRIX.codes(store),
    )
    MATRIX.upsert(store, matrix, f"array_append({FEED_REVISION}, {batch_id}L)")


def _parse_raw_prices(members: DataFrame) -> DataFrame:
    return csv_reports.filter_valid_lines(
        archives.parse_price_lines(with_file_date(members))
    ).selectExpr(
        "file_id",
        "member_no",
        "line_no",
        "trade_date",
        *cast_exprs("series", "symbol", "security", *DAILY_PRICE_COLUMNS),
    )
