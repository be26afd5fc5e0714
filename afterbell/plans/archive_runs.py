"""Jobs that ingest the exchange's daily ZIP archives."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.defaults import INDEX_CODES, LOOKBACK_DAYS
from afterbell.functions.csv_text import data_line_count
from afterbell.functions.dates import (
    canonical_price_file_name,
    date_literal,
    parse_file_date,
    is_in_dates,
)
from afterbell.functions.text import matching_prefix
from afterbell.operators.bars import stock_histories
from afterbell.operators.cleaning import FILE_DAY, aggregate_by
from afterbell.operators.sessions import collect_session_dates
from afterbell.operators.upsert import ARCHIVE_FILE_ID, ARCHIVE_REVISION, FEED_REVISION
from afterbell.plans.updates import (
    apply_and_publish,
    get_last_processed_day,
    open_state,
    update_stocks,
)
from afterbell.runtime import run_concurrently, materialize
from afterbell.schemas import BAR_VALUE_COLUMNS, PRICE_REPORT
from afterbell.sinks.history import STATE_TABLES, SegmentedHistory
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import (
    TableStore,
    Write,
    cluster_for_write,
    open_store,
    require_separate_stores,
)
from afterbell.sources import archives, landed
from afterbell.sources.feeds import read_validated_feeds
from afterbell.sources.folders import ARCHIVES_TABLE, discover_new_files
from afterbell.sources.prices import PriceSource
from afterbell.sources.report_feeds import build_auxiliary_feeds, valuations_in

MEMBERS_TABLE = "archive_members"
QUARANTINE_TABLE = "archive_members_quarantine"
RECEIPTS_TABLE = "archives_received"
ALL_PRICES = SegmentedHistory("prices", "symbol", BAR_VALUE_COLUMNS)


def unpack_report_archives(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Unpack newly landed archives, storing reports by type and quarantining corrupt ones.

    Returns one row for each extracted member and for each unreadable archive.
    """
    store = open_store(spark, state, "archives")
    _unpack_new_archives(store, data_dir, landing)
    store.commit()
    chunks = store.read(MEMBERS_TABLE).selectExpr(
        "file_id",
        "member_no",
        "'ok' AS status",
        "feed",
        "file_name AS member_name",
        "saved_name",
        f"{FILE_DAY} AS report_date",
        "data_lines",
    )
    valid_members = aggregate_by(
        chunks, chunks.columns[:-1], "sum(data_lines) AS data_lines"
    )
    unreadable_archives = (
        store.read(QUARANTINE_TABLE)
        .filter(f"reason = '{archives.UNREADABLE_REASON}'")
        .selectExpr("file_id", "0 AS member_no", "'unreadable' AS status")
    )
    return valid_members.unionByName(unreadable_archives, allowMissingColumns=True)


def upsert_prices_from_archives(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert prices from the archives into the stored history of all equities.

    The first run loads the history from the price feed. Returns the rows sourced from archives.
    """
    store = open_store(spark, state, "prices")

    def bootstrap_history() -> None:
        if ALL_PRICES.table not in store.tables:
            (prices,) = read_validated_feeds(spark, data_dir, "price_feed")
            ALL_PRICES.load(
                store,
                stock_histories(prices, *BAR_VALUE_COLUMNS, wide=True),
                FEED_REVISION,
            )

    def ingest_archives() -> PriceSource:
        _unpack_new_archives(store, data_dir, landing)
        return PriceSource.of_members(store.read(MEMBERS_TABLE))

    _, source = run_concurrently(spark, bootstrap_history, ingest_archives)
    update_stocks(store, source, date.max, enrich=lambda bars: bars, history=ALL_PRICES)
    store.commit()
    # The date filter only enables data skipping; the revision determines which rows are returned.
    archive_date_filter = is_in_dates(
        "trade_date", WatermarkLedger(store, ALL_PRICES.table).applied_days()
    )
    return (
        ALL_PRICES.read(store, "origin", f"{ARCHIVE_FILE_ID} AS file_id")
        .filter(f"{archive_date_filter} AND file_id IS NOT NULL")
        .selectExpr(
            "trade_date", "symbol", "file_id", "* EXCEPT (trade_date, symbol, file_id)"
        )
    )


def daily_run_from_archives(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
    landing: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    codes: Sequence[str] = INDEX_CODES,
) -> DataFrame:
    """Run the end-of-day pipeline: unpack new archives, update state and publish all seven tables.

    The run date is the latest weekday whose archive has a valid price report. A standalone price
    file sets it only if no archive is dated on or after the last processed date, or if ``as_of``
    is given, in which case the run date must be within ``lookback_days`` of ``as_of``. Earlier
    dates with new or restated data are applied in the same run. Prices, each directory's latest
    valuations and the run date's lists are read from both archives and standalone files.
    Returns each table's row count and latest date, along with the run date.
    """
    require_separate_stores(state, output)
    store = open_state(spark, data_dir, state, *STATE_TABLES, codes=codes)
    landed.ingest_new_files(store, data_dir, landing)
    store.commit()
    reports = landed.read_ingested_reports(store)
    source = PriceSource.of_reports(reports, ARCHIVE_REVISION)
    run_date = _find_latest_trading_day(store, source, as_of, lookback_days)
    feeds = build_auxiliary_feeds(
        reports, *read_validated_feeds(spark, data_dir, "tracked_indices")
    )
    output_store = open_store(spark, output, "dashboards")
    get_valuations = partial(valuations_in, reports)
    summary = apply_and_publish(
        store, output_store, source, feeds, get_valuations, run_date
    )
    return summary.selectExpr("*", f"{date_literal(run_date)} AS run_day")


def _find_latest_trading_day(
    state: TableStore, source: PriceSource, as_of: date | None, lookback_days: int
) -> date | None:
    """Return the latest eligible weekday with prices, on or after the last processed date."""
    last_processed = get_last_processed_day(state) or date.min
    candidates = {
        day for day in source.marks if day >= last_processed and day.weekday() < 5
    }
    if as_of is not None:
        return max(
            (day for day in candidates if 0 <= (as_of - day).days < lookback_days),
            default=None,
        )
    archive_reports = landed.filter_by_report_type(
        landed.read_ingested_reports(state), PRICE_REPORT
    ).filter(f"source = '{ARCHIVES_TABLE}'")
    return max(
        candidates.intersection(collect_session_dates(archive_reports)) or candidates,
        default=None,
    )


def _unpack_new_archives(store: TableStore, data_dir: str, landing: str | None) -> None:
    """Stage the reports, quarantine records and receipts for archives not yet ingested."""
    ingested = store.read(RECEIPTS_TABLE) if RECEIPTS_TABLE in store.tables else None
    new_archives = discover_new_files(
        store.spark, data_dir, ARCHIVES_TABLE, landing, ingested
    )
    if ingested is not None and new_archives.receipts.isEmpty():
        return
    members = materialize(archives.unpack_archives(new_archives.files))
    saved_name = f"if(feed = 'pd', {canonical_price_file_name('file_name')}, file_name)"
    reports = (
        members.filter("failure IS NULL")
        .selectExpr(
            "*", f"{matching_prefix('file_name', *archives.MEMBER_PREFIXES)} AS feed"
        )
        .selectExpr(
            "* EXCEPT (failure)",
            f"{saved_name} AS saved_name",
            f"{data_line_count('body')} AS data_lines",
            f"{parse_file_date('file_name')} AS {FILE_DAY}",
        )
    )
    clustered_reports = cluster_for_write(reports, "feed", then_by=FILE_DAY)
    store.stage(
        Write(MEMBERS_TABLE, clustered_reports, "append", "feed", then_by=FILE_DAY),
        Write(QUARANTINE_TABLE, archives.get_quarantine_records(members), "append"),
        Write(RECEIPTS_TABLE, new_archives.receipts, "append"),
    )
