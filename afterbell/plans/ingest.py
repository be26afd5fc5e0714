"""Load landed CSV files and raw feeds into typed tables, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.dates import (
    parse_file_date,
    has_four_digit_year,
    format_report_date,
)
from afterbell.functions.text import trimmed
from afterbell.operators.bars import (
    IS_FLAGGED_STOCK,
    filter_equities,
    exported_bars,
    exported_lines,
)
from afterbell.operators.cleaning import (
    with_file_date,
    with_column_evaluated_once,
    keep_latest_per_key,
    clean_key_column,
    aggregate_by,
    cast_exprs,
)
from afterbell.operators.files import (
    classify_files,
    select_latest_per_folder,
    select_snapshot_files,
)
from afterbell.operators.short_sales import (
    validate_short_sales,
    aggregate_daily_short_sales,
)
from afterbell.runtime import broadcast_if_small, materialize, spread
from afterbell.schemas import (
    BREAKOUT_REPORT,
    DAILY_PRICE_COLUMNS,
    MARKET_CAP_REPORT,
    MOVER_REPORT,
    PE_REPORT,
    PRICE_REPORT,
    REPORTS,
    SHORT_SALE_REPORT,
    STOCK_VALUE_COLUMNS,
    ReportSpec,
)
from afterbell.sinks.history import MONTH_COLUMN, build_monthly_write
from afterbell.sinks.store import Write, publish
from afterbell.sources import csv_reports
from afterbell.sources.feeds import read_feed
from afterbell.sources.folders import read_csv_files


def ingest_price_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Parse the landed price files line by line, matching their columns by header name.

    Reads from ``csv_files`` or the ``landing`` folder. Undated or invalid files and
    malformed lines are written to ``price_lines_quarantine`` with a rejection reason.
    """
    files_with_headers = _read_files_with_headers(
        spark, data_dir, landing, PRICE_REPORT
    )
    files = csv_reports.validate_files(
        files_with_headers, PRICE_REPORT, check_quotes=False
    )
    files = with_column_evaluated_once(
        files, "trade_date", parse_file_date("file_name")
    )
    lines = csv_reports.materialize_lines(
        csv_reports.parse_report_lines(files, PRICE_REPORT),
        "trade_date",
        *cast_exprs(*PRICE_REPORT.columns),
    )
    valid_lines = csv_reports.filter_valid_lines(lines).drop("file_name")
    quarantine = csv_reports.get_malformed_records(lines)
    return publish(
        output,
        Write("price_lines", valid_lines),
        Write("price_lines_quarantine", quarantine),
    )


def read_latest_price_day(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Parse only the latest price file per drop folder, for a quick view of current prices.

    If a date has file names with both two- and four-digit years, the four-digit one is used.
    """
    files = classify_files(
        read_csv_files(spark, data_dir, landing, PRICE_REPORT), PRICE_REPORT.prefix
    )
    latest_files = select_latest_per_folder(files, has_four_digit_year("file_name"))
    return csv_reports.read_report(latest_files, PRICE_REPORT).selectExpr(
        "folder",
        "line_no",
        "file_id",
        f"{format_report_date('report_date', 'DD-MM-YYYY')} AS date_text",
        *cast_exprs("series", "symbol", "security", *DAILY_PRICE_COLUMNS, "net_trdqty"),
    )


def pick_snapshot_files(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Select the list and valuation files to use for each drop folder and trading day."""
    reports = (MOVER_REPORT, BREAKOUT_REPORT, MARKET_CAP_REPORT, PE_REPORT)
    files = read_csv_files(spark, data_dir, landing)
    return select_snapshot_files(
        files, PRICE_REPORT.prefix, [report.prefix for report in reports]
    )


def load_valuation_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Join the latest market-cap and P/E files in each drop folder on symbol.

    Files whose header lacks a required column are reported in ``valuations_quarantine``.
    """
    raw_files = read_csv_files(spark, data_dir, landing, MARKET_CAP_REPORT, PE_REPORT)
    latest_files = select_latest_per_folder(
        classify_files(raw_files, MARKET_CAP_REPORT.prefix, PE_REPORT.prefix)
    )
    files_with_headers = materialize(csv_reports.with_header(latest_files))
    cap_files = csv_reports.filter_by_report_type(files_with_headers, MARKET_CAP_REPORT)
    pe_files = csv_reports.filter_by_report_type(files_with_headers, PE_REPORT)
    cap_lines = filter_equities(
        csv_reports.filter_valid_lines(
            csv_reports.parse_report_lines(cap_files, MARKET_CAP_REPORT)
        )
    )
    pe_lines = clean_key_column(
        csv_reports.filter_valid_lines(
            csv_reports.parse_report_lines(pe_files, PE_REPORT)
        ),
        "symbol",
    )
    keys = ["folder", "symbol"]
    caps = aggregate_by(
        cap_lines.selectExpr(*keys, "report_date", *cast_exprs("market_cap")),
        keys,
        "max(market_cap) AS mcap",
        "max(report_date) AS mcap_date",
    )
    pe_ratios = aggregate_by(
        pe_lines.selectExpr(*keys, *cast_exprs("adjusted_pe")),
        keys,
        "max(adjusted_pe) AS adjusted_pe",
    )
    pe_dates = aggregate_by(
        classify_files(raw_files, PE_REPORT.prefix),
        ["folder"],
        "max(report_date) AS pe_date",
    )
    valuations = (
        caps.join(pe_ratios, keys, "left")
        .join(broadcast_if_small(pe_dates), "folder", "left")
        .select(*keys, "mcap", "adjusted_pe", "mcap_date", "pe_date")
    )
    quarantine = csv_reports.get_incomplete_files(
        cap_files, MARKET_CAP_REPORT
    ).unionByName(csv_reports.get_incomplete_files(pe_files, PE_REPORT))
    return publish(
        output,
        Write("valuations", valuations),
        Write("valuations_quarantine", quarantine),
    )


def load_list_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load landed mover and breakout files as one row per field to preserve unknown columns."""
    raw_files = read_csv_files(spark, data_dir, landing, MOVER_REPORT, BREAKOUT_REPORT)
    files = classify_files(raw_files, MOVER_REPORT.prefix, BREAKOUT_REPORT.prefix)
    lines = csv_reports.data_lines(csv_reports.with_header(files, underscores=False))
    lines = csv_reports.materialize_lines(
        lines, "feed", "report_date", "header", "fields"
    )
    list_fields = (
        csv_reports.filter_valid_lines(lines)
        .selectExpr("*", "posexplode(header) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS column_no",
            "feed",
            "report_date",
            "column_name",
            "get(fields, place) AS field_value",
        )
    )
    quarantine = csv_reports.get_malformed_records(lines)
    return publish(
        output,
        Write("list_fields", list_fields),
        Write("list_fields_quarantine", quarantine),
    )


def header_layouts(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Summarize the distinct header layouts of each report type to detect schema drift.

    Padding, case and quoting are ignored; column order is significant.
    """
    prefixes = [report.prefix for report in REPORTS.values()]
    files = csv_reports.with_header(
        classify_files(read_csv_files(spark, data_dir, landing), *prefixes)
    )
    return aggregate_by(
        files.selectExpr("*", "array_join(header, ',') AS layout"),
        ["feed", "layout"],
        "count(*) AS files",
        "count(DISTINCT folder) AS folders",
        "min(report_date) AS first_date",
        "max(report_date) AS last_date",
    )


def ingest_short_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Aggregate short-sale volume per stock and day from the feed and landed files.

    Invalid records are written to ``short_sales_quarantine`` with a rejection reason.
    """
    columns = ["file_name", *SHORT_SALE_REPORT.columns]
    files = _read_files_with_headers(spark, data_dir, landing, SHORT_SALE_REPORT)
    lines = csv_reports.parse_report_lines(files, SHORT_SALE_REPORT)
    lines = csv_reports.materialize_lines(lines, *SHORT_SALE_REPORT.columns)
    feed_rows = read_feed(spark, data_dir, "short_sale_feed").select(columns)
    validated_rows = validate_short_sales(
        feed_rows.unionByName(csv_reports.filter_valid_lines(lines).select(columns))
    )
    invalid_rows = validated_rows.filter("reason IS NOT NULL").select(
        *columns, "reason"
    )
    quarantine = invalid_rows.unionByName(
        csv_reports.get_malformed_records(lines), allowMissingColumns=True
    )
    return publish(
        output,
        Write("short_sales", aggregate_daily_short_sales(validated_rows)),
        Write("short_sales_quarantine", quarantine),
    )


def load_all_series_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated bars for all series, including debt and SME, partitioned by month.

    ``versions`` is the number of source rows per bar. Rows missing a date, symbol or series are
    written to ``all_series_prices_quarantine``.
    """
    prices = spread(read_feed(spark, data_dir, "price_feed"), "row_id").filter(
        IS_FLAGGED_STOCK
    )
    keys = ["trade_date", "symbol", "series"]
    value_columns = [
        "security",
        *DAILY_PRICE_COLUMNS,
        "net_trdval",
        "net_trdqty",
        "trades",
        "hi_52_wk",
        "lo_52_wk",
    ]
    valid_rows = with_file_date(
        clean_key_column(clean_key_column(prices, "symbol"), "series")
    )
    bars = keep_latest_per_key(
        valid_rows.selectExpr(*keys, "row_id", *cast_exprs(*value_columns)),
        keys,
        count_as="versions",
    )
    reason_expr = f"""CASE
        WHEN {parse_file_date("file_name")} IS NULL THEN 'undated'
        WHEN {trimmed("symbol")} IS NULL THEN 'missing_symbol'
        WHEN {trimmed("series")} IS NULL THEN 'missing_series'
    END"""
    invalid_rows = with_column_evaluated_once(prices, "reason", reason_expr).filter(
        "reason IS NOT NULL"
    )
    return publish(
        output,
        build_monthly_write("all_series_prices", bars.drop("row_id"), "symbol"),
        Write("all_series_prices_quarantine", invalid_rows),
    ).drop(MONTH_COLUMN)


def read_stored_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a previous installation's stock export into a typed table keyed by symbol and date."""
    export = read_feed(spark, data_dir, "stored_stocks")
    history = exported_bars(export, "symbol", *STOCK_VALUE_COLUMNS).selectExpr(
        "trade_date", "symbol", *STOCK_VALUE_COLUMNS, "source_rows"
    )
    invalid_rows = (
        exported_lines(export, "symbol").filter("reason IS NOT NULL").drop("trade_date")
    )
    quarantine = Write("stored_history_quarantine", invalid_rows)
    return publish(output, Write("stored_history", history), quarantine)


def _read_files_with_headers(
    spark: SparkSession, data_dir: str, landing: str | None, kind: ReportSpec
) -> DataFrame:
    files = read_csv_files(spark, data_dir, landing, kind)
    return csv_reports.with_header(csv_reports.filter_by_report_type(files, kind))
