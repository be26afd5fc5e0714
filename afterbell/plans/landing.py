"""Ingest landed report files into the feed tables read by all other jobs, and into full lists."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions import csv_text
from afterbell.functions.dates import parse_file_date
from afterbell.functions.text import identifier, sql_literal, trimmed
from afterbell.operators.bars import exported_bars
from afterbell.operators.cleaning import with_column_evaluated_once, aggregate_by
from afterbell.operators.lists import get_known_security_names
from afterbell.operators.ranking import with_row_position
from afterbell.runtime import broadcast_if_small, run_concurrently
from afterbell.schemas import (
    BREAKOUT_REPORT,
    MOVER_REPORT,
    REPORTS,
    SCHEMAS,
    ReportSpec,
)
from afterbell.sinks.store import TableStore, Write, open_store
from afterbell.sources import csv_reports, landed
from afterbell.sources.feeds import extend, read_feed, find_table_paths
from afterbell.sources.folders import ARCHIVES_TABLE

# The (name, value) columns used to summarize a row of each feed.
_SUMMARY_COLUMNS = {
    "price_feed": ("symbol", "close_price"),
    "mcap_feed": ("symbol", "market_cap"),
    "pe_feed": ("symbol", "adjusted_pe"),
    "mover_feed": ("security", "close_price"),
    "breakout_feed": ("security", "new_price"),
    "short_sale_feed": ("symbol_name", "quantity"),
}
_PROVENANCE_COLUMNS = ("source", "file_id", "member_no", "line_no")
_DELIVERY_COLUMNS = ["file_name", "received_at"]
_LIST_REPORTS = {"gainers_losers": MOVER_REPORT, "new_highs": BREAKOUT_REPORT}


def load_feeds_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load new landed files into the six feed tables in ``output``, creating them if needed.

    Raw values are preserved, and invalid records go to ``reports_quarantine``. ``output`` can then
    be used as a data directory. Returns each feed's row count and first and last file date.
    """
    store = open_store(spark, output, "feeds")
    _load_new_files(store, data_dir, landing)
    summaries = (
        _describe(read_feed(spark, store.root, feed_name), feed_name)
        for feed_name in REPORTS
    )
    return reduce(DataFrame.unionByName, summaries)


def append_files_to_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append newly landed reports to the existing feeds, ingesting each file exactly once.

    New rows are committed atomically to ``output``, which may be ``data_dir`` itself. When read as
    a data directory, ``output`` exposes both new and existing rows; existing rows are not copied
    or rewritten. Reports already in the base feeds are skipped. Returns a summary of every row
    appended so far, with its provenance and its feed's row count.
    """
    store = open_store(spark, output, "feeds")
    extend(store, data_dir)
    _load_new_files(store, data_dir, landing)

    def summarize_appended_rows(feed: str) -> DataFrame:
        name_col, value_col = _SUMMARY_COLUMNS[feed]
        return store.read(feed).selectExpr(
            *_PROVENANCE_COLUMNS,
            f"'{feed}' AS feed",
            "file_name",
            "row_id" if feed == "price_feed" else "bigint(NULL) AS row_id",
            f"{name_col} AS name_text",
            f"{value_col} AS value_text",
            f"{read_feed(spark, store.root, feed).count()}L AS feed_rows",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(summarize_appended_rows, f) for f in REPORTS)
        ),
    )


def publish_full_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Publish the latest mover and breakout lists for stored stocks, with all source columns.

    Uses the latest valid report of each type per drop folder and takes the union of their columns.
    Returns row counts per list, security, column and value, read back from the written CSV.
    """
    store = open_store(spark, output, "lists")
    temp_store = open_store(spark, None, "reports")
    reports = landed.ingest_new_files(
        temp_store,
        data_dir,
        landing,
        (ARCHIVES_TABLE, "side_files"),
        _LIST_REPORTS.values(),
    )
    export = read_feed(spark, data_dir, "stored_stocks")
    security_names = get_known_security_names(
        exported_bars(export, "symbol", "security")
    )

    def stage_list(table: str) -> None:
        list_df = _build_full_list(reports, _LIST_REPORTS[table]).join(
            security_names, "security", "left_semi"
        )
        store.stage(Write(table, list_df, file_format="csv"))

    run_concurrently(spark, *(partial(stage_list, table) for table in _LIST_REPORTS))
    store.publish(
        Write(landed.QUARANTINE_TABLE, temp_store.read(landed.QUARANTINE_TABLE))
    )
    cells = reduce(
        DataFrame.union,
        (_unpivot_cells(store.read(table), table) for table in _LIST_REPORTS),
    )
    return aggregate_by(
        cells.filter("field_value IS NOT NULL"), cells.columns, "count(*) AS list_rows"
    )


def _load_new_files(store: TableStore, data_dir: str, landing: str | None) -> None:
    """Atomically commit the new files' rows, quarantined records and ingestion log entries."""
    temp_store = open_store(store.spark, None, "reports")
    if (
        reports := landed.ingest_new_files(store, data_dir, landing, shelf=temp_store)
    ) is not None:
        run_concurrently(
            store.spark, *(partial(_stage_lines, store, reports, f) for f in REPORTS)
        )
        store.commit()


def _stage_lines(store: TableStore, reports: DataFrame, feed: str) -> None:
    reader = store.spark.read.schema(SCHEMAS[feed])
    kind = REPORTS[feed]
    paths = find_table_paths(store.spark, store.root, feed)
    appended_paths = store.folders(feed) if feed in store.tables else []
    base_feed = reader.parquet(*(path for path in paths if path not in appended_paths))
    reports = landed.filter_by_report_type(reports, kind)
    (min_received_at,) = reports.selectExpr("string(min(received_at))").first()
    lower_bound = f"TIMESTAMP_NTZ '{min_received_at}'" if min_received_at else "NULL"
    existing_deliveries = (
        base_feed.filter(f"received_at >= {lower_bound}")
        .select(_DELIVERY_COLUMNS)
        .distinct()
    )
    reports = reports.join(
        broadcast_if_small(existing_deliveries), _DELIVERY_COLUMNS, "left_anti"
    )
    if feed == "price_feed":
        lines = _parse_lines_with_row_ids(reports, kind, earlier=reader.parquet(*paths))
    else:
        lines = landed.parse_valid_lines(reports, kind)
    store.stage(
        Write(
            feed, lines.selectExpr(*SCHEMAS[feed].names, *_PROVENANCE_COLUMNS), "append"
        )
    )


def _parse_lines_with_row_ids(
    reports: DataFrame, kind: ReportSpec, earlier: DataFrame
) -> DataFrame:
    """Parse lines, continuing ``row_id`` in load order. Only reports are sorted, not lines."""
    (max_row_id,) = earlier.selectExpr("coalesce(max(row_id), 0)").first()
    report_positions = with_row_position(
        reports.select("load_order").distinct(), ["load_order"]
    )
    lines = landed.parse_valid_lines(
        reports.join(broadcast_if_small(report_positions), "load_order"), kind
    )
    row_id_expr = f"{max_row_id}L + shiftleft(row_position - 1, 31) + line_no AS row_id"
    return lines.selectExpr("*", row_id_expr)


def _describe(feed: DataFrame, feed_name: str) -> DataFrame:
    return aggregate_by(feed, ["file_name"], "count(*) AS size").selectExpr(
        f"'{feed_name}' AS feed",
        "coalesce(sum(size), 0) AS row_count",
        f"min({parse_file_date('file_name')}) AS first_date",
        f"max({parse_file_date('file_name')}) AS last_date",
    )


def _build_full_list(reports: DataFrame, kind: ReportSpec) -> DataFrame:
    """Return the distinct rows of the latest reports, with the union of their columns."""
    header_expr = csv_text.header_names("body", underscores=False)
    latest_reports = with_column_evaluated_once(
        landed.select_latest_reports(reports, kind), "headings", header_expr
    )
    column_name_rows = (
        latest_reports.selectExpr("explode(headings)").distinct().collect()
    )
    value_columns = sorted(
        {column_name for (column_name,) in column_name_rows} - {"security", ""}
    )
    lines = csv_reports.filter_valid_lines(csv_reports.data_lines(latest_reports))

    def field_expr(name: str, header_col: str = "headings") -> str:
        return (
            f"get(fields, int(array_position({header_col}, {sql_literal(name)})) - 1)"
        )

    if kind is MOVER_REPORT:
        lines = lines.filter(f"{field_expr('gain_loss', 'header')} IN ('G', 'L')")
    return lines.selectExpr(
        f"{trimmed(field_expr('security'))} AS security",
        *(f"{field_expr(name)} AS {identifier(name)}" for name in value_columns),
    ).distinct()


def _unpivot_cells(df: DataFrame, table: str) -> DataFrame:
    stack_args = ", ".join(
        f"{sql_literal(name)}, {identifier(name)}" for name in df.columns
    )
    stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, field_value)"
    return df.selectExpr(f"'{table}' AS output_name", "security", stack_expr)
