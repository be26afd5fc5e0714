"""Ingest archived and standalone reports into one table, validated once and stored by type and date.

A report is *valid* if its file name identifies a report type and a date, and its header has that
type's required columns. Invalid reports, unreadable archives and malformed lines are quarantined,
so they never replace valid data. Downstream jobs read only the report types and dates they need.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from afterbell.functions.dates import date_literal, parse_file_date, is_in_dates
from afterbell.functions.text import has_prefix, matching_prefix
from afterbell.operators.cleaning import FILE_DAY, aggregate_by
from afterbell.runtime import broadcast_if_small, materialize
from afterbell.schemas import REPORTS, ReportSpec
from afterbell.sinks.store import TableStore, Write, cluster_for_write
from afterbell.sources import archives, csv_reports
from afterbell.sources.feeds import find_table_paths
from afterbell.sources.folders import ARCHIVES_TABLE, discover_new_files

# Source tables of landed files. Their order breaks load order ties between equal arrival times.
SOURCES = (ARCHIVES_TABLE, "csv_files", "side_files")

REPORTS_TABLE = "reports"
QUARANTINE_TABLE = "reports_quarantine"
RECEIPTS_TABLE = "reports_received"


def ingest_new_files(
    store: TableStore,
    data_dir: str,
    landing_dir: str | None = None,
    sources: Sequence[str] = SOURCES,
    specs: Collection[ReportSpec] = tuple(REPORTS.values()),
    shelf: TableStore | None = None,
) -> DataFrame | None:
    """Stage the files that ``store`` has not yet ingested and return their valid reports.

    Returns None if nothing has arrived since the last ingestion. Reports are staged in ``shelf``,
    which defaults to ``store``. Missing source tables are skipped. If given, ``landing_dir``
    replaces both the archive table and all standalone file tables.
    """
    spark, shelf = store.spark, shelf or store
    if landing_dir is None:
        sources = [
            name for name in sources if find_table_paths(spark, data_dir, name)
        ] or sources
    else:
        sources = sorted(
            {name if name == ARCHIVES_TABLE else "csv_files" for name in sources}
        )
    ingested = store.read(RECEIPTS_TABLE) if RECEIPTS_TABLE in store.tables else None
    new_files = {
        name: discover_new_files(spark, data_dir, name, landing_dir, ingested, specs)
        for name in sources
    }
    receipts = reduce(DataFrame.union, (batch.receipts for batch in new_files.values()))
    if ingested is not None and receipts.isEmpty():
        return None
    source_dfs = (
        _normalize_report_files(name, batch.files) for name, batch in new_files.items()
    )
    validated_df = cluster_for_write(
        _validate_reports(reduce(DataFrame.union, source_dfs), specs),
        "feed",
        then_by=FILE_DAY,
    )
    shelf.stage(Write(REPORTS_TABLE, validated_df, "append", "feed", then_by=FILE_DAY))
    staged_df = shelf.read_staged(REPORTS_TABLE)
    quarantine_df = csv_reports.get_malformed_records(
        csv_reports.data_lines(staged_df), "source", "member_no"
    )
    store.stage(
        Write(QUARANTINE_TABLE, quarantine_df, "append"),
        Write(RECEIPTS_TABLE, receipts, "append"),
    )
    return _filter_valid_reports(staged_df)


def read_ingested_reports(store: TableStore) -> DataFrame:
    """Return all valid reports ingested into ``store``."""
    return _filter_valid_reports(store.read(REPORTS_TABLE))


def parse_valid_lines(reports: DataFrame, spec: ReportSpec) -> DataFrame:
    """Parse the reports of one type and return their valid lines."""
    return csv_reports.filter_valid_lines(
        csv_reports.parse_report_lines(filter_by_report_type(reports, spec), spec)
    )


def filter_by_report_type(reports: DataFrame, spec: ReportSpec) -> DataFrame:
    """Filter to one report type, pruning the partitions of all other types."""
    return reports.filter(f"feed = '{spec.prefix}'")


def select_latest_reports(
    reports: DataFrame, spec: ReportSpec, up_to: date = date.max
) -> DataFrame:
    """Select each folder's latest report on or before ``up_to``, breaking ties by latest load."""
    candidates = filter_by_report_type(reports, spec).filter(
        f"{FILE_DAY} <= {date_literal(up_to)}"
    )
    latest_keys = aggregate_by(
        candidates, ["folder"], f"max(struct({FILE_DAY}, load_order)) AS pick"
    )
    latest_keys = materialize(latest_keys.select("pick.*"))
    days = [day for (day,) in latest_keys.select(FILE_DAY).distinct().collect()]
    pruned_df = candidates.filter(is_in_dates(FILE_DAY, days))
    return pruned_df.join(
        broadcast_if_small(latest_keys), latest_keys.columns, "left_semi"
    )


def _normalize_report_files(source: str, files: DataFrame) -> DataFrame:
    if source == ARCHIVES_TABLE:
        files = archives.unpack_archives(files).selectExpr(
            "* EXCEPT (file_name)", "coalesce(file_name, archive_name) AS file_name"
        )
    else:
        files = files.selectExpr(
            "*", "0 member_no", "0 line_offset", "string(NULL) failure"
        )
    arrival_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    return files.selectExpr(
        f"'{source}' AS source",
        *("file_id", "member_no", "line_offset", "folder", "file_name", "received_at"),
        f"array({arrival_micros}, {SOURCES.index(source)}, file_id, member_no) AS load_order",
        *("body", "failure"),
    )


def _validate_reports(files: DataFrame, specs: Collection[ReportSpec]) -> DataFrame:
    """Return reports matching ``specs`` and unreadable archives, with any error in ``flaw``."""
    prefixes = [spec.prefix for spec in specs]
    candidates = files.filter(
        f"failure IS NOT NULL OR {has_prefix('file_name', *prefixes)}"
    )
    archive_error_expr = (
        f"struct('{archives.UNREADABLE_REASON}' AS reason, failure AS detail)"
    )
    validated_df = csv_reports.validate_files(
        csv_reports.with_header(candidates), *specs
    ).selectExpr(
        "* EXCEPT (failure, flaw)",
        f"if(failure IS NULL, flaw, {archive_error_expr}) AS flaw",
        f"if(failure IS NULL, {matching_prefix('file_name', *prefixes)}, 'zip') AS feed",
        f"{parse_file_date('file_name')} AS {FILE_DAY}",
    )
    # Keep only the first chunk of an invalid member so that it is reported once.
    return validated_df.filter("flaw IS NULL OR line_offset = 0")


def _filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter("flaw IS NULL").drop("flaw")
