"""Test that running directly on files publishes the same outputs as loading feeds first."""

from afterbell.plans import archive_runs, backfill, daily, landing
from afterbell.sinks.dashboard_files import OUTPUTS
from afterbell.sinks.store import TableStore
from tests.brute_force import file_date
from tests.comparing import assert_same_rows
from tests.invented_market import append_parquet_file, write_tables

CONFIGURATION_AND_EXPORTS = ("tracked_indices", "stored_stocks", "stored_indices")


def write_file_and_feed_inputs(
    spark, base_dir, tables: dict, **file_tables: list[dict]
) -> tuple[str, str]:
    shared_tables = {name: tables[name] for name in CONFIGURATION_AND_EXPORTS}
    file_dir = write_tables(base_dir / "files", **shared_tables, **file_tables)
    feed_dir = str(base_dir / "feeds")
    landing.load_feeds_from_files(spark, file_dir, feed_dir)
    for name, rows in shared_tables.items():
        append_parquet_file(feed_dir, name, rows)
    return file_dir, feed_dir


def assert_same_outputs(spark, actual_root, expected_root) -> None:
    for name in OUTPUTS:
        expected_df = TableStore(spark, expected_root).read(name)
        assert not expected_df.isEmpty(), name
        assert_same_rows(TableStore(spark, actual_root).read(name), expected_df)


def test_backfill_from_files_matches_backfill_from_feeds(
    spark, unruly_tables, tmp_path
):
    files = [{**file, "folder": "main"} for file in unruly_tables["csv_files"]]
    # Deduplicate valuation files per date: feeds use all of them, file-based runs only the last.
    valuation_prefixes = ("mc", "pe")
    latest_files = {
        (file["file_name"][:2].lower(), file_date(file["file_name"])): file
        for file in files
    }
    files = [
        file
        for file in files
        if not file["file_name"].lower().startswith(valuation_prefixes)
    ]
    files += [
        file
        for (prefix, _), file in latest_files.items()
        if prefix in valuation_prefixes
    ]
    file_dir, feed_dir = write_file_and_feed_inputs(
        spark, tmp_path, unruly_tables, csv_files=files
    )
    backfill.backfill_from_files(spark, file_dir, tmp_path / "a", lengths=[2])
    backfill.backfill_all_outputs(spark, feed_dir, tmp_path / "b", lengths=[2])
    assert_same_outputs(spark, tmp_path / "a", tmp_path / "b")


def test_daily_run_from_archives_matches_run_from_feeds(spark, unruly_tables, tmp_path):
    archives = unruly_tables["zip_files"]
    file_dir, feed_dir = write_file_and_feed_inputs(
        spark, tmp_path, unruly_tables, zip_files=archives
    )
    summary_df = archive_runs.daily_run_from_archives(
        spark, file_dir, output=tmp_path / "a"
    )
    run_day = summary_df.first().run_day
    daily.daily_update_all_outputs(
        spark, feed_dir, output=tmp_path / "b", run_day=run_day
    )
    assert_same_outputs(spark, tmp_path / "a", tmp_path / "b")
