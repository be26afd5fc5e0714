"""Test zipped and standalone report ingestion against a Python reference. Malformed files are synthetic."""

import os
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from afterbell.plans import backfill, ingest, landing, trends
from afterbell.schemas import CSV_HEADER_BY_COLUMN, REPORTS
from afterbell.sinks.store import TableStore
from afterbell.sources.feeds import read_feed
from afterbell.sources.landed import QUARANTINE_TABLE, SOURCES
from afterbell.streaming.boards import stream_latest_quotes
from tests.brute_force import data_lines, file_date, trimmed, collect_valid_reports
from tests.comparing import assert_same_rows, read_published_records, to_sorted_rows
from tests.invented_market import (
    TRACKED_INDICES,
    append_parquet_file,
    make_file_row,
    make_stock_line,
    write_tables,
    make_zip,
)
from tests.stopping import SimulatedCrash, crash_at_commit

HEADER = "SERIES,SYMBOL,SECURITY,CLOSE_PRICE\n"
COLUMNS_TO_CHECK = {
    "pd": ("symbol", "close_price"),
    "mcap": ("symbol", "market_cap"),
    "pe": ("symbol", "adjusted_pe"),
    "gl": ("security", "close_price"),
    "hl": ("security", "new_price"),
    "shortselling": ("symbol_name", "quantity"),
}


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_parquet_tables(data_dir: str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in names
    }


def read_close_prices(spark, data_dir) -> list[float]:
    bars_df = trends.stock_moving_averages(spark, data_dir).orderBy("trade_date")
    return [row.close_price for row in bars_df.collect()]


def test_all_valid_report_lines_are_appended_in_load_order(spark, data_dir):
    existing_feeds = read_parquet_tables(data_dir, *REPORTS)
    expected = []
    for report in collect_valid_reports(read_parquet_tables(data_dir, *SOURCES)):
        for line_no, line in data_lines(report["body"]).items():
            report_key = [report[name] for name in ("source", "file_id", "member_no")]
            values = [
                line.get(CSV_HEADER_BY_COLUMN.get(c, c))
                for c in COLUMNS_TO_CHECK[REPORTS[report["feed"]].prefix]
            ]
            expected.append(
                (*report_key, line_no, report["feed"], report["file_name"], *values)
            )
    appended_counts = Counter(row[4] for row in expected)
    result_df = landing.append_files_to_feeds(spark, data_dir)
    expected_with_counts = [
        (*row, len(existing_feeds[row[4]]) + appended_counts[row[4]])
        for row in expected
    ]
    assert_same_rows(result_df.drop("row_id"), expected_with_counts)
    rows_with_ids = result_df.filter("row_id IS NOT NULL").orderBy("row_id").collect()
    assert [row[:4] for row in rows_with_ids] == [
        row[:4] for row in expected if row[4] == "price_feed"
    ]
    assert len({row.row_id for row in rows_with_ids}) == len(rows_with_ids)
    assert rows_with_ids[0].row_id > max(
        line["row_id"] for line in existing_feeds["price_feed"]
    )


@pytest.mark.parametrize("output", ["data", "feeds"], ids=["in place", "apart"])
def test_append_recovers_from_crash_and_ingests_each_file_once(spark, tmp_path, output):
    ingested_file = make_file_row(5, "Pd310325.csv", body=HEADER + "EQ,A,A LTD,999")
    existing_line = make_stock_line(
        70, date(2025, 3, 31), "A", 1, received_at=ingested_file["received_at"]
    )
    files = [
        ingested_file,
        make_file_row(9, "Pd020425.csv", body=HEADER + "EQ,A,A LTD,3"),
    ]
    data_dir = write_tables(
        tmp_path / "data", price_feed=[existing_line], csv_files=files
    )
    feeds_dir = str(tmp_path / output)
    state_dir = tmp_path / "board"
    with crash_at_commit(1 if feeds_dir == data_dir else 2), pytest.raises(
        SimulatedCrash
    ):
        landing.append_files_to_feeds(spark, data_dir, feeds_dir)
    assert stream_latest_quotes(spark, feeds_dir, state_dir).first().rows_seen == 1
    landing.append_files_to_feeds(spark, data_dir, feeds_dir)

    append_parquet_file(
        data_dir,
        "csv_files",
        [make_file_row(2, "Pd010425.csv", body=HEADER + "EQ,A,A LTD,2")],
    )
    for _ in range(2):
        appended_rows = (
            landing.append_files_to_feeds(spark, data_dir, feeds_dir)
            .orderBy("row_id")
            .collect()
        )
        assert [(row.value_text, row.feed_rows) for row in appended_rows] == [
            ("3", 3),
            ("2", 3),
        ]
    assert read_close_prices(spark, feeds_dir) == [1, 2, 3]
    assert stream_latest_quotes(spark, feeds_dir, state_dir).first().rows_seen == 3
    assert read_feed(spark, feeds_dir, "tracked_indices").isEmpty()


def test_reloading_landing_dir_handles_late_and_empty_files(spark, empty_dir, tmp_path):
    landing_dir = tmp_path / "in box"
    feeds_dir = tmp_path / "feeds"
    landing_dir.mkdir()
    (landing_dir / "Pd020425.csv").write_text(HEADER + "EQ,A,A LTD,2")
    landing.load_feeds_from_files(spark, empty_dir, feeds_dir, landing_dir)
    late_archive = make_zip(("Pd010425.csv", HEADER + "EQ,A,A LTD,1"))
    for name, content in {
        "PR010425.zip": late_archive,
        "PR030425.zip": b"",
        "Pd030425.csv": b"",
    }.items():
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (100, 100))
    for _ in range(2):
        landing.load_feeds_from_files(spark, empty_dir, feeds_dir, landing_dir)
    assert read_feed(spark, feeds_dir, "price_feed").count() == 2 and read_close_prices(
        spark, feeds_dir
    ) == [1, 2]
    assert to_sorted_rows(
        TableStore(spark, feeds_dir)
        .read(QUARANTINE_TABLE)
        .select("file_name", "reason")
    ) == [
        ("PR030425.zip", "unreadable_archive"),
        ("Pd030425.csv", "no_header"),
    ]
    assert ingest.read_latest_price_day(spark, empty_dir, landing_dir).isEmpty()
    ingest.ingest_price_files(spark, empty_dir, tmp_path / "out", landing_dir)
    assert (
        TableStore(spark, tmp_path / "out").read("price_lines_quarantine").count() == 1
    )


def test_invalid_files_do_not_overwrite_valid_data_in_backfill(spark, tmp_path):
    files = [
        make_file_row(
            1, "Pd010425.csv", body=HEADER + "EQ,A,A LTD,9\nEQ,A,A LTD,1,extra"
        ),
        make_file_row(
            2, "mcap01042025.csv", body="Symbol,Series,Market Cap(Rs.)\nA,EQ,5"
        ),
        make_file_row(3, "pd01042025.csv", body="SERIES,SYMBOL,SECURITY\nEQ,A,A LTD"),
        make_file_row(4, "mcap02042025.csv", body="<html>Try later</html>"),
        make_file_row(5, "Pd010425.csv", body=HEADER.strip() + ',"open\nEQ,A,A LTD,2'),
    ]
    data_dir = write_tables(
        tmp_path / "data", side_files=files, tracked_indices=TRACKED_INDICES
    )
    backfill.backfill_from_files(spark, data_dir, tmp_path / "out", tmp_path / "state")
    (stock,) = read_published_records(tmp_path / "out", "stocks_data")
    assert (stock["close_price"], stock["mcap"]) == ("9.0", "5.0")
    quarantine_df = TableStore(spark, tmp_path / "state").read(QUARANTINE_TABLE)
    assert to_sorted_rows(quarantine_df.select("file_id", "line_no", "reason")) == [
        (1, 3, "too_many_fields"),
        (3, None, "missing_columns"),
        (4, None, "missing_columns"),
        (5, None, "unclosed_quote"),
    ]


def test_full_lists_contain_all_cells_of_latest_reports_per_folder(spark, data_dir):
    known_securities = {
        row.security for row in ingest.read_stored_history(spark, data_dir).collect()
    } - {None}
    reports = collect_valid_reports(
        read_parquet_tables(data_dir, "zip_files", "side_files")
    )
    reports.sort(key=lambda report: file_date(report["file_name"]))
    cell_counts = Counter()
    for table, feed in (
        ("gainers_losers", "mover_feed"),
        ("new_highs", "breakout_feed"),
    ):
        latest_body_by_folder = {
            report["folder"]: report["body"]
            for report in reports
            if report["feed"] == feed
        }
        distinct_rows = set()
        for body in latest_body_by_folder.values():
            for line, output_row in zip(
                data_lines(body).values(), data_lines(body, " ").values()
            ):
                output_row["security"] = trimmed(line["security"])
                is_list_entry = feed != "mover_feed" or line["gain_loss"] in ("G", "L")
                if is_list_entry and output_row["security"] in known_securities:
                    distinct_rows.add(
                        frozenset(cell for cell in output_row.items() if all(cell))
                    )
        cell_counts.update(
            (table, dict(row)["security"], *cell)
            for row in distinct_rows
            for cell in row
        )
    assert cell_counts
    expected = [(*cell, count) for cell, count in cell_counts.items()]
    assert_same_rows(landing.publish_full_lists(spark, data_dir), expected)


def test_full_list_merges_schemas_and_is_overwritten_at_same_path(spark, tmp_path):
    stored_stocks = [
        {"row_id": 1, "date_text": "2025-01-01", "symbol": "A", "security": "A LTD"}
    ]
    files = [
        make_file_row(
            1,
            "HL010425.csv",
            "north",
            body="Security,`It's` 1.5 %,,NEW,new\n A LTD, x ,y,1,2",
        ),
        make_file_row(
            2,
            "HL010425.csv",
            "south",
            body="NEW,SECURITY,Segment\n3,A LTD,s\n4,OTHER,s",
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data", stored_stocks=stored_stocks, side_files=files
    )
    landing.publish_full_lists(spark, data_dir, tmp_path / "out")
    append_parquet_file(
        data_dir,
        "side_files",
        [make_file_row(3, "HL020425.csv", "south", body="SECURITY\nA LTD")],
    )
    landing.publish_full_lists(spark, data_dir, tmp_path / "out")
    assert sorted(
        read_published_records(tmp_path / "out", "new_highs"),
        key=lambda row: row["new"],
    ) == [
        {"security": "A LTD", "`it's` 1.5 %": "", "new": ""},
        {"security": "A LTD", "`it's` 1.5 %": " x ", "new": "1"},
    ]
