"""Tests for ingest quarantining and loading from real directories. Malformed files are synthetic."""

import os
from datetime import date

from afterbell.plans import ingest, landing, quality, trends
from afterbell.schemas import CSV_HEADER_BY_COLUMN, REPORTS
from afterbell.sinks.store import TableStore
from afterbell.sources.feeds import read_feed
from tests.brute_force import data_lines, collect_valid_reports
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.invented_market import make_file_row, write_tables, make_zip

HEADER = "SERIES,SYMBOL,SECURITY,CLOSE_PRICE\n"


def total(df, column: str) -> int:
    return df.selectExpr(f"sum({column})").first()[0]


def test_invalid_price_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    files = [
        make_file_row(
            1, "Pd010425.csv", body=HEADER + 'EQ,A\n\nEQ,B,B LTD,1,extra\nEQ,C,"C LTD,1'
        ),
        make_file_row(2, "Pd_latest.csv", body=HEADER + "EQ,A,A LTD,1"),
        make_file_row(3, "Pd020425.csv", body="SERIES,SYMBOL\nEQ,A"),
        make_file_row(4, "Pd030425.csv", body=None),
        make_file_row(5, "notes.txt", body="no report"),
    ]
    data_dir = write_tables(tmp_path / "data", csv_files=files)
    output_dir = tmp_path / "out"
    prices_df = ingest.ingest_price_files(spark, data_dir, output_dir)
    assert to_sorted_rows(
        prices_df.select("file_id", "line_no", "symbol", "security")
    ) == [(1, 2, "A", None)]
    assert to_sorted_rows(
        TableStore(spark, output_dir).read("price_lines_quarantine").drop("file_name")
    ) == [
        (1, 4, "too_many_fields", "EQ,B,B LTD,1,extra"),
        (1, 5, "unclosed_quote", 'EQ,C,"C LTD,1'),
        (2, None, "undated", None),
        (3, None, "missing_columns", "security,close_price"),
        (4, None, "no_header", "series,symbol,security,close_price"),
    ]


def test_landing_dir_is_read_like_file_table_with_ids_in_arrival_order(
    spark, empty_dir, tmp_path
):
    reordered_csv = b'\xef\xbb\xbf" Close Price",security,symbol,series,SYMBOL\r\n2.5,B \xff,B,EQ,X\r\n'
    files = [
        ("z/Pd010425.csv", 100, HEADER.encode() + b"EQ,A,A LTD,1.5"),
        ("a/PD02042025.CSV", 200, reordered_csv),
        ("b/Pd020425.csv", 200, HEADER.encode() + b"EQ,C,C LTD,3.5"),
    ]
    for name, mtime, content in files:
        path = tmp_path / name
        path.parent.mkdir()
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    prices_df = ingest.ingest_price_files(spark, empty_dir, landing=tmp_path).orderBy(
        "file_id"
    )
    assert prices_df.select("file_id").distinct().count() == 3
    assert prices_df.select(
        "trade_date", "symbol", "security", "close_price"
    ).collect() == [
        (date(2025, 4, 1), "A", "A LTD", 1.5),
        (date(2025, 4, 2), "B", "B �", 2.5),
        (date(2025, 4, 2), "C", "C LTD", 3.5),
    ]


def test_valuation_headers_are_validated(spark, tmp_path):
    files = [
        make_file_row(1, "mcap01042025.csv", body="Symbol,Series,Market Cap\nA,EQ,5"),
        make_file_row(2, "PE_010425.csv", body="<html>"),
    ]
    data_dir = write_tables(tmp_path / "data", csv_files=files)
    output_dir = tmp_path / "out"
    valuations_df = ingest.load_valuation_files(spark, data_dir, output_dir)
    assert to_sorted_rows(valuations_df) == [
        ("main", "A", None, None, date(2025, 4, 1), date(2025, 4, 1))
    ]
    quarantine_df = TableStore(spark, output_dir).read("valuations_quarantine")
    assert to_sorted_rows(quarantine_df.select("file_id", "detail")) == [
        (1, "market_cap(rs.)"),
        (2, "symbol,adjusted_p/e"),
    ]


def test_every_row_is_either_loaded_or_quarantined(
    spark, unruly_dir, unruly_tables, tmp_path
):
    prices_df = ingest.load_all_series_prices(spark, unruly_dir, tmp_path)
    history_df = ingest.read_stored_history(spark, unruly_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    price_quarantine_df = store.read("all_series_prices_quarantine")
    non_index_count = sum(
        line["ind_sec"] == "N" for line in unruly_tables["price_feed"]
    )
    assert total(prices_df, "versions") + price_quarantine_df.count() == non_index_count
    reasons = {row.reason for row in price_quarantine_df.collect()}
    assert reasons == {"undated", "missing_symbol", "missing_series"}
    history_quarantine_count = store.read("stored_history_quarantine").count()
    assert total(history_df, "source_rows") + history_quarantine_count == len(
        unruly_tables["stored_stocks"]
    )


def test_invalid_reports_and_malformed_list_lines_are_quarantined(
    spark, unruly_dir, tmp_path
):
    ingest.ingest_short_sales(spark, unruly_dir, tmp_path)
    ingest.load_list_files(spark, unruly_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    assert {row.reason for row in store.read("short_sales_quarantine").collect()} == {
        "missing_symbol",
        "unreadable_date",
        "unreadable_quantity",
        "negative_quantity",
        "too_many_fields",
        "unclosed_quote",
    }
    reasons = {row.reason for row in store.read("list_fields_quarantine").collect()}
    assert reasons == {"too_many_fields", "unclosed_quote"}


def test_each_bar_is_either_clean_or_quarantined(spark, unruly_dir, tmp_path):
    quality.validate_price_bars(spark, unruly_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    keys = ["trade_date", "symbol"]
    combined_df = store.read("clean_bars")[keys].union(
        store.read("quarantined_bars")[keys]
    )
    assert_same_rows(combined_df, trends.stock_moving_averages(spark, unruly_dir)[keys])


def test_feeds_contain_well_formed_lines_of_valid_reports(
    spark, unruly_dir, unruly_tables, tmp_path
):
    files = collect_valid_reports(unruly_tables)
    summary_df = landing.load_feeds_from_files(spark, unruly_dir, tmp_path)
    row_counts = {row.feed: row.row_count for row in summary_df.collect()}
    for feed, report in REPORTS.items():
        expected = [
            (
                file["file_name"],
                *(
                    line.get(CSV_HEADER_BY_COLUMN.get(name, name))
                    for name in report.columns
                ),
            )
            for file in files
            if file["feed"] == feed
            for line in data_lines(file["body"]).values()
        ]
        loaded_df = read_feed(spark, tmp_path, feed).select(
            "file_name", *report.columns
        )
        assert_same_rows(loaded_df, expected)
        assert row_counts[feed] == len(expected) > 0


def test_loaded_prices_are_deduplicated_by_latest_arrival(spark, tmp_path):
    def make_price_csv(*close_prices: int) -> str:
        return HEADER + "".join(f"EQ,A,A LTD,{price}\n" for price in close_prices)

    archive = make_zip(
        ("Pd010425.csv", make_price_csv(2)), ("Pd020425.csv", make_price_csv(3))
    )
    csv_files = [
        make_file_row(1, "Pd010425.csv", body=make_price_csv(1)),
        make_file_row(3, "Pd020425.csv", body=make_price_csv(4, 5)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        csv_files=csv_files,
        zip_files=[make_file_row(2, "PR020425.zip", content=archive)],
    )
    landing.load_feeds_from_files(spark, data_dir, tmp_path / "feeds")
    bars_df = trends.stock_moving_averages(spark, tmp_path / "feeds")
    assert [row.close_price for row in bars_df.orderBy("trade_date").collect()] == [
        2,
        5,
    ]


def test_line_numbers_are_preserved_for_large_files(spark, tmp_path, as_if_large):
    body = HEADER + "".join(f"EQ,S{n},NAME,{n}\n" for n in range(2, 1002))
    data_dir = write_tables(
        tmp_path, csv_files=[make_file_row(1, "Pd010425.csv", body=body)]
    )
    prices_df = ingest.ingest_price_files(spark, data_dir)
    assert to_sorted_rows(prices_df.select("line_no", "close_price")) == to_sorted_rows(
        [(n, float(n)) for n in range(2, 1002)]
    )
