"""Tests for the tables and files written by backfills and exports."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from afterbell.plans import backfill, companies, stocks
from afterbell.sinks.dashboard_files import OUTPUTS
from afterbell.sinks.store import TableStore
from afterbell.sources.feeds import MissingColumnsError
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.invented_market import (
    TRACKED_INDICES,
    make_delivery,
    append_parquet_file,
    make_file_row,
    make_stock_line,
    write_tables,
)


def read_csv_records(store: TableStore, table: str) -> list[dict]:
    """Read a published table's CSV files in filename order, as a reporting tool would."""
    records = []
    for folder in store.folders(table):
        for path in sorted(Path(folder).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as file:
                records += csv.DictReader(file)
    return records


def test_backfill_outputs_match_individual_jobs(spark, unruly_dir, tmp_path):
    backfill.backfill_all_outputs(spark, unruly_dir, output=tmp_path)
    store = TableStore(spark, tmp_path)
    assert store.release_number == 1
    assert set(store.tables) == {*OUTPUTS, "row_counts"}
    jobs_by_table = {
        "stocks_data": backfill.backfill_stock_table,
        "indices": backfill.backfill_index_table,
        "index_pct": backfill.index_change_matrix,
        "index_latest": backfill.latest_index_cards,
        "volatility": backfill.sector_volatility_extremes,
        "gainers_losers": backfill.refresh_gainers_losers,
        "new_highs": backfill.refresh_new_highs,
    }
    for name, job in jobs_by_table.items():
        assert_same_rows(store.read(name), job(spark, unruly_dir))
    for stage in store.read("row_counts").collect():
        assert stage.raw_rows > stage.dated_rows > stage.kept_rows > 0


def test_rerun_with_different_options_overwrites_outputs(spark, unruly_dir, tmp_path):
    backfill.backfill_all_outputs(spark, unruly_dir, output=tmp_path)
    backfill.backfill_all_outputs(
        spark,
        unruly_dir,
        output=tmp_path,
        universe_size=2,
        lengths=[5],
        codes=["ships", "a.b c"],
    )
    store = TableStore(spark, tmp_path)
    records = read_csv_records(store, "stocks_data")
    assert len({record["symbol"] for record in records}) == 2
    assert list(records[0])[-4:] == ["adjusted_p/e", "mcap", "net_trdval", "ma_5"]
    (cards,) = read_csv_records(store, "index_latest")
    assert list(cards) == ["trade_date", "ships", "a.b c", "ships_val", "a.b c_val"]


def test_backfill_fails_when_feed_is_missing_required_column(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    (path,) = Path(data_dir, "pe_feed.parquet").iterdir()
    pq.write_table(pq.read_table(path).drop_columns(["adjusted_pe"]), path)
    with pytest.raises(MissingColumnsError, match="pe_feed .* adjusted_pe"):
        backfill.backfill_all_outputs(spark, data_dir, output=tmp_path / "out")
    assert TableStore(spark, tmp_path / "out").tables == []


def test_export_is_sorted_by_row_position_across_files(
    spark, unruly_dir, tmp_path, as_if_large
):
    backfill.export_stock_history_csv(spark, unruly_dir, output=tmp_path)
    store = TableStore(spark, tmp_path)
    records = read_csv_records(store, "stock_history")
    assert len(store.read("stock_history").inputFiles()) > 1
    assert [int(record["row_position"]) for record in records] == list(
        range(1, len(records) + 1)
    )
    assert "adjusted_p/e" in records[0]
    assert 'ALPHA "A", SONS & CO' in {record["security"] for record in records}


def test_multi_folder_export_orders_symbols_with_tied_or_missing_market_caps(
    spark, tmp_path, monkeypatch
):
    days = [date(2024, 3, 5), date(2024, 3, 4)]
    symbols = ["UNLISTED", "TIE2", "BIG", "TIE1", "GARBLED", " ", None]
    price_keys = [(day, symbol) for day in days for symbol in symbols][1:]
    price_rows = [
        make_stock_line(n, day, symbol, None)
        for n, (day, symbol) in enumerate(price_keys)
    ]
    market_caps = [
        {
            **make_delivery("MCAP", days[0]),
            "series": "EQ",
            "symbol": symbol,
            "market_cap": cap,
        }
        for symbol, cap in dict(
            IDLE="99", BIG="9", TIE2="5", TIE1="5", GARBLED="-"
        ).items()
    ]
    data_dir = write_tables(
        tmp_path / "data", price_feed=price_rows * 2, mcap_feed=market_caps * 2
    )
    monkeypatch.setattr("afterbell.runtime.SORT_TASK_BYTES", 200)
    monkeypatch.setattr("afterbell.sinks.dashboard_files._FILES_PER_FOLDER", 2)
    backfill.export_stock_history_csv(spark, data_dir, output=tmp_path / "out")
    store = TableStore(spark, tmp_path / "out")
    bars = [
        (name, str(day))
        for name in ("BIG", "TIE1", "TIE2", "GARBLED")
        for day in sorted(days)
    ]
    assert [
        (int(record["row_position"]), (record["symbol"], record["trade_date"]))
        for record in read_csv_records(store, "stock_history")
    ] == list(enumerate([*bars, ("UNLISTED", "2024-03-04")], start=1))
    assert len(store.folders("stock_history")) > 1


def test_price_history_files_have_disjoint_symbol_ranges(
    spark, sample_dir, as_if_large
):
    files = sorted(stocks.stock_price_history(spark, sample_dir).inputFiles())
    symbols_per_file = [pq.read_table(path)["symbol"].to_pylist() for path in files]
    symbols = [symbol for file_symbols in symbols_per_file for symbol in file_symbols]
    assert len(files) > 1
    assert symbols == sorted(symbols)
    assert sum(len(set(file_symbols)) for file_symbols in symbols_per_file) == len(
        set(symbols)
    )


def test_reloading_a_snapshot_replaces_only_that_date(spark, tmp_path):
    first_date = date(2024, 3, 5)
    second_date = date(2024, 3, 12)

    def make_market_caps(value: str) -> list[dict]:
        record = {"symbol": "A", "series": "EQ", "market_cap": value}
        return [
            {**make_delivery("mcap", day), **record}
            for day in (first_date, second_date)
        ]

    data_dir = write_tables(tmp_path / "data", mcap_feed=make_market_caps("1"))
    output = tmp_path / "out"
    companies.market_cap_category(spark, data_dir, output)
    append_parquet_file(data_dir, "mcap_feed", make_market_caps("2"))
    table = companies.market_cap_category(
        spark, data_dir, output, snapshot_date=second_date
    )
    assert to_sorted_rows(table) == [
        (first_date, "A", 1.0, 1, "large"),
        (second_date, "A", 2.0, 1, "large"),
    ]


def test_backfill_from_files_uses_latest_valuations_per_folder(spark, tmp_path):
    price_header = "SERIES,SYMBOL,SECURITY,CLOSE_PRICE\n"
    mcap_header = "Symbol,Series,Market Cap(Rs.)\n"
    files = [
        make_file_row(
            1,
            "Pd010425.csv",
            "north",
            body=price_header + "EQ,A,A LTD,9\nEQ,TINY,TINY LTD,1",
        ),
        make_file_row(
            2,
            "Pd020425.csv",
            "north",
            body=price_header + "EQ,A,A LTD,19\nEQ,A,A LTD,20",
        ),
        make_file_row(3, "Pd020425.csv", "south", body=price_header + "EQ,B,B LTD,5"),
        make_file_row(
            4, "pd01042025.csv", "north", body=price_header + "EQ,A,A LTD,10"
        ),
        make_file_row(5, "mcap01042025.csv", "north", body=mcap_header + "A,EQ,999"),
        make_file_row(
            6, "mcap02042025.csv", "north", body=mcap_header + "A,EQ,300\nTINY,EQ,1"
        ),
        make_file_row(7, "mcap01042025.csv", "south", body=mcap_header + "B,EQ,200"),
        make_file_row(8, "PE_020425.csv", "ratios", body="SYMBOL,ADJUSTED P/E\nA,12"),
        make_file_row(
            9, "Gl020425.csv", "north", body="GAIN_LOSS,SECURITY\nG,A LTD\nG,TINY LTD"
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data", csv_files=files, tracked_indices=TRACKED_INDICES
    )
    backfill.backfill_from_files(
        spark, data_dir, tmp_path / "out", universe_size=2, lengths=[2]
    )
    store = TableStore(spark, tmp_path / "out")
    assert_same_rows(
        store.read("stocks_data").select(
            "symbol", "close_price", "mcap", "adjusted_p/e", "ma_2"
        ),
        [
            ("A", 10.0, 300.0, 12.0, None),
            ("A", 20.0, 300.0, 12.0, 15.0),
            ("B", 5.0, 200.0, None, None),
        ],
    )
    assert [
        record["security"] for record in read_csv_records(store, "gainers_losers")
    ] == ["A LTD"]
