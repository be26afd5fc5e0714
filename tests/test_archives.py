"""Tests for the ZIP archive jobs against a pure-Python extract-and-merge reference."""

import os
from datetime import date
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from afterbell.plans import archive_runs
from afterbell.plans.landing import append_files_to_feeds
from afterbell.plans.plain_sql import get_job_sql
from afterbell.schemas import PRICE_COLUMNS
from afterbell.sinks.dashboard_files import OUTPUTS
from afterbell.sinks.store import TableStore
from afterbell.streaming.tables import stream_archive_ingest
from tests.brute_force import (
    parse_archived_price_lines,
    expected_raw_prices,
    file_date,
    number,
    extract_report_members,
    trimmed,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.invented_market import (
    TRACKED_INDICES,
    append_parquet_file,
    make_file_row,
    write_tables,
    make_zip,
)
from tests.stopping import SimulatedCrash, crash_at_commit


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def archives(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/zip_files.parquet").to_pylist()


def test_members_are_listed_and_stored_by_feed(
    spark, data_dir, archives, tmp_path, monkeypatch
):
    monkeypatch.setattr("afterbell.sources.archives._OUTPUT_BATCH_CHARACTERS", 2000)
    listing, bodies = [], []
    for archive in archives:
        members = extract_report_members(archive["content"])
        if members is None:
            listing.append(
                (archive["file_id"], 0, "unreadable", None, None, None, None, None)
            )
        for position, name, body in members or []:
            feed, saved_name = name[:2].lower(), name
            if feed == "pd":
                saved_name = (
                    name if len(name) <= 12 else name[:6] + name[8:]
                ).capitalize()
            line_count = sum(map(bool, body.replace("\r\n", "\n").split("\n")[1:]))
            details = (feed, name, saved_name, file_date(name), line_count)
            listing.append((archive["file_id"], position, "ok", *details))
            bodies.append((feed, body))
    assert_same_rows(
        archive_runs.unpack_report_archives(spark, data_dir, tmp_path), listing
    )
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read(archive_runs.MEMBERS_TABLE).select("feed", "body"), bodies
    )
    assert len(store.folders(archive_runs.MEMBERS_TABLE)) == 4


def test_streams_price_rows_from_readable_archives(spark, data_dir, archives):
    assert_same_rows(
        stream_archive_ingest(spark, data_dir), expected_raw_prices(archives)
    )


def test_archive_upsert_into_history_is_idempotent(spark, data_dir, archives, tmp_path):
    history = {}
    for day, symbol, close, *_ in to_sorted_rows(
        run_sql(get_job_sql("stock_moving_averages"), data_dir)
    ):
        history.setdefault(symbol, {})[day] = close
    latest_records = {}
    for file_id, _, _, day, record in parse_archived_price_lines(archives):
        symbol = trimmed(record.get("symbol"))
        if (
            trimmed(record.get("series")) == "EQ"
            and record.get("ind_sec") == "N"
            and symbol in history
        ):
            change_type = "replaced" if day in history[symbol] else "inserted"
            latest_records[day, symbol] = file_id, record, change_type
    for (day, symbol), (_, record, _) in latest_records.items():
        history[symbol][day] = number(record.get("close_price"))
    expected = []
    for (day, symbol), (file_id, record, change_type) in latest_records.items():
        closes = [
            close
            for trade_date, close in sorted(history[symbol].items())
            if trade_date <= day
        ]
        windows = [(n, closes[-n:]) for n in (20, 50, 100, 200)]
        means = [
            fmean(window) if len(window) == n and None not in window else None
            for n, window in windows
        ]
        values = [number(record.get(name)) for name in (*PRICE_COLUMNS, "net_trdval")]
        name = trimmed(record.get("security"))
        expected.append((day, symbol, file_id, name, *values, *means, change_type))
    assert {row[-1] for row in expected} == {"replaced", "inserted"}

    for _ in range(2):
        result = archive_runs.upsert_prices_from_archives(spark, data_dir, tmp_path)
        assert_same_rows(result, expected)
        assert TableStore(spark, tmp_path).release_number == 1


def build_daily_archive(day: str, close: int, *extra_members: tuple[str, str]) -> bytes:
    prices = (
        "SERIES,SYMBOL,SECURITY,IND_SEC,PREV_CL_PR,CLOSE_PRICE,HIGH_PRICE,LOW_PRICE\n"
        f"EQ,A,A LTD,N,10,{close}\nEQ,UNKNOWN,UNKNOWN LTD,N,1,1\n ,,Test Banks,Y,10,{close},9,6\n"
    )
    movers = f"GAIN_LOSS,SECURITY,CLOSE_PRICE\nG,A LTD,{close}\nL,UNKNOWN LTD,1"
    return make_zip((f"Pd{day}.csv", prices), (f"Gl{day}.csv", movers), *extra_members)


@pytest.fixture
def evening(tmp_path) -> tuple[str, dict]:
    """Set up out-of-order Tuesday and Wednesday archives and a corrupt Thursday download."""
    market_cap_member = ("MCAP01042025.csv", "Symbol,Series,Market Cap(Rs.)\nA,EQ,500")
    data_dir = write_tables(
        tmp_path / "data",
        stored_stocks=[
            {"row_id": 1, "date_text": "31-03-2025", "symbol": "A", "close_price": "10"}
        ],
        zip_files=[
            make_file_row(1, "PR020425.zip", content=build_daily_archive("020425", 12)),
            make_file_row(
                2,
                "PR010425.zip",
                content=build_daily_archive("010425", 11, market_cap_member),
            ),
            # Simulate a download that returned an error page instead of the archive.
            make_file_row(3, "PR030425.zip", content=b"<html>Try again later</html>"),
        ],
        csv_files=[
            make_file_row(1, "PE_020425.csv", body="SYMBOL,ADJUSTED P/E\nA,20"),
            make_file_row(2, "PE_030425.csv", body="SYMBOL,ADJUSTED P/E\nA,30"),
        ],
        tracked_indices=TRACKED_INDICES,
    )
    return data_dir, {"state": tmp_path / "state", "output": tmp_path / "out"}


def read_stock_rows(spark, output) -> list[tuple]:
    stocks = TableStore(spark, output).read("stocks_data")
    return to_sorted_rows(
        stocks.selectExpr("string(trade_date)", "close_price", "mcap", "`adjusted_p/e`")
    )


def test_daily_run_recovers_from_crash_and_processes_next_day(spark, evening):
    data_dir, paths = evening
    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        archive_runs.daily_run_from_archives(spark, data_dir, **paths)
    assert TableStore(spark, paths["output"]).tables == []

    summary = archive_runs.daily_run_from_archives(spark, data_dir, **paths).collect()
    assert {row.run_day for row in summary} == {date(2025, 4, 2)}
    assert {row[0]: row.row_count for row in summary} == dict(
        zip(OUTPUTS, (3, 2, 2, 1, 1, 1, 0))
    )
    wednesday_rows = [
        ("2025-03-31", 10.0, None, None),
        ("2025-04-01", 11.0, 500.0, 20.0),
        ("2025-04-02", 12.0, 500.0, 20.0),
    ]
    assert read_stock_rows(spark, paths["output"]) == wednesday_rows
    output_store = TableStore(spark, paths["output"])
    assert output_store.read("index_latest").first().banks == "+20.0 % ▲"
    assert to_sorted_rows(output_store.read("volatility")) == [
        ("Test Banks", 0.25, "Test Banks", 0.25)
    ]

    append_parquet_file(
        data_dir,
        "zip_files",
        [make_file_row(4, "PR030425.zip", content=build_daily_archive("030425", 13))],
    )
    archive_runs.daily_run_from_archives(spark, data_dir, **paths)
    assert read_stock_rows(spark, paths["output"]) == [
        *wednesday_rows,
        ("2025-04-03", 13.0, 500.0, 30.0),
    ]
    (mover,) = TableStore(spark, paths["output"]).read("gainers_losers").collect()
    assert (mover.report_date, mover.close_price) == (date(2025, 4, 3), 13.0)


@pytest.mark.parametrize(
    ("as_of", "run_day"),
    [(date(2025, 4, 11), date(2025, 4, 2)), (date(2025, 4, 12), None)],
)
def test_run_day_is_a_weekday_within_nine_day_lookback(spark, evening, as_of, run_day):
    data_dir, _ = evening
    append_parquet_file(
        data_dir,
        "zip_files",
        [make_file_row(4, "PR050425.zip", content=build_daily_archive("050425", 13))],
    )
    summary = archive_runs.daily_run_from_archives(spark, data_dir, as_of=as_of)
    assert summary.first().run_day == run_day


def test_landing_archives_are_unpacked_once_regardless_of_mtime(
    spark, empty_dir, tmp_path
):
    landing = tmp_path / "landing"
    state = tmp_path / "state"
    landing.mkdir()
    for day, mtime in {
        "020425": 2000,
        "010425": 2001,
        "310325": 1000,
        "280325": 2000,
    }.items():
        path = landing / f"PR{day}.ZIP"
        path.write_bytes(build_daily_archive(day, 11))
        os.utime(path, (mtime, mtime))
        members = archive_runs.unpack_report_archives(spark, empty_dir, state, landing)
    prices = members.filter("feed = 'pd'").orderBy("file_id").collect()
    assert [row.report_date.day for row in prices] == [2, 1, 31, 28]

    (landing / "PR030425.zip").touch()
    members = archive_runs.unpack_report_archives(spark, empty_dir, state, landing)
    assert to_sorted_rows(members.groupBy("status").count()) == [
        ("ok", 8),
        ("unreadable", 1),
    ]


def test_multi_chunk_member_is_fully_loaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("afterbell.sources.archives._CHUNK_BYTES", 101)
    lines = ("" if n % 7 == 0 else f"EQ,S{n},ÉTÉ 𝔸,{n}" for n in range(2, 500))
    body = "\ufeffSERIES,SYMBOL,SECURITY,CLOSE_PRICE\r\n" + "\r\n".join(lines)
    archives = [
        make_file_row(1, "PR010425.zip", content=make_zip(("Pd010425.csv", body))),
        # Simulate corruption with a truncated UTF-8 sequence at the end of the member.
        make_file_row(
            2,
            "PR020425.zip",
            content=make_zip(("Pd020425.csv", body.encode() + b"\xc3")),
        ),
    ]
    data_dir = write_tables(tmp_path / "data", zip_files=archives)
    state = tmp_path / "state"
    members = archive_runs.unpack_report_archives(spark, data_dir, state)
    assert to_sorted_rows(members.select("status", "data_lines")) == [
        ("ok", 427),
        ("unreadable", None),
    ]
    assert TableStore(spark, state).read(archive_runs.MEMBERS_TABLE).count() > 50
    assert_same_rows(
        stream_archive_ingest(spark, data_dir), expected_raw_prices(archives)
    )
    appended = append_files_to_feeds(spark, data_dir).orderBy("row_id").collect()
    assert [row.line_no for row in appended] == [n for n in range(2, 500) if n % 7]


def test_daily_run_ingests_standalone_price_files(spark, evening):
    data_dir, paths = evening
    csv_prefix = "SERIES,SYMBOL,SECURITY,IND_SEC,CLOSE_PRICE\nEQ,A,A LTD,N,"
    side_files = [
        make_file_row(n, f"Pd0{day}0425.csv", body=f"{csv_prefix}{n}")
        for n, day in ((7, 1), (8, 3))
    ]
    append_parquet_file(data_dir, "side_files", side_files)
    archive_runs.daily_run_from_archives(spark, data_dir, **paths)
    assert [row[1] for row in read_stock_rows(spark, paths["output"])] == [10, 7, 12]
    archive_runs.daily_run_from_archives(
        spark, data_dir, as_of=date(2025, 4, 3), **paths
    )
    assert [row[1] for row in read_stock_rows(spark, paths["output"])] == [10, 7, 12, 8]


def test_daily_run_does_not_overwrite_newer_outputs(spark, evening):
    data_dir, paths = evening
    archive_runs.daily_run_from_archives(spark, data_dir, **paths)
    stale_run = archive_runs.daily_run_from_archives(
        spark, data_dir, as_of=date(2025, 4, 1), **paths
    )
    assert stale_run.first().run_day is None
    assert TableStore(spark, paths["output"]).release_number == 1
