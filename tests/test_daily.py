"""Daily run tests: idempotency, crash recovery, late-arriving files and corrections."""

from datetime import date, timedelta
from functools import partial

import pytest

from afterbell.operators.bars import exported_bars
from afterbell.operators.upsert import MIGRATED_REVISION
from afterbell.plans import backfill, daily
from afterbell.sinks.dashboard_files import OUTPUTS
from afterbell.sinks.history import SYMBOL_BUCKETS_KEY, STOCKS
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import TableStore
from afterbell.sources.feeds import read_feed
from afterbell.streaming.tables import stream_daily_updates
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_published_records,
    to_sorted_rows,
)
from tests.invented_market import (
    TRACKED_INDICES,
    make_delivery,
    make_index_line,
    append_parquet_file,
    make_stock_line,
    write_tables,
)
from tests.stopping import SimulatedCrash, crash_at_commit

DAYS = [date(2024, 1, 20) + timedelta(10 * n) for n in range(7)]


def session(n: int) -> list[dict]:
    day = DAYS[n]
    price_range = {"high_price": str(20 + n), "low_price": "1"}
    return [
        make_stock_line(10 * n, day, "A", 10 + n),
        make_stock_line(10 * n + 1, day, "B", 50 - n),
        make_stock_line(10 * n + 2, day, "OUTSIDER", 1),
        make_index_line(10 * n + 3, day, "Test Banks", 100, 100 + n, **price_range),
        make_index_line(10 * n + 4, day, "Test Tech", 200, 200 - n, **price_range),
    ]


@pytest.fixture
def market(spark, tmp_path):
    """Backfill five trading sessions with three-session moving averages."""
    mcap_rows = [
        {
            **make_delivery("mcap", DAYS[0]),
            "symbol": symbol,
            "series": "EQ",
            "market_cap": cap,
        }
        for symbol, cap in (("A", "5"), ("B", "7"))
    ]
    mover_rows = [
        {**make_delivery("Gl", DAYS[6]), "gain_loss": "G", "security": "A LTD"}
    ]
    data_dir = write_tables(
        tmp_path / "data",
        price_feed=[line for n in range(5) for line in session(n)],
        mcap_feed=mcap_rows,
        mover_feed=mover_rows,
        tracked_indices=TRACKED_INDICES,
    )
    paths = {"state": tmp_path / "state", "output": tmp_path / "out"}
    backfill.backfill_all_outputs(spark, data_dir, lengths=[3], **paths)
    return data_dir, paths


def read_published_tables(spark, root) -> dict[str, list[tuple]]:
    store = TableStore(spark, root)
    return {name: to_sorted_rows(store.read(name)) for name in OUTPUTS}


def test_incremental_runs_match_full_backfill(spark, market, tmp_path):
    data_dir, paths = market
    append_parquet_file(data_dir, "price_feed", session(5) + session(6))
    for day in DAYS[5:]:
        summary_df = daily.daily_update_all_outputs(spark, data_dir, **paths)
        assert {row.last_date for row in summary_df.collect()} == {day, None}
    backfill.backfill_all_outputs(spark, data_dir, tmp_path / "whole", lengths=[3])
    assert read_published_tables(spark, paths["output"]) == read_published_tables(
        spark, tmp_path / "whole"
    )

    releases = [TableStore(spark, root).release_number for root in paths.values()]
    daily.daily_update_all_outputs(spark, data_dir, **paths)
    assert [
        TableStore(spark, root).release_number for root in paths.values()
    ] == releases
    with pytest.raises(ValueError, match="past"):
        daily.daily_update_all_outputs(spark, data_dir, run_day=DAYS[5], **paths)


def test_run_recovers_from_crash_before_or_after_publishing(spark, market):
    data_dir, paths = market
    append_parquet_file(data_dir, "price_feed", session(5) + session(6))
    before = read_published_tables(spark, paths["output"])
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        daily.daily_update_all_outputs(spark, data_dir, **paths)
    assert read_published_tables(spark, paths["output"]) == before

    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        daily.daily_update_all_outputs(spark, data_dir, **paths)
    after = read_published_tables(spark, paths["output"])
    assert after["index_latest"][0][0] == DAYS[5]
    daily.daily_update_all_outputs(spark, data_dir, **paths)
    assert read_published_tables(spark, paths["output"]) == after
    daily.daily_update_all_outputs(spark, data_dir, run_day=DAYS[5], **paths)
    assert read_published_tables(spark, paths["output"]) == after


def test_correction_updates_later_averages_without_rewriting_earlier_months(
    spark, market
):
    data_dir, paths = market
    before = TableStore(spark, paths["state"]).folders(STOCKS.table)
    append_parquet_file(
        data_dir, "price_feed", [make_stock_line(49, DAYS[2], "A", 42), *session(5)]
    )
    stocks_df = daily.daily_stock_upsert(spark, data_dir, paths["state"])
    rows = stocks_df.filter("symbol = 'A'").orderBy("trade_date").collect()
    assert [row.close_price for row in rows] == [10, 11, 42, 13, 14, 15]
    assert [row.ma_3 for row in rows] == [None, None, 21, 22, 23, 14]
    assert [row.origin for row in rows] == [
        "kept",
        "kept",
        "replaced",
        "kept",
        "kept",
        "inserted",
    ]
    unchanged = set(before) & set(
        TableStore(spark, paths["state"]).folders(STOCKS.table)
    )
    assert [folder.rpartition("=")[2] for folder in unchanged] == ["2024-01-01_0"]


def test_day_without_known_symbols_does_not_block_next_day(spark, market):
    data_dir, paths = market
    append_parquet_file(
        data_dir,
        "price_feed",
        [make_stock_line(50, DAYS[5], "OUTSIDER", 1), *session(6)],
    )
    daily.daily_stock_upsert(spark, data_dir, paths["state"])
    stocks_df = daily.daily_stock_upsert(spark, data_dir, paths["state"])
    assert to_sorted_rows(
        stocks_df.filter("origin != 'kept'").select("symbol", "trade_date")
    ) == [
        ("A", DAYS[6]),
        ("B", DAYS[6]),
    ]


def test_index_missing_from_redelivery_keeps_bar_but_nulls_matrix_cell(spark, market):
    data_dir, paths = market
    redelivery = make_delivery("pd", DAYS[4], delay=1, long_year=True)
    append_parquet_file(
        data_dir,
        "price_feed",
        [make_index_line(49, DAYS[4], "Test Banks", 100, 150, **redelivery)],
    )
    date_filter = f"trade_date = '{DAYS[4]}'"
    indices_df = daily.daily_index_upsert(
        spark, data_dir, paths["state"], run_day=DAYS[4]
    )
    assert to_sorted_rows(
        indices_df.filter(date_filter).select("security", "close_price", "origin")
    ) == [
        ("Test Banks", 150.0, "replaced"),
        ("Test Tech", 196.0, "kept"),
    ]
    matrix_df = daily.daily_matrix_upsert(spark, data_dir, paths["state"])
    assert to_sorted_rows(matrix_df.filter(date_filter).select("banks", "tech")) == [
        (0.5, None)
    ]


@pytest.mark.parametrize(
    "job",
    [
        partial(daily.daily_stock_upsert, run_day=date(2024, 2, 9)),
        partial(daily.daily_index_upsert, run_day=date(2024, 2, 9)),
        daily.daily_matrix_upsert,
    ],
    ids=["stocks", "indices", "matrix"],
)
def test_upsert_is_idempotent_without_ledger(spark, unruly_dir, tmp_path, job):
    first_run_rows = to_sorted_rows(job(spark, unruly_dir, tmp_path))
    assert {row[-1] for row in first_run_rows} == {"kept", "replaced", "inserted"}
    store = TableStore(spark, tmp_path)
    store.notes.clear()
    store.commit()
    assert to_sorted_rows(job(spark, unruly_dir, tmp_path)) == first_run_rows


def test_catch_up_resumes_after_crash_without_reprocessing_days(
    spark, unruly_dir, tmp_path
):
    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        daily.catch_up_after_outage(spark, unruly_dir, tmp_path, days_per_step=100)
    crashed_store = TableStore(spark, tmp_path)
    assert len(WatermarkLedger(crashed_store, STOCKS.table).applied_days()) == 100
    march_folders = {
        folder
        for folder in crashed_store.folders(STOCKS.table)
        if "=2024-03-01_" in folder
    }

    result_df = daily.catch_up_after_outage(
        spark, unruly_dir, tmp_path, days_per_step=130
    )
    assert_matches_sql(result_df, "catch_up_after_outage", unruly_dir)
    recovered_store = TableStore(spark, tmp_path)
    assert march_folders and march_folders <= set(recovered_store.folders(STOCKS.table))

    assert_same_rows(
        daily.catch_up_after_outage(spark, unruly_dir, tmp_path), result_df
    )
    assert TableStore(spark, tmp_path).release_number == recovered_store.release_number


def test_state_and_outputs_cannot_share_a_store(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="different locations"):
        daily.daily_update_all_outputs(
            spark, empty_dir, state=tmp_path, output=f"{tmp_path}/"
        )


def test_moving_average_lookback_extends_for_dormant_symbols(spark, tmp_path):
    days = [date(2021, 1, 4), date(2022, 6, 1), date(2024, 2, 27), date(2024, 2, 28)]
    days_by_symbol = {"BUSY": days, "DORMANT": days[:2], "RARE": days[::3]}
    export_rows = [
        {
            "row_id": 10 * n + i,
            "date_text": str(day),
            "symbol": symbol,
            "close_price": "3",
        }
        for n, symbol in enumerate(days_by_symbol)
        for i, day in enumerate(days_by_symbol[symbol])
    ]
    lines = [
        make_stock_line(n, date(2024, 3, 1), symbol, 6)
        for n, symbol in enumerate(days_by_symbol)
    ]
    data_dir = write_tables(
        tmp_path / "data", stored_stocks=export_rows, price_feed=lines
    )
    store = TableStore(spark, tmp_path / "state")
    bars_df = exported_bars(
        read_feed(spark, data_dir, "stored_stocks"), "symbol", *STOCKS.values
    )
    STOCKS.load(store, bars_df, MIGRATED_REVISION, lengths=[3])
    store.commit()
    inserted_df = daily.daily_stock_upsert(spark, data_dir, store.root).filter(
        "origin = 'inserted'"
    )
    assert to_sorted_rows(inserted_df.select("symbol", "ma_3")) == [
        (symbol, 4.0) for symbol in days_by_symbol
    ]


def test_migrates_legacy_csv_export(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 300)
    data_dir = write_tables(
        tmp_path, price_feed=[make_stock_line(1, date(2024, 3, 1), "A", 500)]
    )
    header = (
        "Date,symbol,security,close_price,prev_cl_pr,open_price,high_price,low_price,"
        "hi_52_wk,lo_52_wk,mcap,net_trdval, Adjusted P/E\n"
    )
    date_strings = ("2024-02-29", "29-02-2024")
    lines = (
        f'{date_strings[n % 2]},A,"A, ""B"" LTD",{n},,,,,,,,,12\n' for n in range(100)
    )
    (tmp_path / "stored_stocks.csv").write_text(header + "".join(lines))
    stocks_df = daily.daily_stock_upsert(spark, data_dir)
    assert to_sorted_rows(
        stocks_df.select("trade_date", "security", "close_price", "adjusted_pe")
    ) == [
        (date(2024, 2, 29), 'A, "B" LTD', 99.0, 12.0),
        (date(2024, 3, 1), "A LTD", 500.0, None),
    ]


def test_historical_correction_rewrites_only_affected_partitions(
    spark, tmp_path, settings
):
    settings(SYMBOL_BUCKETS_KEY, 2)
    days = [date(2024, 1, 1) + timedelta(7 * n) for n in range(60)]
    symbols = "ABCDEF"
    pairs = [(day, symbol) for day in days for symbol in symbols]
    lines = [
        make_stock_line(n, day, symbol, n % 17) for n, (day, symbol) in enumerate(pairs)
    ]
    mcap_rows = [
        {**make_delivery("mcap", days[0]), "symbol": symbol, "series": "EQ"}
        for symbol in symbols
    ]
    data_dir = write_tables(tmp_path / "data", price_feed=lines, mcap_feed=mcap_rows)
    paths = {"state": tmp_path / "state", "output": tmp_path / "out"}
    tables = {"state": STOCKS.table, "output": "stocks_data"}
    backfill.backfill_all_outputs(spark, data_dir, lengths=[2, 8], **paths)
    before = {
        key: TableStore(spark, paths[key]).partitions(tables[key]) for key in paths
    }

    append_parquet_file(
        data_dir,
        "price_feed",
        [make_stock_line(999, date(2024, 3, 25), "A", 500, security="NEW")],
    )
    daily.daily_update_all_outputs(spark, data_dir, **paths)
    for key, old_partitions in before.items():
        rewritten = (
            TableStore(spark, paths[key]).partitions(tables[key]).items()
            - old_partitions.items()
        )
        assert len(old_partitions) == 28
        assert sorted(partition[:7] for partition, _ in rewritten) == [
            "2024-03",
            "2024-04",
            "2024-05",
        ]
    backfill.backfill_all_outputs(spark, data_dir, tmp_path / "whole", lengths=[2, 8])
    for name in OUTPUTS:
        assert read_published_records(paths["output"], name) == read_published_records(
            tmp_path / "whole", name
        )


@pytest.mark.parametrize("job", [daily.catch_up_after_outage, stream_daily_updates])
def test_daily_run_syncs_all_outputs_to_latest_stock_date(spark, market, tmp_path, job):
    data_dir, paths = market
    append_parquet_file(data_dir, "price_feed", session(5) + session(6))
    job(spark, data_dir, paths["state"])
    stock_folders = TableStore(spark, paths["state"]).folders(STOCKS.table)
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        daily.daily_update_all_outputs(spark, data_dir, **paths)
    daily.daily_update_all_outputs(spark, data_dir, **paths)
    assert TableStore(spark, paths["state"]).folders(STOCKS.table) == stock_folders
    backfill.backfill_all_outputs(spark, data_dir, tmp_path / "whole", lengths=[3])
    assert read_published_tables(spark, paths["output"]) == read_published_tables(
        spark, tmp_path / "whole"
    )


def test_new_index_code_adds_column(spark, market):
    data_dir, paths = market
    append_parquet_file(
        data_dir,
        "price_feed",
        [*session(5), make_index_line(59, DAYS[5], "Test Ships", 100, 110)],
    )
    with pytest.warns(UserWarning, match="ships"):
        daily.daily_update_all_outputs(spark, data_dir, run_day=DAYS[4], **paths)
    daily.daily_update_all_outputs(spark, data_dir, codes=["ships"], **paths)
    matrix_rows = read_published_records(paths["output"], "index_pct")
    assert [(row["banks"], row["ships"]) for row in matrix_rows[-2:]] == [
        ("0.04", ""),
        ("0.05", "0.1"),
    ]
    assert (
        read_published_records(paths["output"], "index_latest")[0]["ships"]
        == "+10.0 % ▲"
    )


def test_rebalance_swaps_members_and_restores_retired_history(spark, market):
    data_dir = market[0]
    state_dir = market[1]["state"]

    def run_rebalance(*members: str, day: date) -> list[tuple]:
        mcap_rows = [
            {**make_delivery("mcap", day), "symbol": symbol, "series": "EQ"}
            for symbol in members
        ]
        append_parquet_file(data_dir, "mcap_feed", mcap_rows)
        return to_sorted_rows(
            daily.rebalance_stored_universe(spark, data_dir, state_dir)
        )

    members = ("A", "OUTSIDER", "UNLISTED")
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        run_rebalance(*members, day=DAYS[4])
    assert to_sorted_rows(STOCKS.keys(TableStore(spark, state_dir))) == [("A",), ("B",)]
    first_run_rows = run_rebalance(*members, day=DAYS[4])
    expected_origins = {("A", "kept"), ("B", "retired"), ("OUTSIDER", "inserted")}
    assert {(row[1], row[-1]) for row in first_run_rows} == expected_origins and len(
        first_run_rows
    ) == 15
    assert run_rebalance(day=DAYS[4]) == first_run_rows

    append_parquet_file(
        data_dir,
        "price_feed",
        [*session(5), make_stock_line(59, DAYS[5], "UNLISTED", 3)],
    )
    latest_df = daily.daily_stock_upsert(spark, data_dir, state_dir).filter(
        f"trade_date = '{DAYS[5]}'"
    )
    assert sorted(row.symbol for row in latest_df.collect()) == list(members)
    restored_origins = [
        row[-1] for row in run_rebalance("B", day=DAYS[5]) if row[1] == "B"
    ]
    assert restored_origins == ["kept"] * 5 + ["inserted"]
