"""Test that streams match batch results regardless of input order, micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from afterbell.plans.daily import daily_update_all_outputs
from afterbell.plans.updates import open_state
from afterbell.sinks.history import STOCKS
from afterbell.sinks.ledger import WatermarkLedger
from afterbell.sinks.store import TableStore
from afterbell.sources.feeds import read_feed
from afterbell.sources.prices import PriceSource
from afterbell.streaming import batches, boards, tables
from tests.brute_force import expected_raw_prices
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_published_records,
    to_sorted_rows,
)
from tests.invented_market import (
    TRACKED_INDICES,
    append_parquet_file,
    make_stock_line,
    write_tables,
)
from tests.stopping import crash_at_commit

DAYS = (date(2024, 3, 4), date(2024, 3, 5))
STREAMS = {
    boards.stream_latest_quotes: "price_feed",
    boards.stream_index_changes: "price_feed",
    boards.stream_arrival_monitor: "price_feed",
    tables.stream_daily_updates: "price_feed",
    tables.stream_advance_decline: "price_feed",
    tables.stream_breakout_alerts: "breakout_feed",
}


def run_stream_with_restarts(spark, job, feed: str, input_tables: dict, base_dir):
    """Stream a feed as three interleaved files, crashing once after and once before a commit."""
    chunks = [input_tables[feed][start::3] for start in range(3)]
    data_dir = write_tables(base_dir / "data", **{**input_tables, feed: chunks[0]})
    state_dir = base_dir / "state"
    append_parquet_file(data_dir, feed, chunks[1])
    if job is tables.stream_daily_updates:
        open_state(spark, data_dir, state_dir, STOCKS)
    for after_commit in (True, False):
        with crash_at_commit(1, after_commit), pytest.raises(
            StreamingQueryException, match="stopped for"
        ):
            job(spark, data_dir, state_dir, files_per_batch=1)
    append_parquet_file(data_dir, feed, chunks[2])
    return job(spark, data_dir, state_dir, files_per_batch=1), data_dir


def test_each_archive_is_appended_or_quarantined_exactly_once(
    spark, unruly_tables, tmp_path
):
    job = tables.stream_archive_ingest
    result_df, _ = run_stream_with_restarts(
        spark, job, "zip_files", unruly_tables, tmp_path
    )
    assert_same_rows(result_df, expected_raw_prices(unruly_tables["zip_files"]))
    quarantine_df = TableStore(spark, tmp_path / "state").read(
        "archive_prices_quarantine"
    )
    assert quarantine_df.filter("reason = 'unreadable_archive'").count() == 5


def test_batch_id_is_updated_only_on_changed_rows(spark, tmp_path):
    lines = [make_stock_line(n, DAYS[n], "A", 11, prev_cl_pr="10") for n in range(2)]
    data_dir = write_tables(tmp_path / "data", price_feed=lines)
    state_dir = tmp_path / "state"
    tables.stream_advance_decline(spark, data_dir, state_dir)
    append_parquet_file(
        data_dir, "price_feed", [make_stock_line(9, DAYS[0], "A", 9, prev_cl_pr="10")]
    )
    tables.stream_advance_decline(spark, data_dir, state_dir)
    counts_df = TableStore(spark, state_dir).read("advance_decline")
    assert to_sorted_rows(
        counts_df.select("trade_date", "advances", "declines", "batch_id")
    ) == [
        (DAYS[0], 0, 1, 1),
        (DAYS[1], 1, 0, 0),
    ]


def test_small_state_uses_few_partitions_regardless_of_session_config(
    spark, unruly_dir, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", 500)
    boards.stream_arrival_monitor(spark, unruly_dir, tmp_path)
    assert len(list(tmp_path.glob("_progress/arrivals/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_stream_all_outputs_stays_up_to_date_across_restarts(
    spark, unruly_tables, tmp_path
):
    chunks = [unruly_tables["price_feed"][start::2] for start in range(2)]
    data_dir = write_tables(
        tmp_path / "data", **{**unruly_tables, "price_feed": chunks[0]}
    )
    paths = {"state": tmp_path / "state", "output": tmp_path / "out"}
    tables.stream_all_outputs(spark, data_dir, **paths)
    append_parquet_file(data_dir, "price_feed", chunks[1])
    with crash_at_commit(2), pytest.raises(
        StreamingQueryException, match="stopped for"
    ):
        tables.stream_all_outputs(spark, data_dir, **paths)
    result_df = tables.stream_all_outputs(spark, data_dir, **paths)
    assert_matches_sql(result_df, "stream_all_outputs", data_dir)

    release_numbers = [
        TableStore(spark, root).release_number for root in paths.values()
    ]
    daily_update_all_outputs(
        spark, data_dir, codes=[index["code"] for index in TRACKED_INDICES], **paths
    )
    assert [
        TableStore(spark, root).release_number for root in paths.values()
    ] == release_numbers

    append_parquet_file(
        data_dir,
        "tracked_indices",
        [{"index_name": "Test New", "code": "new", "kind": "broad"}],
    )
    tables.stream_all_outputs(spark, data_dir, **paths)
    assert read_published_records(paths["output"], "index_latest")[0]["new_val"] == ""


def test_stream_all_outputs_reads_lines_once_and_marks_filtered_lines_processed(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_stock_line(n, DAYS[0], symbol, n)
        for n, symbol in enumerate(["A", " A ", "B", None])
    ]
    lines += [
        make_stock_line(4, DAYS[0], "A", 4, series=None),
        make_stock_line(5, DAYS[1], "B", 5),
    ]
    lines += [make_stock_line(6, DAYS[0], "A", 6, ind_sec=None), lines[1]]
    stored_stocks = [
        {"row_id": 1, "date_text": "2024-03-01", "symbol": "A", "close_price": "9"}
    ]
    data_dir = write_tables(
        tmp_path / "data",
        price_feed=lines,
        stored_stocks=stored_stocks,
        tracked_indices=TRACKED_INDICES,
    )
    queries, original_start = [], batches._start

    def spy_start(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(batches, "_start", spy_start)
    tables.stream_all_outputs(spark, data_dir, tmp_path / "state")
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == len(
        lines
    )

    store = TableStore(spark, tmp_path / "state")
    closes_df = STOCKS.read(store).select("trade_date", "symbol", "close_price")
    assert to_sorted_rows(closes_df) == [(date(2024, 3, 1), "A", 9), (DAYS[0], "A", 1)]
    price_source = PriceSource.of_feed(read_feed(spark, data_dir, "price_feed"))
    assert WatermarkLedger(store, STOCKS.table).pending_days(price_source) == []


def test_latest_quotes_appends_changed_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("afterbell.streaming.batches._BATCHES_PER_COMPACTION", 2)
    lines = [make_stock_line(n, DAYS[0], symbol, 1) for n, symbol in enumerate("AB")]
    data_dir = write_tables(tmp_path / "data", price_feed=lines)
    state_dir = tmp_path / "state"
    boards.stream_latest_quotes(spark, data_dir, state_dir)
    for close, expected_row_count in ((2, 3), (3, 2)):
        append_parquet_file(
            data_dir, "price_feed", [make_stock_line(close, DAYS[1], "A", close)]
        )
        quotes_df = boards.stream_latest_quotes(spark, data_dir, state_dir)
        assert to_sorted_rows(quotes_df.select("symbol", "close_price")) == [
            ("A", close),
            ("B", 1),
        ]
        assert (
            TableStore(spark, state_dir).read("latest_quotes").count()
            == expected_row_count
        )
