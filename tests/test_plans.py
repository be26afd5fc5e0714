"""Tests for the physical plan properties that determine how jobs scale to large data."""

import re
from datetime import date
from pathlib import Path

import pytest

from afterbell.operators.averages import with_moving_averages
from afterbell.operators.bars import stock_bars
from afterbell.operators.cleaning import with_file_date, cast_exprs
from afterbell.operators.records import with_prior_high_low
from afterbell.operators.valuations import with_valuations_as_of
from afterbell.plans import (
    archive_runs,
    backfill,
    calendars,
    indices,
    ingest,
    market,
    quality,
    stocks,
    trends,
)
from afterbell.runtime import materialize
from afterbell.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, PRICE_REPORT
from afterbell.sinks.store import TableStore, open_store
from afterbell.sources import landed
from afterbell.sources.csv_reports import read_report
from afterbell.sources.feeds import read_feed
from afterbell.sources.report_feeds import valuations_in

# Maximum method size, in bytes, that the JVM will JIT-compile.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    settings("spark.sql.adaptive.enabled", False)

    def get_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def prices(spark, unruly_dir):
    return read_feed(spark, unruly_dir, "price_feed")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (stocks.position_52_week, 1),
        (trends.stock_moving_averages, 2),
        (trends.stock_exponential_averages, 2),
        (trends.moving_average_crossovers, 2),
        (stocks.weekly_monthly_bars, 2),
        (quality.recompute_52_week_range, 2),
        (market.top_movers, 2),
        (market.moving_average_breadth, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_job_has_expected_shuffle_count_and_deduplicates_map_side(
    spark, unruly_dir, explain, job, shuffles
):
    *shuffle_stages, scan_stage = explain(job(spark, unruly_dir)).split("Exchange ")
    assert len(shuffle_stages) == shuffles
    assert "partial_max_by" in scan_stage
    assert not any(stage.startswith("SinglePartition") for stage in shuffle_stages)


@pytest.mark.parametrize(
    "job",
    [
        quality.recompute_52_week_range,
        quality.previous_close_breaks,
        calendars.calendar_day_closes,
        calendars.missing_session_gaps,
        trends.split_adjusted_history,
        trends.stock_moving_averages,
        trends.volume_trend,
        market.moving_average_breadth,
        market.ema_breadth,
        stocks.stock_price_history,
    ],
)
def test_window_partition_count_scales_with_feed_size(
    spark, unruly_dir, explain, monkeypatch, job
):
    for module in (stocks, trends):
        monkeypatch.setattr(module, "publish", lambda _, write: write.rows)
    feed_bytes = sum(
        file.stat().st_size for file in Path(unruly_dir, "price_feed.parquet").iterdir()
    )
    for task_bytes in (200, 100):
        monkeypatch.setattr("afterbell.runtime.SORT_TASK_BYTES", task_bytes)
        plan = explain(job(spark, unruly_dir))
        (num_partitions,) = re.findall(r"Exchange \w+\(symbol#[^,]*, (\d+)\)", plan)
        assert (
            (int(num_partitions) - 1) * task_bytes
            < feed_bytes
            <= int(num_partitions) * task_bytes
        )


def test_prior_high_low_sorts_bars_without_exploding_them(spark, explain):
    bars_df = spark.createDataFrame(
        [("A", date(2024, 1, 2), 2.0, 1.0)],
        "symbol string, trade_date date, high_price double, low_price double",
    )
    plan = explain(with_prior_high_low(bars_df, "symbol", 364))
    assert "Generate" not in plan
    assert (plan.count("Exchange "), plan.count(" Sort [")) == (1, 2)


def test_moving_averages_share_one_sort_and_run_in_jvm(spark, unruly_dir, explain):
    plan = explain(trends.stock_moving_averages(spark, unruly_dir))
    assert plan.count(" Sort [") == 1
    assert not re.search("Python|Arrow|collect_list", plan)


def test_series_and_date_filters_are_pushed_down_and_columns_pruned(prices, explain):
    plan = explain(stock_bars(prices, "close_price", days=[date(2024, 2, 29)]))
    assert (
        "StringContains(series,EQ)" in plan
        and "StringContains(file_name,290224.)" in plan
    )
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert scanned_columns == ["row_id", "file_name", "series", "symbol", "close_price"]


def test_index_flag_filter_is_pushed_down(spark, unruly_dir, explain):
    assert "EqualTo(ind_sec,Y)" in explain(indices.sector_trend(spark, unruly_dir))


def test_small_symbol_set_is_semi_joined_before_shuffle(spark, prices, explain):
    plan = explain(
        stock_bars(prices, "security", symbols=spark.sql("SELECT 'HOT' AS symbol"))
    )
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_large_symbol_set_is_semi_joined_after_deduplication(
    prices, explain, as_if_large
):
    plan = explain(
        stock_bars(prices, "close_price", symbols=prices.select("symbol").distinct())
    )
    assert "Broadcast" not in plan
    assert plan.index("LeftSemi") < plan.index("partial_max_by")


def test_top_movers_are_limited_before_shuffle(spark, unruly_dir, explain):
    assert re.search(
        "WindowGroupLimit .* Partial", explain(market.top_movers(spark, unruly_dir))
    )


def test_single_day_bars_scan_only_as_of_snapshots(spark, unruly_dir, prices, explain):
    days = [date(2024, 6, 3)]
    market_caps_df = read_feed(spark, unruly_dir, "mcap_feed")
    pe_ratios_df = read_feed(spark, unruly_dir, "pe_feed")
    plan = explain(
        with_valuations_as_of(
            stock_bars(prices, days=days), days, market_caps_df, pe_ratios_df
        )
    )
    scans = plan.split("FileScan")[1:]
    assert len(scans) == 3 and all("StringContains(file_name" in scan for scan in scans)


def test_date_filter_is_pushed_down_before_report_parsing(spark, unruly_dir, explain):
    lines_df = read_report(read_feed(spark, unruly_dir, "csv_files"), PRICE_REPORT)
    scans = explain(with_file_date(lines_df, days=[date(2025, 4, 1)])).split(
        "FileScan"
    )[1:]
    assert scans and all("StringContains(file_name,010425.)" in scan for scan in scans)


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_price_files,
        ingest.read_latest_price_day,
        ingest.load_valuation_files,
        ingest.load_list_files,
        ingest.ingest_short_sales,
    ],
)
def test_file_bodies_are_scanned_once_with_file_name_filter(
    spark, unruly_dir, explain, monkeypatch, job
):
    plans = []

    def spy_materialize(df):
        plans.append(explain(df))
        return materialize(df)

    def fake_publish(_, main_write, *extra_writes):
        plans.extend(explain(write.rows) for write in extra_writes)
        return main_write.rows

    for module in ("plans.ingest", "sources.csv_reports"):
        monkeypatch.setattr(f"afterbell.{module}.materialize", spy_materialize)
    monkeypatch.setattr(ingest, "publish", fake_publish)
    plans.append(explain(job(spark, unruly_dir)))
    (scan,) = re.findall("FileScan.*body:string", "\n".join(plans))
    assert "StringStartsWith(file_name" in scan


def test_stored_reports_are_partition_pruned_by_feed_and_day(
    spark, unruly_dir, explain
):
    reports = landed.ingest_new_files(open_store(spark, None, "reports"), unruly_dir)
    prices_df = with_file_date(
        landed.parse_valid_lines(reports, PRICE_REPORT), days=[date(2025, 4, 1)]
    )
    for df in (prices_df, *valuations_in(reports)):
        (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", explain(df))
        assert re.search(r"feed#\d+ = ", filters) and re.search(
            r"file_day#\d+ (=|IN) ", filters
        )


def test_snapshot_file_selection_does_not_read_body_column(spark, unruly_dir, explain):
    assert "body" not in explain(ingest.pick_snapshot_files(spark, unruly_dir))


def test_widest_parsers_stay_under_jit_limit(spark, unruly_dir, prices, explain):
    lines_df = read_report(read_feed(spark, unruly_dir, "csv_files"), PRICE_REPORT)
    bars_df = stock_bars(
        prices, "security", *PRICE_COLUMNS, "net_trdval", "net_trdqty", "trades"
    )
    for df in (lines_df.selectExpr(*cast_exprs(*PRICE_REPORT.columns)), bars_df):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize("lengths", [(20, 50, 100, 200), (5, 10, 20, 50, 100, 200)])
def test_moving_averages_of_wide_bars_stay_under_jit_limit(prices, explain, lengths):
    bars_df = stock_bars(
        prices, *BAR_VALUE_COLUMNS, "net_trdqty", "trades", "corp_ind", "mkt"
    )
    plan = explain(with_moving_averages(bars_df, "symbol", lengths), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < JIT_LIMIT


def test_upserted_rows_are_read_back_with_date_filter_pushdown(
    spark, unruly_dir, explain
):
    plan = explain(archive_runs.upsert_prices_from_archives(spark, unruly_dir))
    assert "In(trade_date" in plan.partition("PushedFilters: ")[2]


def test_initial_upsert_shuffles_history_once_for_deduplication_and_averages(
    spark, unruly_dir, explain, monkeypatch
):
    staged_dfs, original_stage = [], TableStore.stage

    def spy_stage(store, *writes):
        staged_dfs.extend(
            write.rows
            for write in writes
            if write.table == archive_runs.ALL_PRICES.table
        )
        original_stage(store, *writes)

    monkeypatch.setattr(TableStore, "stage", spy_stage)
    archive_runs.upsert_prices_from_archives(spark, unruly_dir)
    history_plan = explain(staged_dfs[0]).partition("BroadcastExchange")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", history_plan) == ["symbol"]


def test_export_does_not_sample_bars_or_recompute_joins(
    spark, unruly_dir, explain, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(explain(df))
        return materialize(df)

    for module in ("plans.backfill", "operators.ranking"):
        monkeypatch.setattr(f"afterbell.{module}.materialize", spy_materialize)
    monkeypatch.setattr(backfill, "publish", lambda _, write: write.rows)
    plans.append(explain(backfill.export_stock_history_csv(spark, unruly_dir)))
    (range_partition_plan,) = (plan for plan in plans if "rangepartitioning" in plan)
    assert not re.search("Join|FileScan|close_price", range_partition_plan)
    assert sum(plan.count("price_feed.parquet") for plan in plans) == 1
