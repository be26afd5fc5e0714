"""Test operator correctness on skewed data, where one group spans many tasks."""

import random
import statistics
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, row_number, spark_partition_id

from afterbell.operators.bars import stock_bars, stock_histories
from afterbell.operators.cleaning import keep_latest_per_key
from afterbell.operators.components import find_connected_components
from afterbell.operators.ranking import (
    compute_exact_median,
    find_group_extremes,
    with_row_position,
    with_group_totals,
)
from afterbell.operators.valuations import select_top_by_market_cap
from afterbell.schemas import BAR_VALUE_COLUMNS
from afterbell.sources.feeds import read_feed
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.invented_market import make_stock_line, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in one group, many tied values and some nulls."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id < 1500, 'hot', string(int(sqrt(id - 1500)))) AS team",
        "if(id % 11 = 0, NULL, double(pmod(hash(id), 40))) AS value",
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_row_numbers_match_window_function(skewed, within):
    order_by = [desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*within)
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert to_sorted_rows(
        with_row_position(skewed, order_by, within)
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize("within", [(), ("team",)])
def test_weighted_row_numbers_match_running_sum(skewed, within):
    df = skewed.selectExpr("*", "id % 7 + 1 AS weight")
    window = Window.partitionBy(*within)
    order_by = [desc_nulls_last("value"), "id"]
    weight_sum = F.sum("weight")
    expected_df = df.select(
        "*", weight_sum.over(window.orderBy(*order_by)), weight_sum.over(window)
    )
    assert to_sorted_rows(
        with_row_position(df, order_by, within, "weight")
    ) == to_sorted_rows(expected_df)


def test_medians_are_exact(skewed):
    values_by_team = {}
    for row in skewed.filter("value IS NOT NULL").collect():
        values_by_team.setdefault(row.team, []).append(row.value)
    expected = [
        (team, len(values), statistics.median(values))
        for team, values in values_by_team.items()
    ]
    assert_same_rows(compute_exact_median(skewed, ["team"], "value", "id"), expected)


def test_salted_totals_match_window_function_and_split_hot_key(skewed):
    window = Window.partitionBy("team")
    totals_df = with_group_totals(
        skewed, "team", "id", size=("sum", "1"), top=("max", "value")
    )
    expected_df = skewed.select(
        "*", count("*").over(window), F.max("value").over(window)
    )
    assert to_sorted_rows(totals_df) == to_sorted_rows(expected_df)
    partition_sizes_df = (
        totals_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 750


@pytest.mark.parametrize("kind", ["double", "string"])
def test_deduplication_keeps_entire_latest_row_including_nulls(spark, kind):
    rows = [("a", 1, 5, 5), ("a", 9, None, 7), ("a", 4, 6, None), ("b", 2, None, None)]
    df = spark.createDataFrame(
        rows, "key string, row_id long, x int, y int"
    ).selectExpr("key", "row_id", f"CAST(x AS {kind}) AS x", "y")
    latest_df = keep_latest_per_key(df, ["key"], count_as="versions")
    assert to_sorted_rows(latest_df) == [("a", 9, None, 7, 3), ("b", 2, None, None, 1)]


def test_group_extremes_break_ties_by_smallest_name(spark):
    rows = [("b", 2.0), ("a", 2.0), ("d", 1.0), ("c", 1.0), ("0", None)]
    df = spark.createDataFrame(rows, "name string, x double")
    assert to_sorted_rows(find_group_extremes(df, [], "name", "x")) == [
        (4, "a", 2.0, "c", 1.0)
    ]


def test_distributed_market_cap_ranking_matches_single_task_ranking(
    skewed, monkeypatch
):
    market_caps_df = skewed.selectExpr("string(id) AS symbol", "value AS mcap")
    expected = to_sorted_rows(select_top_by_market_cap(market_caps_df, 2900))
    monkeypatch.setattr("afterbell.operators.valuations._LONGEST_SHORT_LIST", 10)
    assert to_sorted_rows(select_top_by_market_cap(market_caps_df, 2900)) == expected


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    nodes = list(range(260))
    random.Random(3).shuffle(nodes)
    chain = nodes[:100]
    star = nodes[100:250]
    cycle = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert to_sorted_rows(find_connected_components(edges_df)) == to_sorted_rows(
        expected
    )


@pytest.fixture
def restated_prices(spark, tmp_path):
    """Return a synthetic feed with one hot symbol, duplicate lines, and missing ids and keys."""
    days = [date(2024, 3, day) for day in (4, 5, 6)]
    lines = [
        make_stock_line(n, days[n % 2], "HOT" + " " * (n % 3), n) for n in range(200)
    ]
    lines += [make_stock_line(200 + n, days[0], "CALM", n) for n in (0, 1, 1)]
    lines += [make_stock_line(None, day, "HOT", 7) for day in days[1:]]
    lines += [
        make_stock_line(300, days[0], "HOT", 1, series="N1"),
        make_stock_line(301, days[0], None, 1),
    ]
    lines += [make_stock_line(302, days[0], "HOT", 1, file_name="Pd_latest.csv")]
    return read_feed(spark, write_tables(tmp_path, price_feed=lines), "price_feed")


@pytest.mark.parametrize("most_hot_symbols", [0, 1])
def test_wide_histories_match_stock_bars(
    restated_prices, monkeypatch, most_hot_symbols
):
    monkeypatch.setattr("afterbell.operators.bars._MOST_HOT_SYMBOLS", most_hot_symbols)
    monkeypatch.setattr("afterbell.operators.bars._DAYS_PER_CENTURY", 50)
    wide_df = stock_histories(restated_prices, *BAR_VALUE_COLUMNS, wide=True)
    assert to_sorted_rows(wide_df) == to_sorted_rows(
        stock_bars(restated_prices, *BAR_VALUE_COLUMNS)
    )
    assert stock_histories(
        restated_prices.limit(0), *BAR_VALUE_COLUMNS, wide=True
    ).isEmpty()


def test_hot_symbol_is_deduplicated_before_shuffle_by_symbol(
    restated_prices, monkeypatch
):
    shuffled_ids = []

    def capture_row_ids(df, *_):
        shuffled_ids.extend(
            row.row_id for row in df.filter("row_id IS NOT NULL").collect()
        )
        return df

    monkeypatch.setattr("afterbell.runtime.SORT_TASK_BYTES", 1)
    monkeypatch.setattr("afterbell.operators.bars._MOST_HOT_SYMBOLS", 1)
    monkeypatch.setattr(
        "afterbell.operators.bars.partition_for_windows", capture_row_ids
    )
    stock_histories(restated_prices, *BAR_VALUE_COLUMNS, wide=True)
    assert sorted(shuffled_ids) == [198, 199, 200, 201, 201]
