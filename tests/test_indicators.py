"""Test moving averages, prior highs and lows, and returns against reference calculations."""

import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from afterbell.operators.averages import with_moving_averages, filter_windows_with_flag
from afterbell.operators.exponential import with_exponential_averages
from afterbell.operators.records import with_prior_high_low
from afterbell.operators.returns import with_returns
from afterbell.operators.sessions import forward_fill_with_lookback
from tests.comparing import assert_same_rows, to_sorted_rows

START_DATE = date(2024, 1, 1)
BARS_SCHEMA = "symbol string, trade_date date, close_price double"


def create_bars_df(spark, series: dict[str, list]):
    rows = [
        (symbol, START_DATE + timedelta(3 * i), close)
        for symbol, closes in series.items()
        for i, close in enumerate(closes)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, BARS_SCHEMA)


def column(df, name: str) -> dict[str, list]:
    values_by_symbol = {}
    for row in df.orderBy("trade_date").collect():
        values_by_symbol.setdefault(row.symbol, []).append(row[name])
    return values_by_symbol


def compute_reference_sma(closes: list, n: int) -> list:
    windows = (closes[max(0, end - n) : end] for end in range(1, len(closes) + 1))
    return [
        (
            float(sum(map(Fraction, map(repr, window))) / n)
            if len(window) == n and None not in window
            else None
        )
        for window in windows
    ]


def test_moving_averages_match_reference_exactly(spark):
    rng = random.Random(1)
    series = {
        "WALK": [rng.randint(-500, 10**7) / 100 for _ in range(120)],
        "FLAT": [0.1] * 60,
        "TIED": [10.05, 10.15, 10.1] * 20,
        "HOLE": [None if i == 30 else float(i) for i in range(70)],
    }
    sma_df = with_moving_averages(create_bars_df(spark, series), "symbol", [1, 3, 20])
    for n in (1, 3, 20):
        expected = {
            symbol: compute_reference_sma(closes, n)
            for symbol, closes in series.items()
        }
        assert column(sma_df, f"ma_{n}") == expected


def test_extreme_values_are_averaged_without_affecting_other_windows(spark):
    closes = [
        1.5,
        1e308,
        1e308,
        2.5,
        2.5,
        2.5,
        1e20,
        1.0,
        1e-12,
        3e-12,
        2e-12,
        None,
        1.1,
        1.1,
        1.1,
    ]
    actual = column(
        with_moving_averages(create_bars_df(spark, {"X": closes}), "symbol", [3]),
        "ma_3",
    )["X"]
    expected = compute_reference_sma(closes, 3)
    assert actual == [
        mean and pytest.approx(mean, rel=1e-14, abs=0) for mean in expected
    ]
    assert (actual[5], actual[-1]) == (2.5, 1.1)


def test_extreme_values_count_once_in_windows_of_any_length(spark):
    rng, lengths = random.Random(3), [7, 23, 50]
    series = {
        "HUGE": [rng.uniform(1, 9) * 1e30 for _ in range(120)],
        "TINY": [rng.uniform(1, 9) * 1e-30 for _ in range(120)],
        "SPIKE": [1e300 if i == 60 else 1e20 * (1 + i) for i in range(120)],
    }
    sma_df = with_moving_averages(create_bars_df(spark, series), "symbol", lengths)
    for n in lengths:
        for symbol, actual in column(sma_df, f"ma_{n}").items():
            expected = compute_reference_sma(series[symbol], n)
            assert actual == [
                mean and pytest.approx(mean, rel=1e-14, abs=0) for mean in expected
            ]


def test_constant_series_equals_its_moving_average_at_any_precision(spark):
    closes = (0.1234567891, 1e15 + 0.5, 7e-9, 1 / 3000, 1.7e308, 3e-300)
    series = {str(close): [close] * 25 for close in closes}
    sma_df = with_moving_averages(create_bars_df(spark, series), "symbol", [20])
    assert sma_df.filter("ma_20 = close_price").count() == len(closes) * 6


@pytest.mark.parametrize(
    ("level", "places"), [(50, 5), (50, 8), (0, 12), (10**9, 5), (10**14, 0)]
)
def test_side_and_trend_are_exact_for_ties_and_one_tick_differences(
    spark, level, places
):
    rng, series = random.Random(places), {}
    for symbol in range(10):
        offsets = [rng.randint(-999, 999) for _ in range(8)]
        ticks = [
            level * 10**places + 20_000 + offset
            for offset in (*offsets, -sum(offsets), 0)
        ] * 22
        ticks[-1] += 1
        series[str(symbol)] = [tick / 10**places for tick in ticks]
    bars_df = create_bars_df(spark, series)
    signals_df = with_moving_averages(
        bars_df, "symbol", [20, 50, 200], side=(1, 20), trend=(50, 200)
    )
    assert {tuple(sides[19::10]) for sides in column(signals_df, "side").values()} == {
        (0,) * 20 + (1,)
    }
    assert {tuple(signs[199:]) for signs in column(signals_df, "trend").values()} == {
        (0,) * 20 + (1,)
    }


@pytest.mark.parametrize("lengths", [[], [0], [20, 20]])
def test_rejects_invalid_window_lengths(spark, lengths):
    with pytest.raises(ValueError, match="distinct and positive"):
        with_moving_averages(create_bars_df(spark, {"X": [1.0]}), "symbol", lengths)


def test_filter_keeps_rows_whose_window_contains_changed_bar(spark):
    bars_df = create_bars_df(spark, {"X": [float(n) for n in range(12)]})
    flagged_df = bars_df.selectExpr("*", "close_price IN (2, 10) AS changed")
    assert column(
        filter_windows_with_flag(flagged_df, "symbol", "changed", 3), "close_price"
    ) == {"X": [2, 3, 4, 10, 11]}


def compute_reference_ema(closes: list, span: int) -> list:
    average, count, averages = None, 0, []
    for close in closes:
        if close is not None:
            count += 1
            average = (
                close if count == 1 else average + (close - average) * 2 / (span + 1)
            )
        averages.append(average if close is not None and count >= span else None)
    return averages


@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_exponential_averages_do_not_depend_on_batch_boundaries(
    spark, settings, batch_size
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    rng = random.Random(2)
    series = {
        f"S{n}": [
            None if rng.random() < 0.2 else rng.random() for _ in range(3 * n + 1)
        ]
        for n in range(15)
    }
    series |= {
        "FLAT": [0.1] * 30,
        "NONE": [None] * 9,
        "LATE": [None] * 9 + [10.0, 12.0, 16.0],
    }
    ema_df = with_exponential_averages(create_bars_df(spark, series), "symbol", [3, 10])
    for span in (3, 10):
        expected = {
            symbol: compute_reference_ema(closes, span)
            for symbol, closes in series.items()
        }
        assert column(ema_df, f"ema_{span}") == expected
    assert compute_reference_ema(series["LATE"], 3)[-1] == 13.5


@pytest.mark.parametrize("days", [1, 10, 364])
def test_prior_high_low_matches_brute_force(spark, days):
    rng = random.Random(days)
    bars = [
        (symbol, date(1969, 1, 1) + timedelta(offset), high, high and -high)
        for symbol in "AB"
        for offset in rng.sample(range(1200), 400)
        for high in [None if rng.random() < 0.2 else float(rng.randint(1, 5000))]
    ]
    expected = []
    for bar in bars:
        window = [
            b
            for b in bars
            if b[0] == bar[0] and 0 < (bar[1] - b[1]).days <= days and b[2]
        ]
        prior_high = max((b[2] for b in window), default=None)
        expected.append((*bar, prior_high, prior_high and -prior_high))
    schema = "symbol string, trade_date date, high_price double, low_price double"
    actual_df = with_prior_high_low(spark.createDataFrame(bars, schema), "symbol", days)
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected)


def test_returns_start_from_the_last_close_on_or_before_the_horizon(spark):
    as_of_date = date(2025, 3, 31)
    closes = {
        (2025, 3, 24): None,
        (2025, 3, 1): 50.0,
        (2025, 2, 28): 80.0,
        (2024, 4, 1): 0.0,
    }
    history_df = spark.createDataFrame(
        [("X", date(*day), c) for day, c in closes.items()], BARS_SCHEMA
    )
    quotes_df = spark.createDataFrame(
        [("X", as_of_date, 100.0), ("NEW", as_of_date, 5.0)], BARS_SCHEMA
    )
    assert_same_rows(
        with_returns(
            quotes_df, history_df, "symbol", as_of_date, "1w", "1m", "6m", "1y"
        ),
        [
            ("X", as_of_date, 100.0, 1.0, 0.25, None, None),
            ("NEW", as_of_date, 5.0, None, None, None, None),
        ],
    )


def test_forward_fill_lookback_skips_weekends_and_ends_after_ten_days(spark):
    friday = date(2026, 4, 17)
    saturday = date(2026, 4, 18)
    bars_df = spark.createDataFrame(
        [("X", friday, 1.0), ("X", saturday, 2.0)], BARS_SCHEMA
    )
    filled_df = forward_fill_with_lookback(
        bars_df, "close_price", ["symbol"], days_after=10
    ).orderBy("calendar_date")
    assert [row.source_value for row in filled_df.collect()] == [1.0] * 10 + [None] * 2
