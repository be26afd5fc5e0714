"""Test sketches against exact results and evaluate models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from afterbell.models import sector_inference
from afterbell.models.range_forecast import forecast_next_range
from afterbell.models.risk_clusters import assign_clusters, cluster_stocks_by_risk
from afterbell.models.sector_inference import infer_missing_sectors
from afterbell.plans import sketches
from afterbell.plans.plain_sql import expand_query
from afterbell.sinks.store import TableStore
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.invented_market import append_parquet_file, make_stock_line, write_tables

DAYS = [date(2024, 1, 1) + timedelta(n) for n in range(130)]


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return to_sorted_rows(run_sql(expand_query(query), data_dir))


def approx_with_tolerance(value: float, magnitude: float = 0.0):
    return pytest.approx(value, rel=1e-10, abs=1e-13 * magnitude)


def assert_quantiles(
    result_df, groups: list[tuple], probabilities: tuple[float, ...]
) -> None:
    actual = {key: rest for key, *rest in to_sorted_rows(result_df)}
    assert actual.keys() == dict(groups).keys()
    for key, values in groups:
        count, *estimates = actual[key]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_change_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_reference_query(
        "SELECT trade_date, list_sort(list(pct_change)) FROM stock_bars "
        "WHERE pct_change IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    result_df = sketches.approx_change_quantiles(spark, data_dir)
    assert_quantiles(result_df, groups, (0.05, 0.25, 0.5, 0.75, 0.95))


def test_pe_bands_are_within_rank_tolerance(spark, data_dir):
    groups = run_reference_query(
        "SELECT sector, list_sort(list(adjusted_pe)) FROM ratios JOIN sectors USING (symbol) "
        "WHERE adjusted_pe > 0 GROUP BY ALL",
        data_dir,
    )
    assert_quantiles(
        sketches.approx_sector_pe_bands(spark, data_dir), groups, (0.1, 0.5, 0.9)
    )


def test_active_symbol_counts_are_exact_at_low_cardinality(spark, data_dir):
    query = """
        SELECT series, date_trunc('month', trade_date)::DATE AS month, count(*),
               count(DISTINCT symbol),
               list_unique(flatten(list(list(DISTINCT symbol)) OVER until_then))
        FROM measured_lines
        WHERE series IS NOT NULL AND symbol IS NOT NULL
        GROUP BY series, month
        WINDOW until_then AS (PARTITION BY series ORDER BY month)"""
    assert_same_rows(
        sketches.approx_active_symbols(spark, data_dir),
        run_reference_query(query, data_dir),
    )


def test_high_cardinality_symbol_estimates_are_accurate_and_ignore_duplicates(
    spark, tmp_path
):
    lines = [
        make_stock_line(n, DAYS[n // 60_000 * 40], f"S{n % 90_000}", 1)
        for n in range(120_000)
    ]
    data_dir = write_tables(tmp_path, price_feed=lines)
    estimates = [
        row[3:]
        for row in to_sorted_rows(sketches.approx_active_symbols(spark, data_dir))
    ]
    assert np.array(estimates) == pytest.approx(
        np.array([[6e4, 6e4], [6e4, 9e4]]), rel=0.05
    )
    append_parquet_file(
        data_dir,
        "price_feed",
        [{**line, "row_id": -1 - line["row_id"]} for line in lines[::-3]],
    )
    with_duplicates = to_sorted_rows(sketches.approx_active_symbols(spark, data_dir))
    assert [row[3:] for row in with_duplicates] == estimates


def test_risk_clusters_are_compact_and_profiles_are_saved(spark, data_dir, tmp_path):
    clusters_df = cluster_stocks_by_risk(spark, data_dir, tmp_path)
    features_sql = """
        SELECT symbol, stddev_samp(pct_change), avg(adr),
               avg(ln(nullif(greatest(net_trdval, 0), 0))), avg(abs(adr))
        FROM stock_bars
        GROUP BY symbol
        HAVING count(pct_change) >= 60 AND count(adr) > 0 AND max(net_trdval) > 0"""
    # Large ranges of opposite sign cancel, so scale the mean's tolerance by the terms' magnitude.
    expected = [
        (
            symbol,
            approx_with_tolerance(volatility),
            approx_with_tolerance(mean_adr, magnitude),
            approx_with_tolerance(liquidity),
        )
        for symbol, volatility, mean_adr, liquidity, magnitude in run_reference_query(
            features_sql, data_dir
        )
    ]
    assert to_sorted_rows(clusters_df.drop("cluster_id")) == expected

    rows = np.array([row[1:] for row in clusters_df.collect()])
    features = rows[:, :3]
    labels = rows[:, 3].astype(int)
    scaled_features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[range(len(labels)), labels].sum()
        <= 0.6 * (scaled_features**2).sum()
    )
    assert (squared_distances.argmin(1) == labels).mean() >= 0.9
    profiles_df = TableStore(spark, tmp_path).read("cluster_profiles")
    assert dict(to_sorted_rows(profiles_df.select("cluster_id", "symbols"))) == Counter(
        labels
    )


def test_identical_stocks_share_one_cluster(spark, tmp_path):
    bar = {"prev_cl_pr": "2", "high_price": "3", "low_price": "1", "net_trdval": "10"}
    lines = [
        make_stock_line(n, DAYS[n // 3], f"S{n % 3}", 2, **bar) for n in range(3 * 60)
    ]
    clusters_df = cluster_stocks_by_risk(
        spark, write_tables(tmp_path, price_feed=lines)
    )
    assert to_sorted_rows(clusters_df.select("cluster_id")) == [(0,)] * 3


def test_clustering_handles_extreme_feature_values(spark):
    features = [
        (0.1, 1e308, 5.0),
        (0.1, -1e308, 5.0),
        (0.9, 0.0, 15.0),
        (0.9, 1e308, 15.0),
    ]
    features_df = spark.createDataFrame(
        features, "volatility double, mean_adr double, liquidity double"
    )
    labels = [
        row.cluster_id
        for row in assign_clusters(features_df, clusters=2, seed=1).collect()
    ]
    assert labels[0] == labels[1] != labels[2] == labels[3]


def test_forecasts_cover_holdout_period_and_report_errors(spark, data_dir, tmp_path):
    forecasts_df = forecast_next_range(spark, data_dir, tmp_path)
    ranges_sql = """
        SELECT symbol, trade_date, adr, lag(adr) OVER history AS previous_adr,
               row_number() OVER history > 20 AS has_history,
               trade_date > max(trade_date) OVER () - 60 AS is_recent
        FROM stock_bars
        WHERE adr >= 0
        WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)"""
    holdout_sql = (
        f"SELECT #1, #2, #3, #4 FROM ({ranges_sql}) WHERE is_recent AND has_history"
    )
    assert_same_rows(
        forecasts_df.drop("predicted_adr"), run_reference_query(holdout_sql, data_dir)
    )

    [(training_mean,)] = run_reference_query(
        f"SELECT avg(adr) FROM ({ranges_sql}) WHERE NOT is_recent", data_dir
    )
    actual, previous, predicted = np.array(
        [row[2:] for row in to_sorted_rows(forecasts_df)]
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    mse_scores = [
        ((estimate - actual) ** 2).mean()
        for estimate in (predicted, previous, training_mean)
    ]
    assert len(actual) < 1000 or mse_scores[0] < min(mse_scores[1:])
    report = TableStore(spark, tmp_path).read("forecast_errors").first()
    assert tuple(report) == pytest.approx((len(actual), *mse_scores))


def test_forecast_has_no_lookahead_bias(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        make_stock_line(
            n, day, "A", 100, low_price="100", high_price=str(rng.randint(101, 105))
        )
        for n, day in enumerate(DAYS)
    ]
    data_dir = write_tables(tmp_path, price_feed=lines)
    before = dict(
        to_sorted_rows(
            forecast_next_range(spark, data_dir)["trade_date", "predicted_adr"]
        )
    )
    append_parquet_file(
        data_dir, "price_feed", [{**lines[100], "row_id": 999, "high_price": "140"}]
    )
    after = dict(
        to_sorted_rows(
            forecast_next_range(spark, data_dir)["trade_date", "predicted_adr"]
        )
    )
    assert (
        min(day for day in before if after[day] != pytest.approx(before[day]))
        == DAYS[101]
    )


def test_sector_inference_beats_majority_class_baseline(spark, large_dir, tmp_path):
    inferred_df = infer_missing_sectors(spark, large_dir, tmp_path)
    symbols_sql = """
        SELECT symbol, sector FROM stock_bars LEFT JOIN sectors USING (symbol)
        GROUP BY ALL HAVING count(pct_change) >= 60"""
    assert_same_rows(
        inferred_df.select("symbol", "known_sector"),
        run_reference_query(symbols_sql, large_dir),
    )

    rows = inferred_df.collect()
    held_out = [row for row in rows if row.is_held_out]
    training_counts = Counter(
        row.known_sector for row in rows if row.known_sector and not row.is_held_out
    )
    assert all(row.known_sector for row in held_out)
    assert len(held_out) / (len(held_out) + training_counts.total()) == pytest.approx(
        0.2, abs=0.04
    )
    assert {row.predicted_sector for row in rows} <= training_counts.keys()
    accuracy = np.mean([row.predicted_sector == row.known_sector for row in held_out])
    baseline_accuracy = np.mean(
        [row.known_sector == training_counts.most_common()[0][0] for row in held_out]
    )
    assert accuracy > 0.7 > baseline_accuracy
    report = TableStore(spark, tmp_path).read("sector_accuracy").first()
    assert tuple(report) == pytest.approx((len(held_out), accuracy, baseline_accuracy))


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rng, lines = random.Random(6), []
    for day in DAYS[:70]:
        sector_returns = [rng.uniform(-2, 2) for _ in range(3)]
        for n in range(30):
            close = f"{100 + sector_returns[n % 3] + rng.uniform(-1, 1):.2f}"
            lines.append(
                make_stock_line(len(lines), day, f"S{n}", close, prev_cl_pr="100")
            )
    mapping = [
        {"row_id": n, "symbol": f"S{n}", "sector": f"it's {n % 3}"} for n in range(24)
    ]
    data_dir = write_tables(tmp_path, price_feed=lines, sector_map=mapping)
    expected = to_sorted_rows([(f"S{n}", f"it's {n % 3}") for n in range(30)])

    inferred_df = infer_missing_sectors(spark, data_dir)
    assert to_sorted_rows(inferred_df.select("symbol", "predicted_sector")) == expected
    held_out = [row.symbol for row in inferred_df.filter("is_held_out").collect()]
    assert held_out
    relabelled = [
        {"row_id": 99 + n, "symbol": s, "sector": "odd"} for n, s in enumerate(held_out)
    ]
    append_parquet_file(data_dir, "sector_map", relabelled)
    assert (
        to_sorted_rows(
            infer_missing_sectors(spark, data_dir)["symbol", "predicted_sector"]
        )
        == expected
    )


def test_query_plan_size_does_not_grow_with_sector_count(
    spark, tmp_path, monkeypatch, capsys
):
    original_closest_sector = sector_inference._closest_sector
    plans = []

    def capture_plan(*dfs):
        capsys.readouterr()
        (result_df := original_closest_sector(*dfs)).explain()
        plans.append(capsys.readouterr().out)
        return result_df

    monkeypatch.setattr(sector_inference, "_closest_sector", capture_plan)
    day = date(2024, 1, 1)
    lines = [
        make_stock_line(n, day, f"S{n}", 100 + n % 9, prev_cl_pr="100")
        for n in range(1000)
    ]
    for num_sectors in (3, 1000):
        mapping = [
            {"row_id": n, "symbol": f"S{n}", "sector": f"{n % num_sectors}"}
            for n in range(1000)
        ]
        data_dir = write_tables(
            tmp_path / str(num_sectors), price_feed=lines, sector_map=mapping
        )
        inferred_df = infer_missing_sectors(spark, data_dir, min_changes=1)
        assert inferred_df.filter("predicted_sector IS NOT NULL").count() == 1000
    assert len(plans[1]) < 1.2 * len(plans[0])
