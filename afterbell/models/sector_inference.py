"""Infer a stock's sector from its daily returns.

A sector's *signal* is the normalized residual of its members' mean daily return regressed on the
market return. A stock is assigned to the sector whose signal best matches its excess returns.
Training and prediction are one aggregation each, and the model is a table with one row per session
and sector.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from afterbell.functions.measures import fractional_change
from afterbell.functions.text import sql_literal
from afterbell.operators.bars import index_bars, stock_bars
from afterbell.operators.cleaning import aggregate_by
from afterbell.operators.ranking import with_row_position
from afterbell.operators.sessions import broadcast_calendar
from afterbell.operators.valuations import get_latest_sectors
from afterbell.runtime import broadcast_if_small, materialize
from afterbell.sinks.store import Write, open_store
from afterbell.sources.feeds import read_feeds

# Weight of a sector's index relative to one member. Stabilizes sectors with few mapped symbols.
_INDEX_WEIGHT = 10

# Fraction of the mapped symbols held out from training.
_HOLDOUT_FRACTION = 0.2


def infer_missing_sectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_changes: int = 60,
    largest_move: float = 0.1,
) -> DataFrame:
    """Predict the sector of every equity with enough history, to fill gaps in the sector map.

    Daily returns are clipped to +/- ``largest_move``, since larger ones reflect splits, bad prints
    or company news. ``sector_accuracy`` reports the holdout accuracy alongside a baseline that
    always predicts the most common training sector.
    """
    prices, sector_map, tracked = read_feeds(
        spark, data_dir, "price_feed", "sector_map", "tracked_indices"
    )
    stocks = stock_bars(prices, "close_price", "prev_cl_pr")
    indices = index_bars(prices, tracked, "close_price", "prev_cl_pr")
    moves = materialize(_clipped_returns(stocks, "symbol", largest_move))
    symbols = materialize(
        _assign_holdout(moves, get_latest_sectors(sector_map), min_changes)
    )
    training = symbols.filter(
        "known_sector IS NOT NULL AND NOT is_held_out"
    ).selectExpr("symbol", "known_sector AS sector")
    sector_sizes = aggregate_by(training, ["sector"], "count(*) AS members")
    signals = _sector_signals(
        moves,
        training,
        _clipped_returns(indices, "code AS sector", largest_move),
        sector_sizes,
    )
    largest_sector = sector_sizes.orderBy(desc("members"), "sector").first()
    baseline_sql = sql_literal(largest_sector.sector) if largest_sector else "NULL"
    predictions = symbols.join(
        _closest_sector(moves, signals), "symbol", "left"
    ).selectExpr(
        *symbols.columns, f"coalesce(closest, {baseline_sql}) AS predicted_sector"
    )

    store = open_store(spark, output, "inferred_sectors")
    store.stage(Write("inferred_sectors", predictions))
    store.publish(
        Write(
            "sector_accuracy",
            _accuracy_metrics(store.read("inferred_sectors"), baseline_sql),
        )
    )
    return store.read("inferred_sectors")


def _clipped_returns(bars: DataFrame, key: str, limit: float) -> DataFrame:
    clipped = (
        f"greatest(-double('{limit}'), least(double('{limit}'), {fractional_change()}))"
    )
    return bars.filter(f"{fractional_change()} IS NOT NULL").selectExpr(
        "trade_date", key, f"{clipped} AS move"
    )


def _assign_holdout(
    moves: DataFrame, known_sectors: DataFrame, min_changes: int
) -> DataFrame:
    """Return the symbols to predict, with their ``known_sector`` and a holdout flag.

    The labeled symbols with the lowest hashes are held out, so the split is deterministic.
    """
    symbols = (
        aggregate_by(moves, ["symbol"], "count(*) AS changes")
        .filter(f"changes >= {min_changes}")
        .join(known_sectors, "symbol", "left")
        .selectExpr(
            "symbol", "sector AS known_sector", "sector IS NOT NULL AS is_known"
        )
    )
    is_held_out = f"is_known AND row_position <= rint(group_size * {_HOLDOUT_FRACTION}) AS is_held_out"
    ranked = with_row_position(
        symbols, [xxhash64("symbol"), "symbol"], within=["is_known"]
    )
    return ranked.selectExpr("symbol", "known_sector", is_held_out)


def _sector_signals(
    moves: DataFrame,
    training: DataFrame,
    index_moves: DataFrame,
    sector_sizes: DataFrame,
) -> DataFrame:
    """Return the ``signal`` and the ``market`` return for each training sector and session."""
    member_moves = moves.join(training, "symbol").selectExpr(
        *index_moves.columns, "1 AS weight"
    )
    sector_means = aggregate_by(
        member_moves.unionByName(
            index_moves.selectExpr("*", f"{_INDEX_WEIGHT} AS weight")
        ),
        ["trade_date", "sector"],
        "sum(move * weight) / sum(weight) AS mean",
    )
    market = broadcast_calendar(
        aggregate_by(moves, ["trade_date"], "avg(move) AS market")
    )
    window = "OVER (PARTITION BY sector)"
    beta = f"coalesce(try_divide(sum(mean * market) {window}, sum(market * market) {window}), 0)"
    signal = f"try_divide(own, sqrt(avg(own * own) {window})) AS signal"
    return (
        sector_means.join(market, "trade_date")
        .join(sector_sizes, "sector")
        .selectExpr("*", f"mean - market * {beta} AS own")
        .selectExpr("trade_date", "sector", "members", "market", signal)
    )


def _closest_sector(moves: DataFrame, signals: DataFrame) -> DataFrame:
    """Select each symbol's highest-scoring sector; ties go to the larger sector, then by name.

    Scores are rounded to nine decimal places so that summation order cannot break a tie.
    """
    # Partition by symbol first to avoid shuffling the symbol-sector pairs.
    paired = moves.repartition("symbol").join(broadcast_if_small(signals), "trade_date")
    score = "round(coalesce(sum((move - market) * signal), 0), 9) AS score"
    scores = aggregate_by(paired, ["symbol", "sector", "members"], score)
    return aggregate_by(
        scores, ["symbol"], "min_by(sector, (-score, -members, sector)) AS closest"
    )


def _accuracy_metrics(predictions: DataFrame, baseline_sql: str) -> DataFrame:
    return predictions.filter("is_held_out").selectExpr(
        "count(*) AS held_out",
        "avg(int(predicted_sector = known_sector)) AS accuracy",
        f"avg(int(known_sector = {baseline_sql})) AS commonest_sector_accuracy",
    )
