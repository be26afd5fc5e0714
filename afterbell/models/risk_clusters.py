"""Cluster equities by volatility and liquidity."""

from math import isfinite

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from afterbell.functions.measures import fractional_change, range_ratio
from afterbell.operators.bars import stock_bars
from afterbell.operators.cleaning import aggregate_by
from afterbell.runtime import materialize
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed

_FEATURE_COLUMNS = ("volatility", "mean_adr", "liquidity")

# A poor initialisation places the centroids on outliers, so a fit that explains less than half of
# the variance is retried.
_MAX_ATTEMPTS = 3


def cluster_stocks_by_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 6,
    min_changes: int = 60,
    seed: int = 1,
) -> DataFrame:
    """Cluster equities by risk, to isolate the illiquid ones that distort market breadth.

    ``cluster_profiles`` reports each cluster's size and feature means.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    bars = stock_bars(
        prices, "close_price", "prev_cl_pr", "high_price", "low_price", "net_trdval"
    )
    assignments = assign_clusters(
        materialize(compute_risk_features(bars, min_changes)), clusters, seed
    )
    means = (f"avg({feature}) AS {feature}" for feature in _FEATURE_COLUMNS)
    profiles = aggregate_by(assignments, ["cluster_id"], "count(*) AS symbols", *means)
    return publish(
        output, Write("risk_clusters", assignments), Write("cluster_profiles", profiles)
    )


def compute_risk_features(bars: DataFrame, min_changes: int) -> DataFrame:
    """Compute volatility, mean range and liquidity for each symbol with enough history."""
    features = aggregate_by(
        bars,
        ["symbol"],
        f"count({fractional_change()}) AS changes",
        f"stddev_samp({fractional_change()}) AS volatility",
        f"avg({range_ratio()}) AS mean_adr",
        "avg(ln(net_trdval)) AS liquidity",
    )
    all_finite = " AND ".join(
        f"abs({feature}) < double('inf')" for feature in _FEATURE_COLUMNS
    )
    return features.filter(f"changes >= {min_changes} AND {all_finite}").drop("changes")


def assign_clusters(features: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardised features."""
    stat_exprs = (
        f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURE_COLUMNS
    )
    num_rows, *feature_stats = features.selectExpr("count(*)", *stat_exprs).first()
    if num_rows == 0:
        return features.withColumn("cluster_id", lit(0))
    # Skip features that are constant or whose variance overflows, as they cannot separate clusters.
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
        if stddev and isfinite(stddev)
    ]
    vectors = features.withColumn(
        "features", array_to_vector(array(z_scores or [lit(0.0)]))
    )
    total_sum_of_squares = num_rows * len(z_scores)
    models = []
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=clusters, seed=seed + attempt, tol=0.01, predictionCol="cluster_id"
        )
        models.append(kmeans.fit(vectors))
        if models[-1].summary.trainingCost <= total_sum_of_squares / 2:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
