"""Forecast each equity's next intraday range from its recent ranges.

The model is a linear combination of the mean range over several horizons, based on Corsi, "A Simple
Approximate Long-Memory Model of Realized Volatility" (2009). It is fitted in a single pass.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from afterbell.functions.dates import date_literal
from afterbell.functions.measures import range_ratio
from afterbell.operators.bars import stock_histories
from afterbell.operators.sessions import date_window_sql, get_latest_trade_date
from afterbell.runtime import materialize
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed

# Each feature is the mean range over this many preceding bars.
_FEATURE_WINDOWS = {"day": "1", "week": "5", "month": "20", "ever": "UNBOUNDED"}


def forecast_next_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_days: int = 60,
    min_history: int = 20,
    widest_range: float = 0.5,
) -> DataFrame:
    """Train on all but the last ``test_days`` days, and forecast the range of each later bar.

    A training example needs at least one preceding bar; a forecast needs ``min_history`` of them.
    A range above ``widest_range`` is most likely a bad print, so it is capped in labels and features.
    ``forecast_errors`` reports the mean squared error of the model and of two baselines:
    repeating the previous range, and always predicting the mean range of the training bars.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    bars = stock_histories(prices, "high_price", "low_price", "close_price")
    examples = materialize(_build_examples(bars, widest_range))
    is_training = f"trade_date <= date_sub({date_literal(get_latest_trade_date(examples))}, {test_days})"
    prediction_sql = _fit(examples.filter(f"{is_training} AND earlier_bars > 0"))
    scored = examples.selectExpr(
        "*",
        f"{is_training} AS is_training",
        f"NOT {is_training} AND earlier_bars >= {min_history} AS is_test",
        f"{prediction_sql} AS predicted_adr",
    )
    forecasts = scored.filter("is_test").select(
        "symbol", "trade_date", "actual_adr", "previous_adr", "predicted_adr"
    )
    errors = _error_metrics(scored)
    return publish(
        output, Write("range_forecasts", forecasts), Write("forecast_errors", errors)
    )


def _build_examples(bars: DataFrame, widest_range: float) -> DataFrame:
    """Pair each valid range with features computed only from the symbol's earlier bars."""
    ranges = bars.selectExpr("symbol", "trade_date", f"{range_ratio()} AS actual_adr")
    features = (
        f"avg(label) {date_window_sql('symbol', frame=f'ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING')} "
        f"AS {name}"
        for name, n in _FEATURE_WINDOWS.items()
    )
    return (
        ranges.filter("actual_adr >= 0")
        .selectExpr("*", f"least(actual_adr, double('{widest_range}')) AS label")
        .selectExpr(
            "*",
            f"lag(actual_adr) {date_window_sql('symbol')} AS previous_adr",
            f"row_number() {date_window_sql('symbol')} - 1 AS earlier_bars",
            *features,
        )
    )


def _fit(training: DataFrame) -> str:
    """Return the fitted model as SQL, or the monthly mean range if the training set is empty."""
    if training.isEmpty():
        return "month"
    vectors = training.select(
        "label", array_to_vector(array(*_FEATURE_WINDOWS)).alias("features")
    )
    # Light regularisation keeps the normal equations solvable when features are collinear.
    model = LinearRegression(solver="normal", regParam=1e-8).fit(vectors)
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(_FEATURE_WINDOWS, model.coefficients)
    )
    return f"greatest(0D, {model.intercept!r}D + {' + '.join(terms)})"


def _error_metrics(scored: DataFrame) -> DataFrame:
    test_filter = "FILTER (WHERE is_test)"
    training_filter = "FILTER (WHERE is_training)"
    # The MSE of a constant prediction is the variance of the actual values plus its squared bias.
    bias = f"avg(actual_adr) {test_filter} - avg(actual_adr) {training_filter}"
    return scored.selectExpr(
        "count_if(is_test) AS forecasts",
        f"avg(pow(predicted_adr - actual_adr, 2)) {test_filter} AS model_mse",
        f"avg(pow(previous_adr - actual_adr, 2)) {test_filter} AS previous_range_mse",
        f"var_pop(actual_adr) {test_filter} + pow({bias}, 2) AS training_mean_mse",
    )
