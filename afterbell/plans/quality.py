"""Data quality audits of the feeds: dropped rows, restatements and cross-file inconsistencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from afterbell.defaults import UNIVERSE_SIZE
from afterbell.functions.text import strip_whitespace, trimmed
from afterbell.operators.audits import row_counts
from afterbell.operators.bars import equity_lines, stock_bars, stock_histories
from afterbell.operators.cleaning import (
    with_file_date,
    clean_key_column,
    aggregate_by,
    cast_exprs,
)
from afterbell.operators.lists import IS_MOVER, get_universe_security_names
from afterbell.operators.records import with_prior_high_low
from afterbell.operators.sessions import date_window_sql, collect_session_dates
from afterbell.runtime import materialize, spread
from afterbell.schemas import (
    DAILY_PRICE_COLUMNS,
    PRICE_COLUMNS,
    AUXILIARY_FEEDS,
    AuxiliaryFeeds,
)
from afterbell.sinks.store import Write, publish
from afterbell.sources.feeds import read_feed, read_feeds

_NUMERIC_COLUMNS = (*PRICE_COLUMNS, "net_trdval", "net_trdqty")

# A bar fails validation if any of these predicates is true. A null result is not a violation.
BAR_RULES = {
    "missing_price": " OR ".join(f"{column} IS NULL" for column in DAILY_PRICE_COLUMNS),
    "non_positive_price": f"least({', '.join(DAILY_PRICE_COLUMNS)}) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_day_range": (
        "greatest(open_price, close_price) > high_price "
        "OR least(open_price, close_price) < low_price"
    ),
    "outside_52_week_range": "high_price > hi_52_wk OR low_price < lo_52_wk",
    "negative_volume": "net_trdqty < 0 OR net_trdval < 0",
    "not_flagged_stock": "ind_sec IS DISTINCT FROM 'N'",
}


def stage_row_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each feed's row count after each cleaning stage."""
    prices, *auxiliary_feeds = read_feeds(
        spark, data_dir, "price_feed", *AUXILIARY_FEEDS
    )
    return publish(
        output,
        Write("stage_row_counts", row_counts(prices, AuxiliaryFeeds(*auxiliary_feeds))),
    )


def validate_price_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the bars into ``clean_bars`` and ``quarantined_bars`` according to ``BAR_RULES``.

    Returns one row per quarantined bar and violated rule.
    """
    bars = stock_bars(
        read_feed(spark, data_dir, "price_feed"),
        "security",
        *_NUMERIC_COLUMNS,
        "ind_sec",
    )
    violation_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in BAR_RULES.items()
    )
    checked_bars = materialize(
        bars.selectExpr("*", f"concat_ws(',', {violation_exprs}) AS broken_rules")
    )
    quarantined = publish(
        output,
        Write("quarantined_bars", checked_bars.filter("broken_rules != ''")),
        Write(
            "clean_bars", checked_bars.filter("broken_rules = ''").drop("broken_rules")
        ),
    )
    return quarantined.selectExpr(
        "trade_date",
        "symbol",
        "explode(split(broken_rules, ',')) AS rule_name",
        "row_id",
    )


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of every price file: missing, parsed and unparseable values."""
    parsed_prices = spread(
        read_feed(spark, data_dir, "price_feed"), "row_id"
    ).selectExpr(
        "file_name",
        *(f"{name} AS {name}_text" for name in _NUMERIC_COLUMNS),
        *cast_exprs(*_NUMERIC_COLUMNS),
    )
    # Unpivot only after aggregating, when there is just one row per file.
    profile_exprs = ", ".join(map(_column_profile_expr, _NUMERIC_COLUMNS))
    file_profiles = aggregate_by(
        parsed_prices,
        ["file_name"],
        "count(*) AS size",
        f"array({profile_exprs}) AS profiles",
    )
    return file_profiles.selectExpr("file_name", "size", "inline(profiles)").selectExpr(
        "file_name",
        "column_name",
        "missing",
        "readable",
        "size - missing - readable AS unreadable",
        "min_value",
        "max_value",
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stock and trade date with more than one distinct close, counting null as a value."""
    equity_rows = equity_lines(read_feed(spark, data_dir, "price_feed"))
    close_versions = aggregate_by(
        equity_rows.selectExpr(
            "trade_date", "symbol", "row_id", "received_at", *cast_exprs("close_price")
        ),
        ["trade_date", "symbol", "close_price"],
        "count(*) AS versions",
        "min(row_id) AS first_id",
        "max(row_id) AS last_id",
        "max_by(received_at, row_id) AS last_received",
    )
    return aggregate_by(
        close_versions,
        ["trade_date", "symbol"],
        "sum(versions) AS versions",
        "count(*) AS distinct_closes",
        "min_by(close_price, first_id) AS first_close",
        "max_by(close_price, last_id) AS final_close",
        "datediff(date(max_by(last_received, last_id)), trade_date) AS days_to_final",
    ).filter("distinct_closes > 1")


def previous_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose reported previous close differs from the preceding bar's close.

    A mismatch suggests a missing file, a stock split or a faulty correction.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    return (
        stock_histories(prices, "close_price", "prev_cl_pr", "corp_ind")
        .selectExpr(
            "trade_date",
            "symbol",
            f"lag(trade_date) {date_window_sql('symbol')} AS prior_date",
            f"lag(close_price) {date_window_sql('symbol')} AS prior_close",
            "prev_cl_pr",
            "corp_ind",
        )
        .filter("prev_cl_pr != prior_close")
        .selectExpr(
            "* EXCEPT (corp_ind)",
            "try_divide(prev_cl_pr, prior_close) AS price_ratio",
            "corp_ind",
        )
    )


def recompute_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stock's 52-week high and low from its bars, alongside the published values.

    The published values can be stale. A bar sets a new high or low if it strictly exceeds the
    range of all other bars in the past 364 days.
    """
    prices = read_feed(spark, data_dir, "price_feed")
    bars = stock_histories(prices, "high_price", "low_price", "hi_52_wk", "lo_52_wk")
    return with_prior_high_low(bars, "symbol", days=52 * 7).selectExpr(
        "trade_date",
        "symbol",
        "greatest(high_price, earlier_high) AS high_52w",
        "least(low_price, earlier_low) AS low_52w",
        "hi_52_wk",
        "lo_52_wk",
        "coalesce(high_price > earlier_high, false) AS is_new_high",
        "coalesce(low_price < earlier_low, false) AS is_new_low",
    )


def movers_coverage_audit(
    spark: SparkSession, data_dir: str, universe_size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Count the gainers and losers that match the universe by name, with and without trimming."""
    movers, prices, mcap_feed = read_feeds(
        spark, data_dir, "mover_feed", "price_feed", "mcap_feed"
    )
    universe_names = get_universe_security_names(
        prices, mcap_feed, universe_size
    ).withColumn("is_known", lit(True))
    mover_rows = with_file_date(movers.filter(IS_MOVER), "report_date").selectExpr(
        "report_date", "security AS as_sent", f"{trimmed('security')} AS security"
    )
    name_counts = aggregate_by(
        mover_rows,
        ["report_date", "security"],
        "count(*) AS listed",
        "count_if(as_sent = security) AS unpadded",
    )
    return aggregate_by(
        name_counts.join(universe_names, "security", "left"),
        ["report_date"],
        "sum(listed) AS mover_rows",
        "sum(if(is_known, unpadded, 0)) AS matched_raw",
        "sum(if(is_known, listed, 0)) AS matched_trimmed",
    )


def reconcile_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported gainers and losers against the bars by trade date and security name."""
    movers, prices = read_feeds(spark, data_dir, "mover_feed", "price_feed")
    join_keys = ["trade_date", "security"]
    mover_rows = (
        with_file_date(clean_key_column(movers.filter(IS_MOVER), "security"))
        .select(*join_keys, "gain_loss")
        .distinct()
    )
    bars = stock_bars(
        prices,
        "security",
        "close_price",
        "prev_cl_pr",
        days=collect_session_dates(movers),
    )
    bars_by_name = aggregate_by(
        bars,
        join_keys,
        "count(*) AS matches",
        "min(symbol) AS symbol",
        "min(sign(close_price - prev_cl_pr)) AS move",
    )
    verdict_expr = """CASE
        WHEN matches IS NULL THEN 'unmatched'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN move IS NULL THEN 'no_price'
        WHEN move = if(gain_loss = 'G', 1, -1) THEN 'agrees'
        ELSE 'disagrees'
    END"""
    return mover_rows.join(bars_by_name, join_keys, "left").selectExpr(
        "trade_date AS report_date",
        "security",
        "gain_loss",
        "coalesce(matches, 0) AS matches",
        "if(matches = 1, symbol, NULL) AS symbol",
        f"{verdict_expr} AS verdict",
    )


def _column_profile_expr(name: str) -> str:
    is_blank = (
        f"{name} IS NULL AND coalesce({strip_whitespace(name + '_text')}, '') = ''"
    )
    return (
        f"struct('{name}' AS column_name, count_if({is_blank}) AS missing, "
        f"count({name}) AS readable, "
        f"double(min({name})) AS min_value, double(max({name})) AS max_value)"
    )
