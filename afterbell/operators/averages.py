"""Simple moving averages and comparisons against them, in exact decimal arithmetic.

The floating-point mean of identical prices can be lower than the price itself. To avoid this, each
value is split into four nine-digit integer limbs, covering 18 digits on each side of the decimal
point, and a limb's window sum is the difference of two running totals. Anything outside that range,
which no real price reaches, is the residual (``rest``). Residuals are summed in short blocks rather
than by subtracting running totals, so a very large one does not affect other windows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterbell.defaults import MOVING_AVERAGE_PERIODS
from afterbell.operators.sessions import date_window_sql, cumulative_window_sql

_BASE = 10**9
_LIMBS = {
    "billions": f"whole DIV {_BASE}",
    "units": f"whole % {_BASE}",
    "nanos": f"fraction DIV {_BASE}",
    "attos": f"fraction % {_BASE}",
}

# Relative tolerance for comparing residual means, which are floating-point sums.
_RESIDUAL_TOLERANCE = 1e-13


def moving_average_columns(
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS, prefix: str = "ma"
) -> list[str]:
    """Return the moving average column names for the given window lengths."""
    if not lengths or min(lengths) < 1 or len(set(lengths)) < len(lengths):
        raise ValueError(
            f"Average lengths must be distinct and positive, not {list(lengths)}"
        )
    return [f"{prefix}_{length}" for length in lengths]


def with_moving_averages(
    bars: DataFrame,
    key: str,
    lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
    value: str = "close_price",
    prefix: str = "ma",
    **comparisons: tuple[int, int],
) -> DataFrame:
    """Add ``<prefix>_<n>``, the mean ``value`` of a key's last n bars, for each length n.

    The mean is null unless all n values are non-null. Lengths are in bars, not calendar days. All
    lengths share one shuffle and one sort. A comparison ``name=(n, m)`` adds the exact sign of the
    n-bar mean minus the m-bar mean; a length of 1 refers to the value itself.
    """
    mean_exprs = (
        _isolate_codegen(
            f"if({_mean_difference(1, n)} = 0, {value}, {_window_mean(n)})", name
        )
        for n, name in zip(lengths, moving_average_columns(lengths, prefix))
    )
    sign_exprs = (
        f"sign({_mean_difference(*pair)}) AS {name}"
        for name, pair in comparisons.items()
    )
    return _with_window_sums(bars, key, lengths, value).selectExpr(
        *bars.columns, *mean_exprs, *sign_exprs
    )


def with_moving_average_sides(
    bars: DataFrame, key: str, lengths: Sequence[int]
) -> DataFrame:
    """Add ``side_<n>``: 1 if the close is above its n-bar mean, -1 if below, 0 if equal."""
    return with_moving_averages(
        bars, key, lengths, **{f"side_{n}": (1, n) for n in lengths}
    )


def filter_windows_with_flag(
    bars: DataFrame, key: str, flag: str, length: int
) -> DataFrame:
    """Keep the bars whose trailing window of ``length`` bars includes one with ``flag`` set."""
    running_count, lagged_count = (
        f"count_if({flag}) {cumulative_window_sql(key, rows_back=n)}"
        for n in (0, length)
    )
    flagged = bars.selectExpr("*", f"{running_count} > {lagged_count} AS is_reached")
    return flagged.filter("is_reached").drop("is_reached")


def _with_window_sums(
    bars: DataFrame, key: str, lengths: Sequence[int], value: str
) -> DataFrame:
    """Add the sums ``<limb>_<n>`` and the residual mean ``rest_<n>`` (null for partial windows)."""
    fraction = "CAST(exact - CAST(whole AS DECIMAL(18, 0)) AS DECIMAL(18, 18))"
    # A double has 17 significant digits, so magnitudes of 0.1 or more fit in 18 decimal places.
    residual = (
        f"if(abs(exact) >= 0.1, NULL, double({value}) - coalesce(double(exact), 0))"
    )
    decomposed = (
        bars.selectExpr("*", f"try_cast({value} AS DECIMAL(36, 18)) AS exact")
        .selectExpr("*", "bigint(exact) AS whole", f"{residual} AS rest")
        .selectExpr("*", f"bigint({fraction} * {_BASE**2}BD) AS fraction")
        .selectExpr(
            "*", *(f"coalesce({expr}, 0) AS {limb}_1" for limb, expr in _LIMBS.items())
        )
    )
    aggregates = {
        "count": f"count({value})",
        **{limb: f"sum({limb}_1)" for limb in _LIMBS},
    }
    totals = [
        f"coalesce({expr} {cumulative_window_sql(key)}, 0) AS all_{name}"
        for name, expr in aggregates.items()
    ]
    sums = [f"if({value} IS NULL, NULL, coalesce(rest, 0)) AS rest_1"]
    block_size = math.isqrt(2 * max(lengths))
    for width in sorted(
        {block_size, *(n % block_size for n in lengths if n > 1)} - {0}
    ):
        block_window = date_window_sql(key, frame=f"ROWS {width - 1} PRECEDING")
        totals.append(f"sum(rest / {width}) {block_window} AS block_{width}")
    for n in sorted(set(lengths) - {1}):
        deltas = {
            name: f"all_{name} - lag(all_{name}, {n}, 0) {date_window_sql(key)}"
            for name in aggregates
        }
        sums += [f"{deltas[limb]} AS {limb}_{n}" for limb in _LIMBS]
        sums.append(
            f"if({deltas['count']} = {n}, {_residual_mean(key, n, block_size)}, NULL) AS rest_{n}"
        )
    return decomposed.selectExpr("*", *totals).selectExpr("*", *sums)


def _isolate_codegen(expression: str, name: str) -> str:
    """Repeat an expression so that subexpression elimination evaluates it once in its own method.

    Inlining the means alongside a wide row would generate a method too large for the JIT compiler.
    """
    return f"least({expression}, {expression}) AS {name}"


def _residual_mean(key: str, n: int, block_size: int) -> str:
    """Return SQL for the n-bar residual mean, using blocks to avoid re-summing n bars per row."""
    widths = {offset: min(block_size, n - offset) for offset in range(0, n, block_size)}
    return " + ".join(
        f"coalesce(lag(block_{width}, {offset}) {date_window_sql(key)}, 0) * {width / n}D"
        for offset, width in widths.items()
    )


def _window_mean(n: int) -> str:
    return f"{_limbs_to_nanos(*(f'{limb}_{n}' for limb in _LIMBS))} / {n * _BASE}D + rest_{n}"


def _mean_difference(n: int, m: int) -> str:
    """Return SQL for the n-bar mean minus the m-bar mean. Integer limbs keep the sign exact."""
    limb_diff = _limbs_to_nanos(
        *(f"({limb}_{n} * {m} - {limb}_{m} * {n})" for limb in _LIMBS)
    )
    within_tolerance = (
        f"abs(rest_{n} - rest_{m}) < {_RESIDUAL_TOLERANCE}D * abs(rest_{n})"
    )
    return f"({limb_diff} / {n * m * _BASE}D + if({within_tolerance}, 0, rest_{n} - rest_{m}))"


def _limbs_to_nanos(billions: str, units: str, nanos: str, attos: str) -> str:
    return (
        f"(({billions} * {_BASE}D + {units}) * {_BASE}D + {nanos} + {attos} / {_BASE}D)"
    )
