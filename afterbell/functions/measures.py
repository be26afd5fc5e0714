"""Metrics for a single price bar. Ratios are null if an operand is null or the divisor is zero."""


def fractional_change(close: str = "close_price", base: str = "prev_cl_pr") -> str:
    """Compute the change from ``base`` to ``close`` as a fraction of ``base``."""
    return f"try_divide({close} - {base}, {base})"


def range_ratio() -> str:
    """Compute the daily high-low range as a fraction of the close, known as ``adr``."""
    return "try_divide(high_price - low_price, close_price)"


def position_in_52_week_range() -> str:
    """Compute the close's position between the 52-week low (0) and high (1), without clipping."""
    return "try_divide(close_price - lo_52_wk, hi_52_wk - lo_52_wk)"


def format_change_label(fraction: str) -> str:
    """Format a change for a dashboard card, e.g. ``+1.5 % ▲`` or ``-2.25 % ▼``.

    The arrow direction is based on the unrounded value; zero gets a down arrow.
    """
    percent = (
        f"regexp_replace(format_string('%.2f', bround({fraction} * 100, 2)), '0$', '')"
    )
    return (
        f"CASE WHEN {fraction} > 0 THEN concat('+', {percent}, ' % ▲') "
        f"WHEN {fraction} <= 0 THEN concat({percent}, ' % ▼') END"
    )


def cap_category(large_cap_max_rank: int, mid_cap_max_rank: int) -> str:
    """Classify as ``large``, ``mid`` or ``small`` by ``cap_rank``; null if ``mcap`` is null."""
    return (
        f"CASE WHEN mcap IS NULL THEN NULL WHEN cap_rank <= {large_cap_max_rank} THEN 'large' "
        f"WHEN cap_rank <= {mid_cap_max_rank} THEN 'mid' ELSE 'small' END"
    )
