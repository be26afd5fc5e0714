"""Strict numeric parsing. A plain cast would also accept ``NaN``, ``inf`` and ``12d``."""

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INTEGER_PATTERN = "[+-]?+[0-9]{1,18}+"


def number(text: str) -> str:
    """Parse a finite double with an optional sign, decimal point and exponent; null if invalid.

    Nearly all values are plain decimals, the only strings that still cast with ``e0`` appended.
    They take a fast path that skips the expensive regex.
    """
    fast_path = f"if(ltrim({text}) >= '0', try_cast({text} || 'e0' AS DOUBLE), NULL)"
    value = f"coalesce({fast_path}, try_cast({_extract_trimmed_match(text, _NUMBER_PATTERN)} AS DOUBLE))"
    # Zero times infinity is NaN, so an overflow becomes null. Spark compiles a common subexpression
    # into a separate method, which keeps wide projections small enough for the JIT compiler.
    return f"nanvl({value} + 0 * {value}, NULL)"


def whole_number(text: str) -> str:
    """Parse an optionally signed integer of up to 18 digits as a bigint; null if invalid."""
    is_unsigned_int = rf"{text} RLIKE r'^ *+[0-9]{{1,18}}+\z'"
    return f"bigint(if({is_unsigned_int}, {text}, nullif({_extract_trimmed_match(text, _INTEGER_PATTERN)}, '')))"


def _extract_trimmed_match(text: str, pattern: str) -> str:
    """Return the trimmed ``text`` if it fully matches ``pattern``, otherwise an empty string."""
    return rf"regexp_extract({text}, r'(?U)^\s*+({pattern})\s*+\z', 1)"
