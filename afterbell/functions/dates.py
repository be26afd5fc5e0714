"""Parsing and formatting of the dates in the exchange's file names and columns."""

from collections.abc import Iterable
from datetime import date

from afterbell.functions.text import strip_whitespace

_SHORT_YEAR_FILE_PATTERN = r"^[A-Za-z_]++[0-9]{6}\.(?i:csv|zip)\z"
_LONG_YEAR_FILE_PATTERN = r"^[A-Za-z_]++[0-9]{4}(?!0000)[0-9]{4}\.(?i:csv|zip)\z"

# Report date formats, mapped to their Spark datetime patterns.
REPORT_DATE_FORMATS = {
    "DDMMYY": "ddMMyy",
    "DDMMYYYY": "ddMMyyyy",
    "DD-MM-YYYY": "dd-MM-yyyy",
}


def date_literal(day: date | None) -> str:
    """Convert a Python date to a SQL date literal, or ``None`` to a typed null."""
    return "CAST(NULL AS DATE)" if day is None else f"DATE '{day.isoformat()}'"


def is_in_dates(day: str, days: Iterable[date]) -> str:
    """Check whether ``day`` is in ``days``, which may be empty."""
    literals = ", ".join(map(date_literal, days))
    return f"({day} IN ({literals}))" if literals else "false"


def parse_file_date(name: str) -> str:
    """The date in a name such as ``Pd290224.csv`` or ``PR29022024.zip``; otherwise null."""
    # Fast path: match standard price file names without a regex. The cast validates the digits
    # but would accept a single-digit day, hence the extra check.
    is_standard_name = (
        f"octet_length({name}) = 12 AND startswith({name}, 'Pd') AND endswith({name}, '.csv') "
        f"AND contains('0123456789', substr({name}, 4, 1))"
    )

    def digits(from_end: int, length: int = 2) -> str:
        return f"string(substr(binary({name}), {-from_end}, {length}))"

    return f"""try_cast(CASE
        WHEN {is_standard_name} OR {name} RLIKE r'{_SHORT_YEAR_FILE_PATTERN}'
            THEN concat('20', {digits(6)}, '-', {digits(8)}, '-', {digits(10)})
        WHEN {has_four_digit_year(name)}
            THEN concat({digits(8, 4)}, '-', {digits(10)}, '-', {digits(12)})
    END AS DATE)"""


def has_four_digit_year(name: str) -> str:
    """Check whether a file name has a four-digit year."""
    return f"({name} RLIKE r'{_LONG_YEAR_FILE_PATTERN}')"


def may_match_dates(name: str, days: Iterable[date]) -> str:
    """Build a file name prefilter on ``days`` for Parquet pushdown; may give false positives."""
    suffixes = (
        f"{day:%d%m}{year}." for day in days for year in (f"{day:%y}", f"{day.year:04}")
    )
    return (
        "("
        + (
            " OR ".join(f"contains({name}, '{suffix}')" for suffix in suffixes)
            or "false"
        )
        + ")"
    )


def canonical_price_file_name(name: str) -> str:
    """A price file's name as it is kept: ``pd03042025.csv`` becomes ``Pd030425.csv``."""
    capitalized = f"upper(left({name}, 1)) || lower(substr({name}, 2))"
    return f"overlay({capitalized} PLACING '' FROM 7 FOR if(length({name}) > 12, 2, 0))"


def parse_export_date(text: str) -> str:
    """Parse a date like ``2024-02-29`` or ``29-02-2024``; null if invalid."""
    stripped = strip_whitespace(text)
    iso = rf"regexp_replace({stripped}, r'^([0-9]{{2}})-([0-9]{{2}})-([0-9]{{4}})\z', '$3-$2-$1')"
    validated = (
        rf"regexp_extract({iso}, r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', 0)"
    )
    return f"try_cast(nullif({validated}, '') AS DATE)"


def parse_month_name_date(text: str) -> str:
    """Parse a date like ``28-Mar-2025`` (English month, case-insensitive); null if invalid."""
    pattern = r"^[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
    validated = f"nullif(regexp_extract({strip_whitespace(text)}, r'{pattern}', 0), '')"
    return f"try_to_date({validated}, 'dd-MMM-yyyy')"


def format_report_date(day: str, format_name: str) -> str:
    """Format ``day`` using one of the ``REPORT_DATE_FORMATS``."""
    return f"date_format({day}, '{REPORT_DATE_FORMATS[format_name]}')"


def is_weekday(day: str) -> str:
    """Check whether ``day`` falls on Monday to Friday."""
    return f"(weekday({day}) < 5)"
