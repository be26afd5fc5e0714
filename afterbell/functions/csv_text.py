"""Expressions that parse CSV text stored in a column into lines and fields.

``from_csv`` requires one schema for all rows, but each report has its own header. These
expressions return arrays, so fields can be resolved by name for each file in a single scan.
Multiline records are not supported. A field that starts with a double quote extends to the
closing quote, and embedded quotes are escaped by doubling.
"""

from afterbell.functions.text import strip_whitespace

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'("{_QUOTED_CONTENT_PATTERN}"[^,]*+|[^,]*+),'
_CLOSED_FIELDS_PATTERN = rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)++\z'


def lines(body: str) -> str:
    """Split ``body`` into lines on LF or CRLF."""
    return rf"split(replace({body}, '\r\n', '\n'), '\n')"


def data_line_count(body: str) -> str:
    """Count the non-empty lines after the header."""
    return rf"bigint(regexp_count({body}, r'\n(?!\r?\n|\z)'))"


def split_fields(line: str) -> str:
    """Split a line into fields and unquote them."""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}', 1)"
    unquoted = f"""regexp_replace(field, r'^"({_QUOTED_CONTENT_PATTERN})"', '$1')"""
    unescaped = f"""if(startswith(field, '"'), replace({unquoted}, '""', '"'), field)"""
    parsed_fields = f"transform({raw_fields}, field -> {unescaped})"
    return f"""if(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def field_count(line: str) -> str:
    """Count the fields in a line. This is cheaper than extracting them."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ',', ''))"
    return f"""if(contains({line}, '"'), regexp_count({line} || ',', r'{_FIELD_PATTERN}'), {comma_count} + 1)"""


def has_unclosed_quote(line: str) -> str:
    """Check whether ``line`` contains an unterminated quoted field."""
    return f"""(contains({line}, '"') AND NOT ({line} || ',') RLIKE r'{_CLOSED_FIELDS_PATTERN}')"""


def header_line(body: str) -> str:
    """Extract the header line, stripping any byte-order mark."""
    return rf"regexp_replace(substring_index({body}, '\n', 1), r'^\x{{FEFF}}|\r\z', '')"


def header_names(body: str, underscores: bool = True) -> str:
    """Extract trimmed, lowercased column names from the header; an empty header gives ``[]``.

    If ``underscores`` is true, each space within a name is replaced with ``_``.
    """
    line = header_line(body)
    name = f"lower({strip_whitespace('name')})"
    if underscores:
        name = f"replace({name}, ' ', '_')"
    return f"if({line} != '', transform({split_fields(line)}, name -> {name}), array())"
