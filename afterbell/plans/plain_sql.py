"""Reference DuckDB SQL for each job, used by the tests to verify the Spark results.

The queries are stored in ``sql/`` next to the jobs. They are written for clarity rather than speed
and share no logic with the Spark code. ``$macro(argument)`` expands to one of the macros below.
"""

import re
from importlib.resources import files

from afterbell.defaults import INDEX_CODES
from afterbell.schemas import PRICE_COLUMNS

_SQL_DIRS = (files("afterbell.plans") / "sql", files("afterbell.streaming") / "sql")
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'


def _window_aggregates_sql(
    agg_func: str, column: str, prefix: str, lengths: tuple[int, ...]
) -> str:
    def aggregate_expr(n: int) -> str:
        window = f"OVER (PARTITION BY @ ORDER BY trade_date ROWS {n - 1} PRECEDING)"
        is_full_window = f"count({column}) {window} = {n}"
        return (
            f"if({is_full_window}, {agg_func}({column}) {window}, NULL) AS {prefix}_{n}"
        )

    return ", ".join(map(aggregate_expr, lengths))


def _period_return_sql(table: str, key: str) -> str:
    base_close = (
        f"(SELECT arg_max(close_price, trade_date) FROM {table} past WHERE past.{key} = today.{key}"
        " AND past.trade_date <= today.trade_date - INTERVAL @)"
    )
    return f"(close_price - {base_close}) / nullif({base_close}, 0)"


def _card_label_sql(code: str) -> str:
    percent = (
        f"regexp_replace(printf('%.2f', round_even({code} * 100, 2) + 0.0), '0$', '')"
    )
    return f"if({code} > 0, '+' || {percent} || ' % ▲', {percent} || ' % ▼') AS {code}"


# In a macro body, @ is the placeholder for the argument.
_SQL_MACROS = {
    "trimmed": f"nullif(regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')",
    "number": (
        r"if(regexp_full_match($trimmed(@), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        " AND isfinite(try_cast($trimmed(@) AS DOUBLE)), try_cast($trimmed(@) AS DOUBLE), NULL)"
    ),
    "whole_number": r"try_cast(regexp_extract($trimmed(@), '^[+-]?\d{1,18}$') AS BIGINT)",
    "file_date": (
        "try_strptime(regexp_replace("
        r"regexp_extract(@, '^[A-Za-z_]+(\d{6}|\d{8})\.(?i:csv|zip)$', 1),"
        r" '^(\d{4})(\d\d)$', '\120\2'), '%d%m%Y')::DATE"
    ),
    "exported_date": (
        r"coalesce(try_strptime(regexp_extract($trimmed(@), '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'),"
        r" try_strptime(regexp_extract($trimmed(@), '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y'))::DATE"
    ),
    "month_name_date": (
        r"try_strptime(regexp_extract($trimmed(@), '^\d\d-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y')::DATE"
    ),
    "fields": (
        """[if(part[1] = '"', replace(part[2:-2], '""', '"'), part)"""
        f" FOR part IN regexp_extract_all(@ || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1)]"
    ),
    "quotes_are_closed": f"""regexp_full_match(@ || ',', '(({_QUOTED_FIELD_PATTERN}|[^",][^,]*)?,)+')""",
    "field": "nullif(fields[list_position(header, '@')], '')",
    "prices": ", ".join(PRICE_COLUMNS),
    "typed_prices": ", ".join(
        f"$number({column}) AS {column}" for column in PRICE_COLUMNS
    ),
    "averages": _window_aggregates_sql("avg", "close_price", "ma", (20, 50, 100, 200)),
    "exact_sums": "try_cast(close_price AS DECIMAL(30, 8)) AS exact_close, "
    + _window_aggregates_sql("sum", "exact_close", "sum", (20, 50, 200)),
    "ema": (
        "if(close_price IS NOT NULL AND len(closes) >= @,"
        " list_reduce(closes, lambda e, x: e + (x - e) * 2 / (@ + 1)), NULL) AS ema_@"
    ),
    "stock_return": _period_return_sql("stock_bars", "symbol"),
    "index_return": _period_return_sql("index_bars", "security"),
    "move_counts": (
        "count(*) FILTER (close_price > prev_cl_pr) AS advances,"
        " count(*) FILTER (close_price < prev_cl_pr) AS declines,"
        " count(*) FILTER (close_price = prev_cl_pr) AS unchanged,"
        " count(*) FILTER (close_price - prev_cl_pr IS NULL) AS unpriced"
    ),
    "cap_category": (
        "CASE WHEN mcap IS NULL THEN NULL WHEN cap_rank <= 100 THEN 'large'"
        " WHEN cap_rank <= 250 THEN 'mid' ELSE 'small' END"
    ),
    "matrix_cells": ", ".join(
        f"avg(pct_change) FILTER (code = '{code}') AS {code}" for code in INDEX_CODES
    ),
    "card_cells": ", ".join(
        [
            *map(_card_label_sql, INDEX_CODES),
            *(f"{code} AS {code}_val" for code in INDEX_CODES),
        ]
    ),
}
_MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\(((?:[^()]|\([^()]*\))*)\)")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    names = {
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    }
    return sorted(names - {"definitions"})


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, which reads from views named after the input tables."""
    return expand_query(_read_sql_file(job_name))


def expand_query(query: str) -> str:
    """Prepend the shared CTE definitions to a query and expand its macros."""
    statement = f"WITH\n{_read_sql_file('definitions')}SELECT * FROM (\n{query})"
    while _MACRO_CALL_PATTERN.search(statement):
        statement = _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), statement
        )
    return statement


def _read_sql_file(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (file := sql_dir / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"No SQL states the result of {name}")
