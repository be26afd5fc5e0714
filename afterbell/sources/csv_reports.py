"""Parse CSV reports into records. Each input row holds one file in a ``body`` column.

Files are parsed on the executors, without Python UDFs. Each output line keeps its file's other
columns and has a ``problem`` column that is null if the line is valid.
"""

from pyspark.sql import DataFrame

from afterbell.functions import csv_text
from afterbell.functions.dates import parse_file_date
from afterbell.functions.text import has_prefix, sql_literal
from afterbell.operators.cleaning import with_column_evaluated_once
from afterbell.runtime import materialize, spread
from afterbell.schemas import CSV_HEADER_BY_COLUMN, ReportSpec

_NULL_FLAW_SQL = "CAST(NULL AS STRUCT<reason: STRING, detail: STRING>)"


def filter_by_report_type(files: DataFrame, *specs: ReportSpec) -> DataFrame:
    """Keep the files whose name starts with the prefix of any of ``specs``."""
    return files.filter(has_prefix("file_name", *(spec.prefix for spec in specs)))


def with_header(files: DataFrame, underscores: bool = True) -> DataFrame:
    """Add ``header``, the array of a file's normalised column names."""
    header_expr = csv_text.header_names("body", underscores)
    return with_column_evaluated_once(spread(files, "file_id"), "header", header_expr)


def missing_headers_expr(spec: ReportSpec) -> str:
    """Return a SQL expression for the array of required columns missing from ``header``."""
    required = ", ".join(_header_literal(column) for column in spec.required)
    return f"array_except(array({required}), header)"


def validate_files(
    files: DataFrame, *specs: ReportSpec, check_quotes: bool = True
) -> DataFrame:
    """Validate each file's date and ``header``, adding any error as ``flaw`` (reason, detail)."""
    cases = (
        f"WHEN {has_prefix('file_name', s.prefix)} THEN {missing_headers_expr(s)}"
        for s in specs
    )
    header_line = csv_text.header_line("body")
    file_error_expr = f"""CASE
        WHEN {parse_file_date("file_name")} IS NULL THEN struct('undated' reason, string(NULL) detail)
        WHEN size(header) = 0 THEN struct('no_header' reason, missing detail)
        WHEN {check_quotes} AND {csv_text.has_unclosed_quote(header_line)}
            THEN struct('unclosed_quote' reason, {header_line} detail)
        WHEN missing != '' THEN struct('missing_columns' reason, missing detail)
    END"""
    checked_df = with_column_evaluated_once(
        files, "missing", f"array_join(CASE {' '.join(cases)} END, ',')"
    )
    return with_column_evaluated_once(checked_df, "flaw", file_error_expr).drop(
        "missing"
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Explode files with a ``header`` column into one row per non-empty data line.

    ``body`` is replaced by ``line_no`` (the header is line 1), ``line``, ``problem`` and the array
    ``fields``, in which empty fields are null. For a chunk of a larger file, ``line_offset`` is the
    number of preceding data lines. A file with a validation error in ``flaw`` yields a single row
    with a null ``line_no`` and the error reason in ``problem``.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("body", "line_offset", "flaw")
    ]
    offset = "line_offset" if "line_offset" in files.columns else "0"
    file_error = "flaw" if "flaw" in files.columns else _NULL_FLAW_SQL
    lines_expr = f"if({file_error} IS NULL, {csv_text.lines('body')}, array({file_error}.detail))"
    lines = files.selectExpr(
        *passthrough_cols,
        "size(header) AS width",
        f"{file_error}.reason AS flaw",
        f"if({file_error} IS NULL, {offset} + 1, NULL) AS first_line",
        f"posexplode({lines_expr}) AS (line_index, line)",
    ).filter("flaw IS NOT NULL OR line_index > 0 AND line != ''")
    fields_expr = f"transform({csv_text.split_fields('line')}, field -> if(field = '', NULL, field))"
    line_error_expr = (
        "CASE WHEN flaw IS NOT NULL THEN flaw "
        f"WHEN {csv_text.has_unclosed_quote('line')} THEN 'unclosed_quote' "
        f"WHEN {csv_text.field_count('line')} > width THEN 'too_many_fields' END"
    )
    # Validate lines first so that queries for malformed lines can skip field extraction.
    validated_df = with_column_evaluated_once(lines, "problem", line_error_expr)
    return with_column_evaluated_once(validated_df, "fields", fields_expr).selectExpr(
        *passthrough_cols,
        "first_line + line_index AS line_no",
        "line",
        "problem",
        "fields",
    )


def parse_report_lines(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Parse files with a ``header`` column into lines with the report's columns as strings.

    Columns are resolved by name, using the first occurrence of a duplicate header. Empty fields,
    absent columns and fields missing from a short line are null.
    """
    index_cols = {column: f"place_of_{column}" for column in spec.columns}
    indexed_df = files.selectExpr(
        "*",
        *(
            f"int(array_position(header, {_header_literal(c)})) - 1 AS {index_cols[c]}"
            for c in index_cols
        ),
    )
    return data_lines(indexed_df).selectExpr(
        f"* EXCEPT (header, fields, {', '.join(index_cols.values())})",
        *(
            f"get(fields, {index_col}) AS {column}"
            for column, index_col in index_cols.items()
        ),
    )


def read_report(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return the valid lines from all files of one report type."""
    return filter_valid_lines(
        parse_report_lines(with_header(filter_by_report_type(files, spec)), spec)
    )


def materialize_lines(lines: DataFrame, *exprs: str) -> DataFrame:
    """Materialize lines with the SQL ``exprs`` so a table and its quarantine share one parse."""
    malformed_line_expr = "if(problem IS NULL, NULL, line) AS line"
    return materialize(
        lines.selectExpr(
            "file_id", "file_name", "line_no", "problem", malformed_line_expr, *exprs
        )
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter out malformed lines."""
    return lines.filter("problem IS NULL").drop("problem", "line")


def get_malformed_records(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return malformed lines and invalid files as quarantine records, including ``extra_cols``."""
    return lines.filter("problem IS NOT NULL").selectExpr(
        "file_id",
        "file_name",
        "line_no",
        "problem AS reason",
        "line AS detail",
        *extra_cols,
    )


def to_quarantine_records(
    files: DataFrame, reason: str, detail: str = "NULL"
) -> DataFrame:
    """Return one quarantine record per file; ``reason`` and ``detail`` are SQL expressions."""
    return files.selectExpr(
        "file_id",
        "file_name",
        "int(NULL) AS line_no",
        f"{reason} AS reason",
        f"string({detail}) AS detail",
    )


def get_incomplete_files(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return quarantine records for the files whose ``header`` is missing a required column."""
    missing_expr = missing_headers_expr(spec)
    return to_quarantine_records(
        files.filter(f"size({missing_expr}) > 0"),
        reason="if(size(header) = 0, 'no_header', 'missing_columns')",
        detail=f"array_join({missing_expr}, ',')",
    )


def _header_literal(column: str) -> str:
    return sql_literal(CSV_HEADER_BY_COLUMN.get(column, column))
