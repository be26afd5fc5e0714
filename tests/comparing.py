"""Table comparison helpers that ignore row order and tolerate floating-point rounding errors."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from afterbell.plans.plain_sql import get_job_sql
from afterbell.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, job: str, data_dir: str) -> None:
    """Assert that a job's column names, types and rows match the output of its reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(get_job_sql(job), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def read_published_records(root: Path, table: str) -> list[dict]:
    """Read a published table through the ``current.csv`` manifest, as a reporting tool would."""

    def read_csv(name: str) -> list[dict]:
        with Path(root, name).open(encoding="utf-8", newline="") as file:
            return list(csv.DictReader(file))

    files = (
        entry["file"] for entry in read_csv("current.csv") if entry["table"] == table
    )
    return [record for file in files for record in read_csv(file)]


def to_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, an Arrow table or a list as sorted tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            is_close = len(actual_row) == len(expected_row) and all(
                map(_is_close, actual_row, expected_row)
            )
            assert is_close, f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return found == wanted
