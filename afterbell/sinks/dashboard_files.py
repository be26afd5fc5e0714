"""Export the seven CSV tables that the dashboards load."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from afterbell.functions.dates import date_literal
from afterbell.functions.text import identifier, sql_literal
from afterbell.operators.bars import with_index_details
from afterbell.operators.index_tables import (
    build_index_cards,
    filter_latest_session,
    find_volatility_extremes,
)
from afterbell.operators.lists import (
    build_breakout_list,
    get_known_security_names,
    build_mover_list,
)
from afterbell.operators.ranking import with_row_position
from afterbell.operators.sessions import get_latest_trade_date
from afterbell.operators.valuations import market_cap_sort_order
from afterbell.schemas import CSV_HEADER_BY_COLUMN, AuxiliaryFeeds
from afterbell.sinks.history import INDICES, MATRIX, STOCKS, STATE_TABLES
from afterbell.sinks.store import SEGMENT_COLUMN, TableStore, Write, cluster_for_write

DATED_OUTPUTS = ("stocks_data", "indices", "index_pct", "index_latest")
OUTPUTS = (*DATED_OUTPUTS, "volatility", "gainers_losers", "new_highs")

# Key in the store's ``notes`` that lists the state folders the outputs were derived from.
_LINEAGE_KEY = "made_from"

# Spark pads part numbers to five digits, so only this many file names sort in order.
_FILES_PER_FOLDER = 100_000


def csv_export(table: str, rows: DataFrame) -> Write:
    """Build a CSV write for ``rows``, renaming the P/E column to the exchange's header."""
    export_df = rows.withColumnRenamed(
        "adjusted_pe", CSV_HEADER_BY_COLUMN["adjusted_pe"]
    )
    return Write(table, export_df, file_format="csv")


def build_ordered_export(
    table: str,
    rows: DataFrame,
    *order_by: Column | str,
    placed: bool = False,
    files: int | None = None,
) -> Write:
    """Build a CSV write sorted by a leading ``row_position``, within files and across file paths.

    Set ``placed`` if the rows form small, pre-ranked groups. Each row must then carry its group's
    offset in ``rows_before`` and the overall count in ``total_rows``; ``order_by`` applies within
    a group. These rows are split evenly into ``files`` partitions (default: one per core), with
    no sampling or intermediate checkpoint.
    """
    numbered_df = (
        _number_rows_from_offsets(rows, order_by, files)
        if placed
        else _number_rows_globally(rows, order_by)
    )
    return replace(csv_export(table, numbered_df), partition_by=SEGMENT_COLUMN)


def restore_export_column_names(rows: DataFrame) -> DataFrame:
    """Rename the headers of a CSV export back to the internal column names."""
    return rows.withColumnRenamed(CSV_HEADER_BY_COLUMN["adjusted_pe"], "adjusted_pe")


def publish_dashboards(
    state_store: TableStore,
    output_store: TableStore,
    feeds: AuxiliaryFeeds,
    mover_day: date | None,
    breakout_day: date | None,
) -> None:
    """Atomically publish all seven outputs from the state and the given mover and breakout days."""
    indices_df = INDICES.read(state_store)
    matrix_df = MATRIX.read(state_store)
    security_names = get_known_security_names(STOCKS.names(state_store))
    latest_indices_df = with_index_details(
        filter_latest_session(indices_df), feeds.tracked
    )
    small_tables = {
        "indices": indices_df.orderBy("security", "trade_date"),
        "index_pct": matrix_df.orderBy("trade_date"),
        "index_latest": build_index_cards(matrix_df, MATRIX.codes(state_store)),
        "volatility": find_volatility_extremes(latest_indices_df),
        "gainers_losers": build_mover_list(feeds.movers, mover_day, security_names),
        "new_highs": build_breakout_list(feeds.breakouts, breakout_day, security_names),
    }
    output_store.stage(
        _build_stock_export(state_store, output_store),
        *starmap(csv_export, small_tables.items()),
    )
    output_store.notes[_LINEAGE_KEY] = _list_state_folders(state_store)
    output_store.commit()


def outputs_are_current(output_store: TableStore, state_store: TableStore) -> bool:
    """Return whether the outputs were published from the current version of the state."""
    return output_store.notes.get(_LINEAGE_KEY) == _list_state_folders(state_store)


def describe_outputs(output_store: TableStore) -> DataFrame:
    """Read the seven outputs back and return each one's ``row_count`` and ``last_date``."""
    summary_dfs = (
        output_store.read(name).selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{'max(trade_date)' if name in DATED_OUTPUTS else 'date(NULL)'} AS last_date",
        )
        for name in OUTPUTS
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def read_headline_metrics(output_store: TableStore) -> DataFrame:
    """Read the seven outputs back as ``output_name``, ``trade_date``, ``name`` and ``value``.

    Depending on the output, ``value`` is the shortest moving average of a stock or index, an index
    change, the range of the most or least volatile sector, or the price of a mover or breakout.
    """
    index_codes = output_store.columns("index_pct")[1:]

    def get_first_ma_column(table: str) -> str:
        return next(
            name for name in output_store.columns(table) if name.startswith("ma_")
        )

    def build_unpivot_sql(pairs: Iterable[tuple[str, str]]) -> str:
        structs_sql = ", ".join(
            f"struct({name} AS name, {value} AS value)" for name, value in pairs
        )
        array_sql = (
            f"CAST(array({structs_sql}) AS ARRAY<STRUCT<name: STRING, value: DOUBLE>>)"
        )
        return f"inline(filter({array_sql}, entry -> entry.value IS NOT NULL))"

    def build_index_changes_sql(suffix: str) -> str:
        return build_unpivot_sql(
            (sql_literal(code), identifier(code + suffix)) for code in index_codes
        )

    volatility_sql = build_unpivot_sql(
        (f"{prefix}_volatile_name", f"{prefix}_volatile_adr")
        for prefix in ("most", "least")
    )
    exprs_by_output = {
        "stocks_data": ("trade_date", "symbol", get_first_ma_column("stocks_data")),
        "indices": ("trade_date", "security", get_first_ma_column("indices")),
        "index_pct": ("trade_date", build_index_changes_sql("")),
        "index_latest": ("trade_date", build_index_changes_sql("_val")),
        "volatility": (
            date_literal(get_latest_trade_date(output_store.read("indices"))),
            volatility_sql,
        ),
        "gainers_losers": ("report_date", "security", "close_price"),
        "new_highs": ("report_date", "security", "new_price"),
    }
    metric_dfs = (
        output_store.read(name).selectExpr(f"'{name}'", *exprs_by_output[name])
        for name in OUTPUTS
    )
    return reduce(DataFrame.union, metric_dfs).toDF(
        "output_name", "trade_date", "name", "value"
    )


def _number_rows_globally(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    segment_sql = _segment_expr("spark_partition_id()")
    numbered_df = with_row_position(rows, order_by).selectExpr(
        "row_position", *rows.columns, segment_sql
    )
    return numbered_df.sortWithinPartitions(SEGMENT_COLUMN, "row_position")


def _number_rows_from_offsets(
    rows: DataFrame, order_by: Sequence[Column | str], files: int | None
) -> DataFrame:
    files = files or rows.sparkSession.sparkContext.defaultParallelism
    file_no_sql = f"int(rows_before DIV (total_rows DIV {files} + 1)) AS file_no"
    partitioned_df = rows.selectExpr(
        "* EXCEPT (total_rows)", file_no_sql
    ).repartitionById(files, "file_no")
    # Leading with the segment and file number lets the window and the writer share one sort.
    window_keys = (SEGMENT_COLUMN, "file_no", "rows_before")
    row_position = col("rows_before") + row_number().over(
        Window.partitionBy(*window_keys).orderBy(*order_by)
    )
    return (
        partitioned_df.selectExpr("*", _segment_expr("file_no"))
        .select(row_position.alias("row_position"), "*")
        .sortWithinPartitions(*window_keys, *order_by)
        .drop("file_no", "rows_before")
    )


def _segment_expr(file_no_sql: str) -> str:
    return f"format_string('%05d', {file_no_sql} DIV {_FILES_PER_FOLDER}) AS {SEGMENT_COLUMN}"


def _build_stock_export(state_store: TableStore, output_store: TableStore) -> Write:
    """Build a write for segments changed since the last release, each by descending market cap."""
    exported_folders = set(output_store.notes.get(_LINEAGE_KEY, ()))
    segment_folders = state_store.partitions(STOCKS.table)
    unchanged_segments = {
        segment
        for segment, folder in segment_folders.items()
        if folder in exported_folders
    }
    changed_df = STOCKS.read_segments(
        state_store, segment_folders.keys() - unchanged_segments
    ).drop("origin", "revision")
    export = csv_export(
        "stocks_data",
        cluster_for_write(
            changed_df, SEGMENT_COLUMN, *market_cap_sort_order(), "trade_date"
        ),
    )
    return replace(export, partition_by=SEGMENT_COLUMN, keep=unchanged_segments)


def _list_state_folders(state_store: TableStore) -> list[str]:
    return [
        folder
        for state_table in STATE_TABLES
        for folder in state_store.folders(state_table.table)
    ]
