"""Read input tables from ``<data_dir>/<table>.parquet``, either a file or a directory.

Tables that are maintained manually or migrated from an earlier installation may be ``<table>.csv``.
A data directory may also be a table store with appended rows. Its feeds then consist of its own
files, or those of the base directory that it extends, plus the committed appends.
"""

import re
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterbell.filesystem import HadoopDirectory
from afterbell.functions.text import identifier
from afterbell.operators.ranking import with_row_position
from afterbell.runtime import run_concurrently
from afterbell.schemas import (
    CSV_HEADER_BY_COLUMN,
    SCHEMAS,
    AUXILIARY_FEEDS,
    AuxiliaryFeeds,
)
from afterbell.sinks.store import TableStore

_EXTENDS_KEY = "extends"
_CSV_SUPPORTED_TABLES = (
    "tracked_indices",
    "sector_map",
    "stored_stocks",
    "stored_indices",
)

# Maps exported CSV headers to schema column names where the two differ.
_CSV_COLUMN_ALIASES = {
    "date": "date_text",
    "trade_date": "date_text",
    CSV_HEADER_BY_COLUMN["adjusted_pe"]: "adjusted_pe",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def find_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the file and directory paths of an input table, or an empty list if it is missing."""
    directory = HadoopDirectory(spark, str(data_dir))
    store = TableStore(spark, data_dir)
    appended_paths = store.folders(name) if name in store.tables else []
    for extension in (
        ("csv", "parquet") if name in _CSV_SUPPORTED_TABLES else ("parquet",)
    ):
        if directory.has(f"{name}.{extension}"):
            return [f"{store.root}/{name}.{extension}", *appended_paths]
    base_dir = store.notes.get(_EXTENDS_KEY)
    return (
        find_table_paths(spark, base_dir, name) if base_dir else []
    ) + appended_paths


def extend(store: TableStore, data_dir: str) -> None:
    """Configure a new store to fall back to ``data_dir`` for tables it has no input file for."""
    base_uri, store_uri = (
        HadoopDirectory(store.spark, str(path)).uri for path in (data_dir, store.root)
    )
    if base_uri != store_uri and store.release_number == 0:
        store.notes[_EXTENDS_KEY] = unquote(base_uri)
        store.commit()


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return _read_table(spark, _require_table_paths(spark, data_dir, name), name)


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``names``."""
    return [read_feed(spark, data_dir, name) for name in names]


def read_validated_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read input tables, failing if any is missing a declared column.

    The Parquet reader would fill a missing column with nulls. Jobs that persist state accept the
    cost of reading the file footers to keep those nulls out of that state.
    """

    def validate_and_read(name: str) -> DataFrame:
        paths = _require_table_paths(spark, data_dir, name)
        if not paths[0].endswith(".csv"):
            _require_columns(name, spark.read.parquet(paths[0]).columns)
        return _read_table(spark, paths, name)

    return run_concurrently(
        spark, *(partial(validate_and_read, name) for name in names)
    )


def read_auxiliary_feeds(spark: SparkSession, data_dir: str) -> AuxiliaryFeeds:
    """Read and validate the valuation, mover and breakout feeds and the tracked indices."""
    return AuxiliaryFeeds(*read_validated_feeds(spark, data_dir, *AUXILIARY_FEEDS))


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a streaming Parquet file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a single directory; a glob can match several, and individual files too.
    uris = [
        urlsplit(HadoopDirectory(spark, path).uri)
        for path in _require_table_paths(spark, data_dir, name)
    ]
    escaped_paths = (
        re.sub(r"([\[\]{}*?,\\])", r"\\\1", unquote(uri.path[1:])) for uri in uris
    )
    return reader.parquet(
        f"{uris[0].scheme}://{uris[0].netloc}/{{{','.join(escaped_paths)}}}"
    )


def _require_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    if paths := find_table_paths(spark, data_dir, name):
        return paths
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def _read_table(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    if paths[0].endswith(".csv"):
        return _read_csv_table(spark, paths[0], name)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV columns by header name as strings, assigning ``row_id`` in line order."""
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    headers = [header.strip().lower().replace(" ", "_") for header in raw_df.columns]
    columns = [_CSV_COLUMN_ALIASES.get(header, header) for header in headers]
    _require_columns(name, ["row_id", *columns])
    sort_key = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    renamed_df = raw_df.selectExpr(
        *(
            f"{identifier(old)} AS {identifier(new)}"
            for old, new in zip(raw_df.columns, columns)
        ),
        f"{sort_key} AS _place",
    )
    numbered_df = with_row_position(renamed_df, ["_place"]).withColumn(
        "row_id", col("row_position")
    )
    return numbered_df.select(SCHEMAS[name].names)


def _require_columns(name: str, columns: list[str]) -> None:
    actual_columns = {column.lower() for column in columns}
    if missing := [
        column for column in SCHEMAS[name].names if column not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{name} lacks the required columns {', '.join(missing)}"
        )
