"""Select landed files by name, without reading or shuffling their contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterbell.functions.text import has_prefix, matching_prefix
from afterbell.operators.cleaning import with_file_date, aggregate_by
from afterbell.runtime import broadcast_if_small


def classify_files(files: DataFrame, *prefixes: str) -> DataFrame:
    """Keep the dated files matching one of ``prefixes``; add ``feed`` and ``report_date``."""
    matched = with_file_date(
        files.filter(has_prefix("file_name", *prefixes)), "report_date"
    )
    return matched.selectExpr("*", f"{matching_prefix('file_name', *prefixes)} AS feed")


def select_latest_per_folder(files: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep the latest file per folder and feed from the output of ``classify_files``.

    Ties on report date are resolved by the SQL ``tiebreakers`` in order, then by latest arrival.
    """
    order = ", ".join(["report_date", *tiebreakers, "file_id"])
    latest = aggregate_by(
        files, ["folder", "feed"], f"max_by(file_id, struct({order})) AS file_id"
    )
    return files.join(
        broadcast_if_small(latest.select("file_id")), "file_id", "left_semi"
    )


def select_snapshot_files(
    files: DataFrame, price_prefix: str, feeds: Sequence[str]
) -> DataFrame:
    """Select each feed's latest file per folder, as of every date that has a price file."""
    file_struct = "struct(report_date AS snapshot_date, file_id, file_name)"
    daily_files = aggregate_by(
        classify_files(files, price_prefix, *feeds),
        ["folder", "report_date"],
        f"any(feed = '{price_prefix}') AS has_prices",
        *(f"max(if(feed = '{feed}', {file_struct}, NULL)) AS {feed}" for feed in feeds),
    )
    as_of_window = (
        "OVER (PARTITION BY folder ORDER BY report_date ROWS UNBOUNDED PRECEDING)"
    )
    latest_files = daily_files.selectExpr(
        "folder",
        "report_date AS as_of",
        "has_prices",
        *(f"max({feed}) {as_of_window} AS {feed}" for feed in feeds),
    )
    snapshots = latest_files.filter("has_prices").unpivot(
        ["folder", "as_of"], list(feeds), "feed", "pick"
    )
    return snapshots.selectExpr(
        "folder",
        "as_of",
        "feed",
        "pick.file_id",
        "pick.file_name",
        "pick.snapshot_date",
    )
