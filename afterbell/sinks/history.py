"""State tables maintained by daily runs: stock history, index history and the change matrix.

Methods only stage their writes; the calling job is responsible for committing them.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from afterbell.defaults import MOVING_AVERAGE_PERIODS
from afterbell.functions.dates import is_in_dates
from afterbell.functions.text import identifier
from afterbell.operators.averages import with_moving_averages
from afterbell.operators.cleaning import aggregate_by
from afterbell.operators.sessions import get_latest_trade_date
from afterbell.operators.upsert import prepare_for_merge, prepare_initial_load, merge
from afterbell.runtime import fits_broadcast, materialize, estimate_sort_tasks
from afterbell.schemas import PRICE_COLUMNS, STOCK_VALUE_COLUMNS
from afterbell.sinks.store import SEGMENT_COLUMN, TableStore, Write, cluster_for_write

MONTH_COLUMN = "trade_month"

# Number of symbol hash buckets for a newly loaded history. Defaults to one bucket per
# ``_CORES_PER_BUCKET`` cluster cores.
SYMBOL_BUCKETS_KEY = "spark.afterbell.symbolBuckets"
_CORES_PER_BUCKET = 16


def build_monthly_write(
    table: str, df: DataFrame, key: str, mode: str = "replace"
) -> Write:
    """Partition a write by ``trade_month`` so date ranges can be read and rewritten separately."""
    monthly_df = df.selectExpr("*", f"trunc(trade_date, 'month') AS {MONTH_COLUMN}")
    return Write(
        table,
        cluster_for_write(monthly_df, MONTH_COLUMN, key, "trade_date"),
        mode,
        MONTH_COLUMN,
    )


@dataclass(frozen=True)
class PriceHistory:
    """A stored table of bars with moving averages, one row per ``key`` and ``trade_date``.

    Every update rewrites the full table, so this suits tables with few keys, such as the indices.
    """

    table: str
    key: str
    values: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The columns required of input bars."""
        return ["trade_date", self.key, *self.values]

    def read(self, store: TableStore, *extra_columns: str) -> DataFrame:
        """Return the bars and moving averages, followed by ``extra_columns`` such as ``origin``."""
        return store.read(self.table).selectExpr(
            "* EXCEPT (origin, revision)", *extra_columns
        )

    def versions(self, df: DataFrame) -> DataFrame:
        """Select the columns that ``merge`` expects from stored rows."""
        return df.selectExpr(*self.columns, "origin", "revision")

    def lengths(self, store: TableStore) -> list[int]:
        """Return the window lengths of the stored moving averages."""
        columns = store.columns(self.table)
        return [
            int(name.removeprefix("ma_")) for name in columns if name.startswith("ma_")
        ]

    def last_day(self, store: TableStore) -> date | None:
        """Return the latest stored trade date."""
        return get_latest_trade_date(store.read(self.table))

    def load(
        self,
        store: TableStore,
        bars_df: DataFrame,
        revision: str,
        lengths: Sequence[int] = MOVING_AVERAGE_PERIODS,
    ) -> None:
        """Replace the table with ``bars_df``. Later upserts reuse the moving average ``lengths``."""
        self.replace(
            store, prepare_initial_load(bars_df, self.columns, revision), lengths
        )

    def replace(
        self, store: TableStore, versioned_df: DataFrame, lengths: Sequence[int]
    ) -> None:
        """Replace the table with rows that already have ``origin`` and ``revision`` columns."""
        store.stage(
            Write(self.table, with_moving_averages(versioned_df, self.key, lengths))
        )

    def upsert(self, store: TableStore, bars_df: DataFrame, revision: str) -> None:
        """Upsert ``bars_df`` and recompute the moving averages."""
        incoming_df = prepare_for_merge(bars_df, self.columns, revision)
        merged_df = merge(
            self.versions(store.read(self.table)), incoming_df, [self.key]
        )
        self.replace(store, merged_df, self.lengths(store))


@dataclass(frozen=True)
class SegmentedHistory(PriceHistory):
    """A price history of any size, partitioned into segments by month and key hash bucket.

    A companion metadata table holds one narrow row per key and month. Upserts use its row counts
    to find the affected months and their moving average lookback months without scanning any bars.
    """

    @property
    def _contents(self) -> str:
        return f"{self.table}_contents"

    @property
    def _admitted(self) -> str:
        return f"{self.table}_admitted"

    def keys(self, store: TableStore) -> DataFrame:
        """Return the keys tracked by updates: those with history and those added by ``admit``."""
        keys_df = store.read(self._contents).select(self.key)
        if self._admitted in store.tables:
            keys_df = keys_df.union(store.read(self._admitted))
        return keys_df.distinct()

    def admit(self, store: TableStore, keys_df: DataFrame) -> None:
        """Track the given keys in updates, even if they have no bars, until the next ``replace``."""
        store.stage(Write(self._admitted, keys_df.select(self.key)))

    def names(self, store: TableStore) -> DataFrame:
        """Return every ``security`` name in the table, without deduplicating."""
        return store.read(self._contents).selectExpr("explode(names) AS security")

    def last_day(self, store: TableStore) -> date | None:
        """Return the latest stored trade date, reading only the latest month."""
        segments = store.partitions(self.table)
        latest_month = max(segments, default="").partition("_")[0]
        return get_latest_trade_date(
            store.read(self.table, [s for s in segments if s.startswith(latest_month)])
        )

    def read_segments(
        self, store: TableStore, segments: Collection[str] | None
    ) -> DataFrame:
        """Read the given segments with all columns, including ``segment``."""
        return store.read(self.table, segments, with_segment=True)

    def replace(
        self, store: TableStore, versioned_df: DataFrame, lengths: Sequence[int]
    ) -> None:
        """Replace the table with rows that already have ``origin`` and ``revision`` columns."""
        default_buckets = -(
            -store.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
        )
        layout = {
            "buckets": int(
                store.spark.conf.get(SYMBOL_BUCKETS_KEY, str(default_buckets))
            )
        }
        store.retire(self._admitted)
        self._stage(
            store, with_moving_averages(versioned_df, self.key, lengths), layout, None
        )

    def upsert(
        self,
        store: TableStore,
        bars_df: DataFrame,
        revision: str,
        days: Collection[date] = (),
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert ``bars_df`` and recompute moving averages for the affected keys and months.

        Only affected segments are rewritten; other keys in those segments are copied unchanged.
        Bars dated in ``days`` are skipped if already stored at the same or a later revision.
        Only the remaining bars are passed to ``enrich``, which adds their missing columns.
        """
        new_bars_df = self._without_known(store, bars_df, revision, days)
        incoming_df = materialize(
            prepare_for_merge(enrich(new_bars_df), self.columns, revision)
        )
        lengths = self.lengths(store)
        join_keys = [self.key, SEGMENT_COLUMN]
        months_df = materialize(
            self._months_needed(store, incoming_df, reach=max(lengths) - 1)
        )
        segment_flags = aggregate_by(
            months_df, [SEGMENT_COLUMN], "any(is_stale)", "any(NOT is_stale)"
        ).collect()
        stale_segments = {
            segment for segment, has_stale, _ in segment_flags if has_stale
        }
        if not stale_segments:
            return
        months_df = broadcast(months_df) if fits_broadcast(months_df) else months_df
        lookback_segments = {
            segment for segment, _, has_lookback in segment_flags if has_lookback
        }
        affected_df, preceding_df = (
            self.read_segments(store, segments)
            for segments in (stale_segments, lookback_segments)
        )
        stored_df = affected_df.join(months_df, join_keys, "left")
        lookback_df = (
            preceding_df.join(months_df, join_keys)
            .filter("NOT is_stale")
            .select("trade_date", self.key, "close_price")
        )
        stale_df = self.versions(stored_df.filter("is_stale"))
        target_df = stale_df.unionByName(lookback_df, allowMissingColumns=True)
        merged_df = merge(
            target_df,
            incoming_df,
            [self.key],
            estimate_sort_tasks(affected_df.union(preceding_df)),
        )
        recomputed_df = with_moving_averages(merged_df, self.key, lengths).filter(
            "revision IS NOT NULL"
        )
        unchanged_df = stored_df.filter("is_stale IS NOT TRUE").selectExpr(
            *recomputed_df.columns
        )
        self._stage(
            store,
            recomputed_df.union(unchanged_df),
            store.layout(self.table),
            stale_segments,
        )

    def _without_known(
        self,
        store: TableStore,
        bars_df: DataFrame,
        revision: str,
        days: Collection[date],
    ) -> DataFrame:
        month_prefixes = tuple({str(day.replace(day=1)) for day in days})
        segments = [
            segment
            for segment in store.partitions(self.table)
            if segment.startswith(month_prefixes)
        ]
        stored_df = store.read(self.table, segments).filter(
            is_in_dates("trade_date", days)
        )
        revisions_df = stored_df.selectExpr(
            "trade_date AS day", f"{self.key} AS key", "revision AS held"
        )
        is_already_stored = expr(
            f"day = trade_date AND key = {self.key} AND held >= ({revision})"
        )
        return bars_df.join(revisions_df, is_already_stored, "left_anti")

    def _months_needed(
        self, store: TableStore, incoming_df: DataFrame, reach: int
    ) -> DataFrame:
        """Return the months to read for each changed key, flagging the stale ones.

        A month is stale if it changed or starts fewer than ``reach`` bars after a changed month
        ends. It is a lookback month if it ends fewer than ``reach`` bars before a stale one starts.
        """
        group_keys = [self.key, SEGMENT_COLUMN]
        changed_df = self._placed(incoming_df, store.layout(self.table)).selectExpr(
            *group_keys, "0L AS bars"
        )
        bar_counts_df = store.read(self._contents, with_segment=True).select(
            *group_keys, "bars"
        )
        bar_counts_df = bar_counts_df.join(
            incoming_df.select(self.key).distinct(), self.key, "left_semi"
        )
        months_df = aggregate_by(
            bar_counts_df.union(changed_df),
            group_keys,
            "sum(bars) AS bars",
            "any(bars = 0) AS is_changed",
        )
        window_prefix = (
            f"OVER (PARTITION BY {self.key} ORDER BY {SEGMENT_COLUMN} ROWS BETWEEN"
        )
        cumulative_window = f"{window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)"
        forward_window = f"{window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
        bars_since_change = (
            f"total - bars - max(if(is_changed, total, NULL)) {cumulative_window}"
        )
        bars_until_stale = (
            f"min(if(is_stale, total - bars, NULL)) {forward_window} - total"
        )
        return (
            months_df.selectExpr("*", f"sum(bars) {cumulative_window} AS total")
            .selectExpr(
                "*",
                f"is_changed OR ({bars_since_change} < {reach}) IS TRUE AS is_stale",
            )
            .selectExpr(
                *group_keys, "is_stale", f"{bars_until_stale} < {reach} AS leads_in"
            )
            .filter("is_stale OR leads_in")
            .drop("leads_in")
        )

    def _placed(self, df: DataFrame, layout: dict) -> DataFrame:
        bucket_sql = f"pmod(xxhash64({self.key}), {layout['buckets']})"
        return df.selectExpr(
            "*",
            f"concat(trunc(trade_date, 'month'), '_', {bucket_sql}) {SEGMENT_COLUMN}",
        )

    def _stage(
        self,
        store: TableStore,
        df: DataFrame,
        layout: dict,
        segments: Collection[str] | None,
    ) -> None:
        """Stage the full table, or only ``segments``, and then the matching metadata rows."""
        mode = "replace" if segments is None else "replace_partitions"
        clustered_df = cluster_for_write(
            self._placed(df, layout), SEGMENT_COLUMN, self.key, "trade_date"
        )
        store.stage(
            Write(self.table, clustered_df, mode, SEGMENT_COLUMN, layout=layout)
        )
        metadata_df = aggregate_by(
            self.read_segments(store, segments),
            [self.key, SEGMENT_COLUMN],
            "count(*) AS bars",
            "collect_set(security) AS names",
        )
        store.stage(
            Write(
                self._contents,
                cluster_for_write(metadata_df, SEGMENT_COLUMN, self.key),
                mode,
                SEGMENT_COLUMN,
            )
        )


@dataclass(frozen=True)
class ChangeMatrix:
    """The stored date-by-index change matrix: one row per session, fully rewritten on update."""

    table: str

    def codes(self, store: TableStore) -> list[str]:
        """Return the index codes that have a column in the matrix."""
        columns = store.columns(self.table)
        return [
            name for name in columns if name not in ("trade_date", "origin", "revision")
        ]

    def read(self, store: TableStore, *extra_columns: str) -> DataFrame:
        """Return the matrix, followed by ``extra_columns`` such as ``origin``."""
        return store.read(self.table).selectExpr(
            "* EXCEPT (origin, revision)", *extra_columns
        )

    def load(self, store: TableStore, matrix_df: DataFrame, revision: str) -> None:
        """Replace the table with ``matrix_df``."""
        store.stage(
            Write(
                self.table,
                prepare_initial_load(
                    matrix_df, _get_matrix_columns(matrix_df), revision
                ),
            )
        )

    def widen(self, store: TableStore, codes: Sequence[str]) -> None:
        """Add a column for each new code in ``codes``, filled with null for existing dates."""
        if new_codes := [code for code in codes if code not in self.codes(store)]:
            null_columns = (f"double(NULL) AS {identifier(code)}" for code in new_codes)
            store.stage(
                Write(self.table, self.read(store, *null_columns, "origin", "revision"))
            )

    def upsert(self, store: TableStore, matrix_df: DataFrame, revision: str) -> None:
        """Upsert entire rows by date; an index missing from an incoming row becomes null."""
        incoming_df = prepare_for_merge(
            matrix_df, _get_matrix_columns(matrix_df), revision
        )
        store.stage(Write(self.table, merge(store.read(self.table), incoming_df)))


STOCKS = SegmentedHistory("stocks", "symbol", STOCK_VALUE_COLUMNS)
INDICES = PriceHistory("indices", "security", PRICE_COLUMNS)
MATRIX = ChangeMatrix("index_changes")
STATE_TABLES = (STOCKS, INDICES, MATRIX)


def _get_matrix_columns(matrix_df: DataFrame) -> list[str]:
    return [identifier(name) for name in matrix_df.columns if name != "row_id"]
