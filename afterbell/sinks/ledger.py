"""Track which days of each price source have been applied to a stored table."""

from collections.abc import Iterable
from datetime import date

from afterbell.sinks.store import TableStore
from afterbell.sources.prices import DayWatermark, PriceSource


class WatermarkLedger:
    """Per-day watermarks for one table, kept in the store's ``notes`` and committed with the data.

    Comparing them with a source's watermarks detects new days, late-arriving files and corrections.
    """

    def __init__(self, store: TableStore, table: str):
        self._notes = store.notes
        self._entry = f"days_applied_to_{table}"

    def applied_days(self) -> list[date]:
        """Return the days applied from any source, in ascending order."""
        source_watermarks = self._notes.get(self._entry, {}).values()
        return sorted(
            {
                date.fromisoformat(day)
                for watermarks in source_watermarks
                for day in watermarks
            }
        )

    def last_day(self) -> date:
        """Return the latest applied day, or ``date.min`` if there is none."""
        return max(self.applied_days(), default=date.min)

    def pending_days(
        self, source: PriceSource, end_date: date | None = date.max
    ) -> list[date]:
        """Return new or changed days in ``source`` through ``end_date``; empty if it is ``None``."""
        applied_watermarks = self._notes.get(self._entry, {}).get(source.name, {})
        changed_days = (
            day
            for day, watermark in source.marks.items()
            if applied_watermarks.get(str(day)) != list(watermark)
        )
        return sorted(
            day for day in changed_days if end_date is not None and day <= end_date
        )

    def record(self, source: PriceSource, days: Iterable[date]) -> None:
        """Record that ``days`` of ``source`` have been applied."""
        applied_watermarks = self._notes.setdefault(self._entry, {}).setdefault(
            source.name, {}
        )
        applied_watermarks.update({str(day): list(source.marks[day]) for day in days})

    def record_batch(self, stream_id: str, batch: PriceSource) -> None:
        """Add a micro-batch to the stream's watermarks so daily runs do not reprocess its days."""
        stream_watermarks = self._notes.setdefault(
            f"{self._entry}_by_stream", {}
        ).setdefault(stream_id, {})
        applied_watermarks = self._notes.setdefault(self._entry, {}).setdefault(
            batch.name, {}
        )
        for day, watermark in batch.marks.items():
            previous = DayWatermark(
                *stream_watermarks.get(str(day), (0, watermark.last_id))
            )
            cumulative = stream_watermarks[str(day)] = [
                previous.size + watermark.size,
                max(previous.last_id, watermark.last_id),
            ]
            applied_watermarks[str(day)] = max(
                cumulative, applied_watermarks.get(str(day), cumulative)
            )

    def record_rebuild(self, source: PriceSource) -> None:
        """Record a full rebuild from ``source``, replacing the applied watermarks of all sources."""
        self._notes[self._entry] = {}
        self.record(source, source.marks)
