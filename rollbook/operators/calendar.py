"""Snapshot date utilities, including previous and next date lookups."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit

from rollbook.functions.columns import column


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates in ascending order.

    There is at most one snapshot per day regardless of data volume, so dates are inlined as
    literals. This enables partition pruning and avoids a join when looking up adjacent dates.
    """

    dates: tuple[datetime.date, ...]

    @classmethod
    def of(cls, history: DataFrame) -> "Calendar":
        """Build a calendar from an unfiltered history, including dates with no usable rows."""
        rows = history.select("snapshot_date").distinct().collect()
        return cls.from_dates(row.snapshot_date for row in rows)

    @classmethod
    def from_dates(cls, dates: Iterable[datetime.date]) -> "Calendar":
        """Build a calendar by deduplicating and sorting the given dates."""
        return cls(tuple(sorted(set(dates))))

    @property
    def first(self) -> datetime.date | None:
        """The earliest date, or None if the calendar is empty."""
        return self.dates[0] if self.dates else None

    @property
    def newest(self) -> datetime.date | None:
        """The latest date, or None if the calendar is empty."""
        return self.nth_newest(1)

    def nth_newest(self, rank: int) -> datetime.date | None:
        """Return the nth most recent date (1-based), or None if there are too few dates."""
        return self.dates[-rank] if rank <= len(self.dates) else None

    def as_array(self) -> Column:
        """Return all dates as an array literal."""
        literals = ", ".join(f"DATE '{day.isoformat()}'" for day in self.dates)
        return expr(f"array({literals})").cast("array<date>")

    def position(self, date_col: str | Column = "snapshot_date") -> Column:
        """Return the zero-based index of a snapshot date."""
        return (array_position(self.as_array(), column(date_col)) - 1).cast("int")

    def date_at(self, position: Column) -> Column:
        """Return the date at a zero-based index, or null if it is out of range."""
        return get(self.as_array(), position.cast("int"))

    def previous(self, date_col: str | Column = "snapshot_date") -> Column:
        """Return the previous snapshot date, regardless of the gap between snapshots."""
        return self.date_at(self.position(date_col) - 1)

    def following(self, date_col: str | Column = "snapshot_date") -> Column:
        """Return the next snapshot date, regardless of the gap between snapshots."""
        return self.date_at(self.position(date_col) + 1)


def count_rows_by_snapshot(history: DataFrame) -> dict[datetime.date, int]:
    """Return the row count for each snapshot date."""
    return dict(map(tuple, history.groupBy("snapshot_date").count().collect()))


def get_latest_snapshot_date(history: DataFrame) -> datetime.date | None:
    """Return the latest snapshot date, or None if the history is empty."""
    return history.agg(F.max("snapshot_date")).first()[0]


def filter_by_snapshot_date(
    history: DataFrame, date: datetime.date | None
) -> DataFrame:
    """Return the rows of one snapshot, or an empty DataFrame if `date` is None."""
    return history.where(col("snapshot_date") == lit(date))
