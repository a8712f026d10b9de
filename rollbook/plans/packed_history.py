"""Store the full history losslessly as row deltas, from which any snapshot can be restored."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.core.rows import repeat_rows
from rollbook.functions.columns import column
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import get_content_columns, compute_checksums
from rollbook.operators.timelines import Timelines
from rollbook.sources.tables import Table


def compute_row_deltas(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each distinct row on every date its count changes, with the delta in `copies_change`.

    The first snapshot is included in full. An update produces one negative and one positive delta.
    """
    content_columns = get_content_columns(history)
    aliases = [f"field_{index}" for index in range(len(content_columns))]
    aliased = history.select("snapshot_date", *map(column, content_columns)).toDF(
        "snapshot_date", *aliases
    )
    baseline_dates = [date - datetime.timedelta(days=1) for date in calendar.dates[:1]]
    count_delta = col("new_rows") - col("old_rows")
    return (
        Timelines.of(aliased, Calendar((*baseline_dates, *calendar.dates)), aliases)
        .steps()
        .where(count_delta != 0)
        .select("delta_date", *aliases, count_delta)
        .toDF("snapshot_date", *content_columns, "copies_change")
    )


def pack_history(history: DataFrame, root: str) -> Table:
    """Write row deltas partitioned by date, recording snapshot row counts in the table's notes.

    The write is committed only if checksums confirm that every snapshot can be restored. Row
    digests are additive, so validation scans each side once regardless of the number of dates.
    """
    table = Table(history.sparkSession, root, ("snapshot_date",), compression="zstd")
    last_commit = table.completion()
    expected_checksums = dict(
        map(tuple, compute_checksums(history, get_content_columns(history)).collect())
    )
    deltas = compute_row_deltas(history, Calendar.from_dates(expected_checksums))
    output_dir = table.write(deltas)

    written = table.scan([output_dir], deltas.schema)
    delta_checksums = compute_checksums(
        written, get_content_columns(history), col("copies_change")
    ).collect()
    for date, sums in expected_checksums.items():
        if [
            *map(
                sum,
                zip(
                    *(row.sums for row in delta_checksums if row.snapshot_date <= date)
                ),
            )
        ] != sums:
            table.discard_leftovers()
            raise RuntimeError(
                f"The packed history does not restore the snapshot of {date}"
            )
    row_counts = {
        str(date): sums[0] for date, sums in sorted(expected_checksums.items())
    }
    table.complete(
        last_commit, deltas.schema, table.partitions_of(output_dir), row_counts
    )
    return table


def restore_snapshot(table: Table, date: datetime.date) -> DataFrame:
    """Reconstruct the snapshot for `date`, including duplicates, from only a `pack_history` table."""
    snapshot_dates = table.completion().notes
    if str(date) not in snapshot_dates:
        raise ValueError(f"{table.root} holds no snapshot of {date}")
    deltas = table.read(
        delta_date for delta_date in snapshot_dates if delta_date <= str(date)
    )
    content_columns = [
        column(name) for name in get_content_columns(deltas) if name != "copies_change"
    ]
    copies = col("copies_change")
    row_counts = (
        deltas.groupBy(*content_columns)
        .agg(F.sum(copies).alias("copies_change"))
        .where(copies > 0)
    )
    return repeat_rows(row_counts, copies).select(
        lit(date).alias("snapshot_date"), *content_columns
    )
