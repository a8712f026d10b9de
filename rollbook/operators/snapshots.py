"""Selecting, pairing and cataloguing the snapshots of a history.

A history is a DataFrame of voter roll rows in which each `snapshot_date` is a full snapshot.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    lag,
    lit,
    sha2,
    shiftright,
    xxhash64,
)

from rollbook.functions.columns import is_true, row_digest
from rollbook.functions.text import street_name
from rollbook.functions.voters import is_active, is_eligible
from rollbook.operators.calendar import (
    get_latest_snapshot_date,
    filter_by_snapshot_date,
)

# Maps each snapshot date to a version token that changes whenever the snapshot's rows change.
Versions = Mapping[datetime.date, str | int]


def get_content_columns(history_df: DataFrame) -> list[str]:
    """Return all column names except `snapshot_date`, in schema order."""
    return [name for name in history_df.columns if name != "snapshot_date"]


def eligible(df: DataFrame) -> DataFrame:
    """Filter to active rows that have a precinct and a race."""
    return df.where(is_eligible())


def with_eligibility_flags(df: DataFrame) -> DataFrame:
    """Add the non-null boolean columns `active` and `eligible`."""
    return df.withColumns(
        {"active": is_true(is_active()), "eligible": is_true(is_eligible())}
    )


def get_latest_snapshot(history_df: DataFrame) -> DataFrame:
    """Return all rows for the latest date. Voters absent from it are not carried forward."""
    return filter_by_snapshot_date(history_df, get_latest_snapshot_date(history_df))


def to_current_roll(snapshot_df: DataFrame) -> DataFrame:
    """Convert a snapshot to the current table's format: eligible rows, plus `street_name`."""
    return eligible(snapshot_df).withColumn("street_name", street_name())


def build_current_roll(history_df: DataFrame) -> DataFrame:
    """Build the current table from the latest snapshot."""
    return to_current_roll(get_latest_snapshot(history_df))


def snapshot_pairs(history_df: DataFrame) -> DataFrame:
    """Pair each `snapshot_date` after the first with the `previous_date` it is compared against."""
    return (
        history_df.select("snapshot_date")
        .distinct()
        .withColumn(
            "previous_date", lag("snapshot_date").over(Window.orderBy("snapshot_date"))
        )
        .dropna()
    )


def compute_checksums(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute `sums` per `snapshot_date`: the row count and the summed row digests over `columns`.

    The checksum is independent of row order and partitioning but sensitive to duplicates, and each
    task shuffles only one row per date. Digests are summed in 16-bit chunks, which cannot overflow
    below 10^14 rows. `weight` optionally gives the number of rows each input row represents.
    """
    digest = row_digest(columns)
    weight = lit(1) if weight is None else weight
    shifted = (shiftright(half, shift) for half in digest for shift in range(0, 64, 16))
    sums = array(
        F.sum(weight), *(F.sum(bits.bitwiseAND(0xFFFF) * weight) for bits in shifted)
    )
    return df.withColumns(digest).groupBy("snapshot_date").agg(sums.alias("sums"))


def compute_fingerprints(history_df: DataFrame) -> DataFrame:
    """Compute the `row_count` and a content `fingerprint` for each `snapshot_date`."""
    checksum_str = array_join(col("sums").cast("array<string>"), ":")
    return compute_checksums(history_df, get_content_columns(history_df)).select(
        "snapshot_date",
        col("sums")[0].alias("row_count"),
        sha2(checksum_str, 256).alias("fingerprint"),
    )


def compute_content_versions(history_df: DataFrame) -> Versions:
    """Return each snapshot's fingerprint as its version. Requires a full scan of the history."""
    return {
        date: fingerprint
        for date, _, fingerprint in compute_fingerprints(history_df).collect()
    }


def compute_file_versions(history_df: DataFrame) -> Versions:
    """Derive snapshot versions from file metadata. `history_df` must be a file scan.

    Only the dates are read. Every correction is detected, since it changes a file's path, size or
    modification time, but rewriting files with identical content also produces a new version.
    """
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return compute_content_versions(
        history_df.select("snapshot_date", xxhash64(*metadata_cols).alias("file"))
    )


def catalog(fingerprints_df: DataFrame) -> DataFrame:
    """Add each snapshot's previous date and the earliest date with identical content.

    Takes the output of `compute_fingerprints`, so the windows process only one row per date.
    """
    return fingerprints_df.select(
        "snapshot_date",
        lag("snapshot_date")
        .over(Window.orderBy("snapshot_date"))
        .alias("previous_date"),
        "row_count",
        "fingerprint",
        F.min("snapshot_date")
        .over(Window.partitionBy("fingerprint"))
        .alias("first_published"),
    )


def drop_unchanged(history_df: DataFrame) -> DataFrame:
    """Drop snapshots that are identical to the preceding snapshot."""
    previous_fingerprint = lag("fingerprint").over(Window.orderBy("snapshot_date"))
    unchanged_df = (
        compute_fingerprints(history_df)
        .select(
            "snapshot_date",
            (col("fingerprint") == previous_fingerprint).alias("is_repeat"),
        )
        .where("is_repeat")
    )
    unchanged_dates = [row.snapshot_date for row in unchanged_df.collect()]
    return history_df.where(~col("snapshot_date").isin(unchanged_dates))
