"""Incrementally refresh the change table and the current table from the snapshots."""

import datetime
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rollbook.core import files
from rollbook.core.joins import join_null_safe
from rollbook.core.scratch import materialize, scratch_scope
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.changes import delta_history
from rollbook.operators.inference import with_inferred_types
from rollbook.operators.snapshots import (
    Versions,
    to_current_roll,
    compute_content_versions,
    get_latest_snapshot,
)
from rollbook.plans.staging import Staging
from rollbook.schema import LOCATION_KEY, STANDARD_COLUMNS
from rollbook.sources.downloads import delivered_files, read_etags, usable_downloads
from rollbook.sources.tables import Table
from rollbook.sources.unpack import ZIPPED, ZSTD, ArchiveFormat

logger = logging.getLogger(__name__)

STREET_ORDER = ("street_name", "ncid")

# Number of dates per backfill batch. An interrupted run loses at most one batch.
DATES_PER_STEP = 16


def change_table(spark: SparkSession, root: str, compact: bool = False) -> Table:
    """Return the change table, partitioned by date, county and precinct and sorted by street.

    The `compact` layout partitions only by date and clusters precincts by sorting. It suits tables
    that are rewritten often or have small precincts. An existing compact table keeps its layout.
    """
    if compact or _is_compact(spark, root):
        return Table(spark, root, ("delta_date",), (*LOCATION_KEY, *STREET_ORDER))
    return Table(spark, root, ("delta_date", *LOCATION_KEY), STREET_ORDER)


def get_current_table(spark: SparkSession, root: str, compact: bool = False) -> Table:
    """Return the current table, sorted by street within each precinct.

    The table is partitioned by county and precinct unless it uses the `compact` layout.
    """
    if compact or _is_compact(spark, root):
        return Table(spark, root, (), (*LOCATION_KEY, *STREET_ORDER))
    return Table(spark, root, LOCATION_KEY, STREET_ORDER)


def _is_compact(spark: SparkSession, root: str) -> bool:
    last_commit = Table(spark, root).completion()
    return last_commit.version > 0 and "precinct_abbrv" not in last_commit.partition_by


@dataclass(frozen=True)
class Amendment:
    """A correction in which only rows with these `ids` differ from the `before` snapshot versions."""

    before: Versions
    ids: DataFrame


def refresh_changes(
    history: DataFrame,
    table: Table,
    versions: Versions | None = None,
    *,
    typed: bool = False,
    expired_before: datetime.date = datetime.date.min,
    amendment: Amendment | None = None,
    dates_per_step: int = DATES_PER_STEP,
) -> list[datetime.date]:
    """Incrementally update the change table to match a full rebuild, and return the dates computed.

    For each date, including dates with no changes, the table records the previous snapshot date
    and both snapshot versions. A date is computed when this metadata is missing or stale: the date
    is new, its write was never committed, the preceding snapshot was added or removed, or either
    snapshot changed.

    Passing `versions`, such as from `compute_file_versions`, identifies the snapshots and avoids
    scanning all columns. With `typed`, extra columns are cast to types inferred from all snapshots.
    Changes derived from snapshots older than `expired_before` are retained even though those
    snapshots are no longer in the history. With an `amendment`, only the amended voters are
    recomputed for dates already in the table.
    """
    versions = compute_content_versions(history) if versions is None else versions
    calendar = Calendar.from_dates(versions)
    last_commit = table.completion()
    cutoff = str(expired_before)
    expired = {
        date: entry
        for date, entry in last_commit.notes.items()
        if entry["previous_date"] < cutoff
    }
    target_metadata = expired | _build_comparison_metadata(versions, typed)
    if last_commit.version > 0 and last_commit.notes == target_metadata:
        return []

    stored_metadata = {
        date: entry
        for date, entry in last_commit.notes.items()
        if date in target_metadata
    }
    if typed:
        history = _cast_extra_columns(
            history.where(col("snapshot_date").isin(*calendar.dates))
        )
    if mismatched_columns := _find_type_mismatches(last_commit.schema, history.schema):
        if expired:
            raise ValueError(
                f"The types of {mismatched_columns} cannot change under expired snapshots"
            )
        stored_metadata = {}
    pending_dates = [
        date
        for date in calendar.dates[1:]
        if stored_metadata.get(str(date)) != target_metadata[str(date)]
    ]
    prior_metadata = (
        _build_comparison_metadata(amendment.before, typed) if amendment else {}
    )
    amendable_dates = {
        date
        for date in pending_dates
        if stored_metadata.get(str(date), {}) == prior_metadata.get(str(date))
        and prior_metadata[str(date)]["previous_date"]
        == target_metadata[str(date)]["previous_date"]
    }

    for start in range(0, max(len(pending_dates), 1), dates_per_step):
        batch_dates = set(pending_dates[start : start + dates_per_step])
        batch_metadata = {
            date: target_metadata[date] for date in sorted(map(str, batch_dates))
        }
        stored_metadata |= batch_metadata
        with scratch_scope(table.spark):
            changes = delta_history(history, calendar, batch_dates - amendable_dates)
            if batch_dates & amendable_dates:
                amended = _recompute_voter_changes(
                    history,
                    calendar,
                    table,
                    batch_dates & amendable_dates,
                    amendment.ids,
                )
                # Sorting reads its input twice, so materialize to avoid running the joins twice.
                changes = materialize(
                    changes.unionByName(amended, allowMissingColumns=True)
                )
            table.put_partitions(
                changes,
                stored_metadata.keys() - batch_metadata.keys(),
                notes=stored_metadata,
            )
    table.discard_leftovers()
    logger.info(
        "Computed the changes of %d of %d dates",
        len(pending_dates),
        len(target_metadata),
    )
    return pending_dates


def _build_comparison_metadata(versions: Versions, typed: bool) -> dict[str, dict]:
    """Map each delta date to its comparison inputs, in the format stored in the table's notes."""
    return {
        str(delta_date): {
            "previous_date": str(previous_date),
            "versions": [versions[previous_date], versions[delta_date]],
            "typed": typed,
        }
        for previous_date, delta_date in pairwise(sorted(versions))
    }


def _recompute_voter_changes(
    history: DataFrame,
    calendar: Calendar,
    table: Table,
    dates: set[datetime.date],
    ids: DataFrame,
) -> DataFrame:
    """Return the stored changes for `dates`, recomputing those of the voters in `ids`."""
    unaffected = join_null_safe(table.read(map(str, dates)), ids, ["ncid"], "left_anti")
    recomputed = delta_history(
        join_null_safe(history, ids, ["ncid"], "left_semi"), calendar, dates
    )
    return recomputed.unionByName(unaffected, allowMissingColumns=True)


def _cast_extra_columns(df: DataFrame) -> DataFrame:
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return with_inferred_types(
        df, [name for name in string_columns if name not in STANDARD_COLUMNS]
    )


def _find_type_mismatches(
    stored_schema: StructType, incoming_schema: StructType
) -> list[str]:
    stored_types = {field.name: field.dataType for field in stored_schema}
    return [
        f.name
        for f in incoming_schema
        if stored_types.get(f.name, f.dataType) != f.dataType
    ]


def get_completed_pairs(table: Table) -> list[tuple[datetime.date, datetime.date]]:
    """Return the (previous date, delta date) pair of each comparison in the change table."""
    parse_date = datetime.date.fromisoformat
    metadata = table.completion().notes
    return sorted(
        (parse_date(entry["previous_date"]), parse_date(date))
        for date, entry in metadata.items()
    )


def refresh_current(
    history: DataFrame,
    table: Table,
    versions: Versions | None = None,
    *,
    typed: bool = False,
) -> bool:
    """Overwrite the current table with the latest snapshot if stale, and return whether it was.

    With `typed`, extra columns are cast to types inferred from that snapshot.
    """
    versions = (
        compute_content_versions(get_latest_snapshot(history))
        if versions is None
        else versions
    )
    latest_date = max(versions, default=None)
    target_metadata = {
        "snapshot_date": latest_date and str(latest_date),
        "version": versions.get(latest_date),
        "typed": typed,
    }
    if table.completion().notes == target_metadata:
        return False
    snapshot = filter_by_snapshot_date(history, latest_date)
    table.replace(
        to_current_roll(_cast_extra_columns(snapshot) if typed else snapshot),
        notes=target_metadata,
    )
    table.discard_leftovers()
    logger.info("Published the current table of %s", latest_date)
    return True


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh run. Archive rejection reasons are recorded in the staging ledger."""

    archives_read: int
    held_back: list[datetime.date]
    changes_computed: list[datetime.date]
    current_replaced: bool


class WorkFolder:
    """Working directory for a roll's downloads, staged history, change table and current table.

    `archive_format` and `compact` only affect writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive_format: ArchiveFormat = ZIPPED,
        compact: bool = False,
    ) -> None:
        self.downloads = f"{root}/downloads"
        self.staging = Staging(spark, f"{root}/staged", archive_format)
        self.changes = change_table(spark, f"{root}/changes", compact)
        self.current = get_current_table(spark, f"{root}/current", compact)

    def history(self) -> DataFrame:
        """Return the rows of all published snapshots, for operators that compare across dates."""
        dates = [
            str(previous_date) for previous_date, _ in get_completed_pairs(self.changes)
        ]
        dates.append(self.current.completion().notes.get("snapshot_date"))
        published = [datetime.date.fromisoformat(date) for date in dates if date]
        return (
            self.staging.rows.read()
            .drop("source")
            .where(col("snapshot_date").isin(published))
        )

    def stage(self, folders: Iterable[str] | None = None) -> int:
        """Stage new and modified files from `folders`, or from all download folders by default."""
        spark = self.staging.spark
        suffix = self.staging.packing.suffix
        if not files.exists(spark, self.downloads):
            raise FileNotFoundError(f"No download folder at {self.downloads}")
        source_files = delivered_files(spark, self.downloads, suffix, folders)
        return self.staging.stage(source_files, whole_dates=True)

    def publish(
        self, versions: Versions, typed: bool
    ) -> tuple[list[datetime.date], bool]:
        """Refresh both tables from the given staged snapshots.

        Returns the delta dates computed and whether the current table was replaced.
        """
        if not versions:
            logger.warning(
                "%s has no usable %s files", self.downloads, self.staging.packing.suffix
            )
        history = self.staging.rows.read().drop("source")
        return (
            refresh_changes(history, self.changes, versions, typed=typed),
            refresh_current(history, self.current, versions, typed=typed),
        )


def refresh(
    spark: SparkSession,
    work_dir: str,
    archive_format: ArchiveFormat = ZIPPED,
    compact: bool = False,
    typed: bool = False,
) -> RefreshReport:
    """Stage the dated folders under `work_dir/downloads` and refresh both tables.

    Folders without a date or an ETag are skipped, as are downloads whose version is unchanged. A
    snapshot with a rejected archive is not published, because all voters in that archive would
    appear to be removed and then newly registered. It is processed once the archive is fixed or
    removed. A staged snapshot is retained if its entire download is deleted.

    `archive_format` specifies the archive member and its encoding. See `change_table` for `compact`
    and `refresh_changes` for `typed`.
    """
    work_folder = WorkFolder(spark, work_dir, archive_format, compact)
    downloads = usable_downloads(read_etags(spark, work_folder.downloads))
    is_changed = dict(
        map(tuple, downloads.select("snapshot_date", "changed").collect())
    )
    archives_read = work_folder.stage(
        [str(date) for date in is_changed if is_changed[date]]
    )

    staged = work_folder.staging.dates()
    versions = {
        date: v for date, v in staged.whole.items() if is_changed.get(date, True)
    }
    blocked_dates = sorted(date for date in staged.rejected if is_changed.get(date))
    for date in blocked_dates:
        logger.warning("Holding back %s, which has a rejected archive", date)
    return RefreshReport(
        archives_read, blocked_dates, *work_folder.publish(versions, typed)
    )


def refresh_restaged(
    spark: SparkSession, work_dir: str, compact: bool = False, typed: bool = True
) -> RefreshReport:
    """Refresh both tables from dated folders of rolls already restaged as zstd-compressed UTF-8.

    Unlike `refresh`, this does not require ETags. A snapshot consists of all readable files for its
    date. Unreadable files are recorded in the ledger with a reason and do not block publishing.
    """
    work_folder = WorkFolder(spark, work_dir, ZSTD, compact)
    files_read = work_folder.stage()
    staged = work_folder.staging.dates()
    for date in sorted(staged.rejected):
        logger.warning("Leaving out a rejected file of %s", date)
    return RefreshReport(files_read, [], *work_folder.publish(staged.versions, typed))
