"""Maintenance of the snapshot catalog table."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.core.rows import create_literal_df
from rollbook.operators.snapshots import Versions, catalog, compute_fingerprints
from rollbook.sources.tables import Table


def refresh_catalog(
    history_df: DataFrame, table: Table, versions: Versions | None = None
) -> list[datetime.date]:
    """Refresh the catalog and return the dates of new or changed snapshots.

    Fingerprinting scans every column. If `versions` is given, e.g. from the staging ledger, the
    scan is skipped for snapshots whose version is already in the catalog.
    """
    commit = table.completion()
    unchanged_dates = [
        date for date in versions or () if commit.notes.get(str(date)) == versions[date]
    ]
    entries_df = compute_fingerprints(
        history_df.where(~col("snapshot_date").isin(unchanged_dates))
    )
    if unchanged_dates:
        unchanged_df = table.read().where(col("snapshot_date").isin(unchanged_dates))
        entries_df = entries_df.unionByName(unchanged_df.select(entries_df.columns))
    entries = entries_df.collect()

    versions = versions or {row.snapshot_date: row.fingerprint for row in entries}
    new_notes = {str(date): version for date, version in versions.items()}
    if commit.version == 0 or commit.notes != new_notes:
        table.replace(
            catalog(create_literal_df(table.spark, entries, entries_df.schema)),
            notes=new_notes,
        )
    return sorted(
        date for date in versions if commit.notes.get(str(date)) != versions[date]
    )
