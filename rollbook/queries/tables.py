"""Queries that publish the history as tables and return the stored data.

Some load the snapshots in two batches, simulating their arrival, to exercise the incremental path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from rollbook.core.ordering import add_row_numbers_in_file_order
from rollbook.core.rows import create_literal_df
from rollbook.core.scratch import scratch_folder
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.snapshots import Versions, eligible, compute_file_versions
from rollbook.plans import refresh
from rollbook.plans.compaction import compact_changes
from rollbook.plans.master import MASTER_COLUMNS, read_master, upsert_master
from rollbook.plans.merge import merge_roll, overwrite_roll
from rollbook.plans.packed_history import pack_history
from rollbook.queries.definitions import CHANGE_CTES, CURRENT_CTES, SNAPSHOT_CTES
from rollbook.queries.inputs import (
    load_history_with_calendar,
    publish_temp_changes,
    publish_temp_current,
)
from rollbook.schema import LOCATION_KEY
from rollbook.sources.datasets import load_history
from rollbook.sources.tables import Table


def _count_partition_rows(table: Table) -> DataFrame:
    return table.read().groupBy(*table.partition_by).agg(count("*").alias("freq"))


def _exclude_nth_latest(versions: Versions, n: int) -> Versions:
    """Return `versions` without the nth-latest snapshot, where 1 is the latest."""
    excluded_date = Calendar.from_dates(versions).nth_newest(n)
    return {
        date: version for date, version in versions.items() if date != excluded_date
    }


def write_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change table and return the row count per partition."""
    return _count_partition_rows(publish_temp_changes(spark, data_dir))


WRITE_CHANGES_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT delta_date, county_id, precinct_abbrv, count(*) AS freq FROM changes GROUP BY ALL
"""


def write_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current table and return the row count per partition."""
    return _count_partition_rows(publish_temp_current(spark, data_dir))


WRITE_CURRENT_SQL = f"""
    WITH {CURRENT_CTES} SELECT county_id, precinct_abbrv, count(*) AS freq FROM roll GROUP BY ALL
"""


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change table and read back all partitions."""
    return publish_temp_changes(spark, data_dir).read()


SCAN_CHANGES_SQL = f"WITH {CHANGE_CTES} SELECT * FROM changes"


def scan_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current table and read back all partitions."""
    return publish_temp_current(spark, data_dir).read()


SCAN_CURRENT_SQL = f"WITH {CURRENT_CTES} SELECT * FROM roll"


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change table after refreshing it first without, then with, the latest snapshot."""
    history_df = load_history(spark, data_dir)
    versions = compute_file_versions(history_df)
    table = refresh.change_table(spark, scratch_folder(spark, "changes"))
    refresh.refresh_changes(history_df, table, _exclude_nth_latest(versions, 1))
    refresh.refresh_changes(history_df, table, versions)
    return table.read()


REFRESH_CHANGES_SQL = SCAN_CHANGES_SQL


def refresh_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after replacing the previous snapshot with the latest."""
    history_df = load_history(spark, data_dir)
    versions = compute_file_versions(history_df)
    table = refresh.get_current_table(spark, scratch_folder(spark, "current"))
    refresh.refresh_current(history_df, table, _exclude_nth_latest(versions, 1))
    refresh.refresh_current(history_df, table, versions)
    return table.read().drop("snapshot_date")


REFRESH_CURRENT_SQL = f"WITH {CURRENT_CTES} SELECT * EXCLUDE (snapshot_date) FROM roll"


def refresh_late_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change rows per date after the third-latest snapshot arrives late.

    `rebuilt` flags the dates that the refresh computed because of the late arrival.
    """
    history_df = load_history(spark, data_dir)
    versions = compute_file_versions(history_df)
    table = refresh.change_table(spark, scratch_folder(spark, "changes"))
    refresh.refresh_changes(history_df, table, _exclude_nth_latest(versions, 3))
    rebuilt_dates = refresh.refresh_changes(history_df, table, versions)

    date_pairs_df = create_literal_df(
        spark, refresh.get_completed_pairs(table), "previous_date date, delta_date date"
    )
    return date_pairs_df.join(
        table.read().groupBy("delta_date").count(), "delta_date", "left"
    ).select(
        "delta_date",
        "previous_date",
        zeroifnull("count").alias("freq"),
        col("delta_date").isin(rebuilt_dates).alias("rebuilt"),
    )


REFRESH_LATE_SNAPSHOT_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT snapshot_date AS delta_date, previous_date,
           (SELECT count(*) FROM changes WHERE changes.delta_date = snapshot_date) AS freq,
           age IN (2, 3) AS rebuilt
    FROM dates WHERE previous_date IS NOT NULL
"""


def street_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current voter's row number within their precinct, in physical file order."""
    stored_df = publish_temp_current(spark, data_dir).read_with_files()
    return add_row_numbers_in_file_order(stored_df, LOCATION_KEY).select(
        *LOCATION_KEY, col("position").alias("row_no"), "street_name", "ncid"
    )


STREET_ORDER_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT county_id, precinct_abbrv,
           row_number() OVER (PARTITION BY county_id, precinct_abbrv
                              ORDER BY street_name NULLS LAST, ncid NULLS LAST) AS row_no,
           street_name, ncid
    FROM roll
"""


def compact_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and compact the change table, and return row, precinct and file counts per date."""
    return compact_changes(
        publish_temp_changes(spark, data_dir), scratch_folder(spark, "compact")
    )


def merge_current_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous roll, merge the latest into it, and return each voter's merge action."""
    history_df, calendar = load_history_with_calendar(spark, data_dir)
    previous_df = eligible(
        filter_by_snapshot_date(history_df, calendar.nth_newest(2))
    ).drop("snapshot_date")
    latest_df = eligible(filter_by_snapshot_date(history_df, calendar.newest)).drop(
        "snapshot_date"
    )
    table = Table(spark, scratch_folder(spark, "roll"))
    overwrite_roll(table, previous_df)
    return merge_roll(table, latest_df)


MERGE_CURRENT_ROLL_SQL = f"""
    WITH {SNAPSHOT_CTES},
    contents AS (
        SELECT snapshot_date, ncid, row(*COLUMNS(* EXCLUDE (snapshot_date))) AS content
        FROM eligible
    ),
    sides AS (
        SELECT ncid,
               count(*) FILTER (age = 2) AS rows_before, count(*) FILTER (age = 1) AS rows_after,
               list_sort(list(content) FILTER (age = 2)) AS older,
               list_sort(list(content) FILTER (age = 1)) AS newer
        FROM contents JOIN dates USING (snapshot_date) WHERE age <= 2 GROUP BY ncid
    )
    SELECT ncid,
           CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete'
                WHEN older IS DISTINCT FROM newer THEN 'update' ELSE 'keep' END AS action,
           rows_before, rows_after
    FROM sides
"""


def upsert_voter_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voter master table after upserting the third-latest snapshot as a late arrival."""
    history_df, calendar = load_history_with_calendar(spark, data_dir)
    is_late = col("snapshot_date").eqNullSafe(lit(calendar.nth_newest(3)))
    table = Table(spark, scratch_folder(spark, "master"))
    upsert_master(table, history_df.where(~is_late))
    upsert_master(table, history_df.where(is_late))
    return read_master(table)


UPSERT_VOTER_MASTER_SQL = f"""
    SELECT ncid,
           min(snapshot_date) OVER voter AS first_seen, snapshot_date AS last_seen,
           count(DISTINCT snapshot_date) OVER voter AS snapshots_seen,
           snapshot_date = (SELECT max(snapshot_date) FROM voter_snapshots) AS on_roll,
           {", ".join(MASTER_COLUMNS)}
    FROM voter_snapshots WHERE ncid IS NOT NULL
    WINDOW voter AS (PARTITION BY ncid)
    QUALIFY row_number() OVER (voter ORDER BY snapshot_date DESC, {", ".join(MASTER_COLUMNS)}) = 1
"""


def pack_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as verified row-level diffs, and read the table back."""
    return pack_history(
        load_history(spark, data_dir), scratch_folder(spark, "packed")
    ).read()


PACK_SNAPSHOT_HISTORY_SQL = f"""
    WITH {SNAPSHOT_CTES},
    signed AS (
        SELECT *, 1 AS sign FROM voter_snapshots
        UNION ALL
        SELECT v.* REPLACE (next_date AS snapshot_date), -1
        FROM voter_snapshots v JOIN dates USING (snapshot_date) WHERE next_date IS NOT NULL
    )
    SELECT * EXCLUDE (sign), CAST(sum(sign) AS BIGINT) AS copies_change
    FROM signed GROUP BY ALL HAVING copies_change <> 0
"""
