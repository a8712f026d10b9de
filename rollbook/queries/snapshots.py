"""Queries that select and catalog snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.operators import snapshots
from rollbook.plans.catalog import refresh_catalog
from rollbook.queries.definitions import CURRENT_CTES, SNAPSHOT_CTES
from rollbook.sources.datasets import load_history
from rollbook.sources.tables import Table


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter all snapshots to active rows with a non-null precinct and race."""
    return snapshots.eligible(load_history(spark, data_dir))


FILTER_ELIGIBLE_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM eligible"


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the latest snapshot."""
    return snapshots.get_latest_snapshot(load_history(spark, data_dir))


LATEST_SNAPSHOT_SQL = """
    SELECT * FROM voter_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM voter_snapshots)
"""


def current_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible rows of the latest snapshot, with their street names."""
    return snapshots.build_current_roll(load_history(spark, data_dir))


CURRENT_ROLL_SQL = f"WITH {CURRENT_CTES} SELECT * FROM roll"


def snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each snapshot date with the previous one for comparison."""
    return snapshots.snapshot_pairs(load_history(spark, data_dir))


SNAPSHOT_PAIRS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM pairs"


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each snapshot's size, fingerprint, predecessor and first identical copy."""
    table = Table(spark, scratch_folder(spark, "catalog"))
    refresh_catalog(load_history(spark, data_dir), table)
    return table.read()


def drop_unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history, excluding snapshots identical to the previous one."""
    return snapshots.drop_unchanged(load_history(spark, data_dir))


DROP_UNCHANGED_SNAPSHOTS_SQL = """
    WITH contents AS (
        SELECT snapshot_date, list_sort(list(content)) AS content
        FROM (SELECT snapshot_date, row(*COLUMNS(* EXCLUDE (snapshot_date))) AS content
              FROM voter_snapshots)
        GROUP BY snapshot_date
    )
    SELECT * FROM voter_snapshots WHERE snapshot_date IN (
        SELECT snapshot_date FROM contents
        QUALIFY content IS DISTINCT FROM lag(content) OVER (ORDER BY snapshot_date)
    )
"""
