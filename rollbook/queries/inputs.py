"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import build_current_roll, compute_file_versions
from rollbook.plans import refresh
from rollbook.sources.datasets import load_history
from rollbook.sources.tables import Table


def load_history_with_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    """Load all snapshots and the calendar of their dates."""
    history = load_history(spark, data_dir)
    return history, Calendar.of(history)


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current table's rows directly from the latest snapshot."""
    return build_current_roll(load_history(spark, data_dir))


def publish_temp_changes(spark: SparkSession, data_dir: str) -> Table:
    """Publish the change table for the full history to a scratch directory."""
    table = refresh.change_table(spark, scratch_folder(spark, "changes"))
    history = load_history(spark, data_dir)
    refresh.refresh_changes(history, table, compute_file_versions(history))
    return table


def publish_temp_current(spark: SparkSession, data_dir: str) -> Table:
    """Publish the current table to a scratch directory."""
    table = refresh.get_current_table(spark, scratch_folder(spark, "current"))
    history = load_history(spark, data_dir)
    refresh.refresh_current(history, table, compute_file_versions(history))
    return table
