"""Validate snapshots and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.quality import find_invalid_rows, count_validation_outcomes
from rollbook.sources.tables import Table


def get_quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return the table of invalid rows, partitioned by snapshot date."""
    return Table(spark, root, partition_by=("snapshot_date",))


def validate_and_quarantine(history: DataFrame, quarantine: Table) -> DataFrame:
    """Write invalid rows to `quarantine` and return the count of each validation outcome."""
    # Invalid rows are sparse across input partitions, so rebalance to avoid writing small files.
    quarantine.replace(find_invalid_rows(history).hint("rebalance", "snapshot_date"))
    return count_validation_outcomes(history)
