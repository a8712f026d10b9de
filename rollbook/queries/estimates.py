"""Approximate queries that accept a small, known error to avoid shuffling voter rows."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.operators import sketches
from rollbook.sources.datasets import load_history
from rollbook.sources.tables import Table


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct eligible voters by county, by month and overall from stored daily sketches."""
    table = Table(spark, scratch_folder(spark, "sketches"))
    table.replace(sketches.build_voter_sketches(load_history(spark, data_dir)))
    return sketches.estimate_distinct_voters(table.read())


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every two snapshots have in common, without a diff for each pair."""
    return sketches.estimate_snapshot_overlaps(load_history(spark, data_dir))


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of time since registration, by county and snapshot date."""
    return sketches.estimate_tenure_quantiles(load_history(spark, data_dir))


def approx_crowded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses, such as dormitories or placeholders, in at least 0.1% of history rows."""
    return sketches.find_frequent_addresses(load_history(spark, data_dir))
