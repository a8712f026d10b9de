"""Input tables stored as `NAME.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from a single Parquet file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of all voter snapshots, each with its `snapshot_date`."""
    return load_table(spark, data_dir, "voter_snapshots")
