"""Parquet directories bucketed by a join key, so that joins on that key avoid shuffling them.

Spark only tracks bucketing through its catalog, so a directory is registered as an external table
just long enough to be written or loaded.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.core import files


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new bucketed directory. Input partitioned by bucket yields one file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, "parquet", path=files.absolute_path(df.sparkSession, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`. The key and bucket count must match the write."""
    location = (
        files.absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rollbook_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
