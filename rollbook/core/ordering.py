"""Sorting and row numbering within groups of any size.

Window functions and hash partitioning send each group to a single task. These functions use range
partitioning on the sort key instead, so a skewed group is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollbook.core.joins import join_null_safe
from rollbook.core.scratch import materialize
from rollbook.functions.columns import column


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost is not driven by data size, like opening files."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sort by `group_cols`, then `order_cols` (nulls last), into balanced range partitions.

    The source partition ID breaks ties. This splits even a large set of duplicate rows and, unlike
    a random salt, is deterministic across task retries.
    """
    sort_keys = [
        *map(column, group_cols),
        *(column(name).asc_nulls_last() for name in order_cols),
    ]
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(task_count(df.sparkSession), *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group (nulls last), and `group_size`."""
    sorted_df = range_partition_and_sort(df, group_cols, order_cols).withColumns(
        {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    return _add_group_positions(materialize(sorted_df), group_cols)


def add_row_numbers_in_file_order(
    parquet_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the same columns as `add_row_numbers` to a Parquet scan, numbering rows in file order."""
    indexed_df = parquet_df.withColumns(
        {"_slice": col("_metadata.file_name"), "_serial": col("_metadata.row_index")}
    )
    return _add_group_positions(indexed_df, group_cols)


def _add_group_positions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert consecutive indexes within each partition or file to row numbers within the group."""
    partition_stats_df = df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(
        length(col("_slice").cast("string")), "_slice"
    )
    preceding_row_count = F.sum("_rows").over(cumulative_window) - col("_rows")
    offsets_df = partition_stats_df.select(
        *group_cols,
        "_slice",
        (preceding_row_count - col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return (
        join_null_safe(df, offsets_df, [*group_cols, "_slice"])
        .withColumn("position", col("_serial") + col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )
