"""Compaction of the change table's many small precinct partitions into a few files per date."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from rollbook.core.joins import join_null_safe
from rollbook.core.ordering import task_count
from rollbook.core.scratch import materialize, scratch_scope
from rollbook.functions.columns import quotient
from rollbook.plans.refresh import STREET_ORDER
from rollbook.schema import LOCATION_KEY
from rollbook.sources.tables import Table

ROWS_PER_FILE = 2_000_000


def compact_changes(
    source: Table, target_root: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the `source` change table and publish it under `target_root`.

    `target_root` may be the source's root. The new files are committed only if the row count of
    every date is unchanged. The target inherits the source's record of completed dates, so later
    refreshes resume from it. Returns the row count (`freq`), `precincts` and `files_after` for each
    `delta_date`.
    """
    target = Table(source.spark, target_root, ("delta_date",), compression="zstd")
    completed_dates = source.completion().notes
    base_commit = target.completion()
    with scratch_scope(source.spark):
        # Opening the many small files dominates the cost, so read them only once.
        source_df = materialize(source.read())
        expected_counts = _count_rows_per_date(source_df)
        folder = target.write(_repartition_into_files(source_df, rows_per_file))

    written_df = target.scan([folder], source_df.schema)
    if (actual_counts := _count_rows_per_date(written_df)) != expected_counts:
        target.discard_leftovers()
        raise RuntimeError(
            f"Compaction wrote {actual_counts} rows per date instead of {expected_counts}"
        )
    target.complete(
        base_commit, source_df.schema, target.partitions_of(folder), completed_dates
    )
    return written_df.groupBy("delta_date").agg(
        count("*").alias("freq"),
        count_distinct(struct(*LOCATION_KEY)).alias("precincts"),
        count_distinct("_metadata.file_name").alias("files_after"),
    )


def _count_rows_per_date(df: DataFrame) -> dict[datetime.date, int]:
    return dict(map(tuple, df.groupBy("delta_date").count().collect()))


def _repartition_into_files(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Split each date by precinct range into evenly sized files, fewer than its source partitions.

    A precinct too large for one file is salted across the files that its row range spans.
    """
    partition_sizes_df = df.groupBy("delta_date", *LOCATION_KEY).agg(
        count("*").alias("_rows")
    )
    date_window = Window.partitionBy("delta_date")
    total_rows = F.sum("_rows").over(date_window)
    max_files = greatest(count("*").over(date_window) - 1, lit(1))
    num_files = least(ceil(total_rows / rows_per_file), max_files)
    ranges_df = partition_sizes_df.withColumns(
        {
            "_start": F.sum("_rows").over(date_window.orderBy(*LOCATION_KEY))
            - col("_rows"),
            "_file_rows": ceil(total_rows / num_files),
        }
    )
    salted_df = df.withColumn("_salt", xxhash64(*STREET_ORDER, spark_partition_id()))
    file_index = quotient(col("_start") + pmod("_salt", "_rows"), col("_file_rows"))
    return (
        join_null_safe(salted_df, ranges_df, ["delta_date", *LOCATION_KEY])
        .repartition(task_count(df.sparkSession), "delta_date", file_index)
        .drop("_salt", "_rows", "_start", "_file_rows")
        .sortWithinPartitions(
            "delta_date", *map(asc_nulls_last, (*LOCATION_KEY, *STREET_ORDER))
        )
    )
