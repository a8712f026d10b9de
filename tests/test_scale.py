"""Tests that the jobs are ready to run on a cluster: scalable query plans and safe task retries."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sha2, spark_partition_id, when

from rollbook.core.joins import join_sparse, with_group_totals
from rollbook.core.ordering import add_row_numbers, range_partition_and_sort
from rollbook.core.scratch import materialize, scratch_folder
from rollbook.operators.calendar import Calendar
from rollbook.operators.changes import (
    compute_change_counts,
    delta_history,
    compute_snapshot_delta,
)
from rollbook.operators.snapshots import build_current_roll
from rollbook.operators.timelines import Timelines
from rollbook.plans.refresh import WorkFolder, refresh_changes, refresh_current
from rollbook.queries import changes, movement, newcomers
from rollbook.queries.inputs import load_history_with_calendar
from rollbook.schema import LOCATION_KEY
from rollbook.sources.tables import Table
from rollbook.streaming.snapshots import find_first_seen_updates
from tests.support import to_multiset, day, get_physical_plan, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        changes.county_change_days,
        changes.classify_changes,
        changes.compare_diff_rules,
        movement.departed_voters,
        movement.reconcile_roll_counts,
        movement.voter_location_spells,
        newcomers.new_registration_kinds,
        newcomers.newcomer_retention,
    ],
)
def test_compares_all_dates_in_single_column_pruned_scan_without_join(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        "snapshot_date",
        "ncid",
        *LOCATION_KEY,
        "status_cd",
        "race_code",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns
    assert not re.search("Join|CartesianProduct|Python|SinglePartition", plan)


def test_single_date_delta_reads_only_current_and_previous_snapshots(
    spark, awkward_dir, tmp_path
):
    history_df, calendar = load_history_with_calendar(spark, awkward_dir)
    history_table = Table(spark, str(tmp_path), partition_by=("snapshot_date",))
    history_table.replace(history_df)
    for date in calendar.dates[:-2]:
        for path in tmp_path.glob(f"*/snapshot_date={date}/*.parquet"):
            # Corrupt the file so that the test fails if it is scanned.
            path.write_bytes(b"not parquet")
    expected_df = delta_history(history_df, calendar).where(
        col("delta_date") == calendar.newest
    )
    actual_df = delta_history(history_table.read(), calendar, [calendar.newest])
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast disabled and skew thresholds lowered for small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def create_skewed_roll(spark, num_rows=30_000):
    row_id = col("id")
    return spark.range(0, num_rows, 1, 8).select(
        lit(day(1)).alias("snapshot_date"),
        when(row_id % 3 == 0, "HOT").otherwise(row_id.cast("string")).alias("ncid"),
        lit(1).alias("county_id"),
        lit("01").alias("precinct_abbrv"),
        lit("A").alias("status_cd"),
        lit("U").alias("race_code"),
        sha2(row_id.cast("string"), 256).alias("res_street_address"),
    )


JOINS = {
    "two snapshots": lambda df: compute_snapshot_delta(df, df),
    "sparse": lambda df: join_sparse(df, df.select("ncid").distinct(), ["ncid"]),
    "group totals": lambda df: with_group_totals(df, ["ncid"], rows=F.count("*")),
}


@pytest.mark.parametrize("join", JOINS)
def test_skewed_join_key_is_split_across_tasks(as_if_large, join):
    joined_df = JOINS[join](create_skewed_roll(as_if_large))
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def create_multi_precinct_history(spark, ncid):
    """Return a history with one ncid in 2,000 precincts on each of two dates, and its calendar."""
    calendar = Calendar((day(1), day(2)))
    overrides = {
        "snapshot_date": explode(calendar.as_array()),
        "ncid": lit(ncid).cast("string"),
        "precinct_abbrv": col("res_street_address"),
    }
    return create_skewed_roll(spark, 2000).withColumns(overrides), calendar


def count_rows_per_task(df):
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return [count for _, count in partition_ids_df.groupBy("task").count().collect()]


def test_null_id_comparisons_are_distributed_across_tasks(as_if_large):
    as_if_large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = count_rows_per_task(
        compute_change_counts(*create_multi_precinct_history(as_if_large, None))
    )
    assert sum(counts) == 2000 and max(counts) < 200


def test_hot_key_transitions_are_distributed_across_tasks(as_if_large):
    timelines = Timelines.of(
        *create_multi_precinct_history(as_if_large, "HOT"), ["ncid", *LOCATION_KEY]
    )
    counts = count_rows_per_task(timelines.transitions(["ncid"], col("precinct_abbrv")))
    assert sum(counts) == 2000 * 1999 and max(counts) < 0.4 * sum(counts)


def test_small_batch_does_not_shuffle_full_first_seen_state(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    roll_df = create_skewed_roll(session)
    first_seen_df = materialize(
        find_first_seen_updates(roll_df.withColumn("snapshot_date", lit(day(2))), None)
    )
    updates_df = find_first_seen_updates(roll_df.where("ncid = '7'"), first_seen_df)
    assert re.search("BroadcastHashJoin LeftSemi", get_physical_plan(updates_df))
    assert collect_tuples(updates_df) == [(1, "7", day(1), day(2))]


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_drop_or_duplicate_published_rows(
    spark, awkward_dir, tmp_path
):
    history_df, calendar = load_history_with_calendar(spark, awkward_dir)
    work = WorkFolder(spark, str(tmp_path))
    refresh_changes(fail_first_task_attempt(history_df), work.changes)
    refresh_current(fail_first_task_attempt(history_df), work.current)
    assert to_multiset(work.changes.read().collect()) == to_multiset(
        delta_history(history_df, calendar).collect()
    )
    assert to_multiset(work.current.read().collect()) == to_multiset(
        build_current_roll(history_df).collect()
    )


def test_task_retries_leave_no_gaps_in_row_numbers(spark):
    ties_df = spark.range(0, 3000, 1, 4).select((col("id") % 3).alias("value"))
    numbered_df = add_row_numbers(fail_first_task_attempt(ties_df), [], ["value"])
    expected = [(index + 1, index // 1000) for index in range(3000)]
    assert sorted(collect_tuples(numbered_df, "position", "value")) == expected


def test_lost_shuffle_output_is_recomputed_into_same_partitions(spark):
    ties_df = spark.range(0, 3000, 1, 8).withColumn("street", lit("same"))
    partitioned_df = range_partition_and_sort(ties_df, [], ["street"]).select(
        "id", spark_partition_id()
    )
    rows_before = partitioned_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(partitioned_df.collect()) == to_multiset(rows_before)
    assert len({partition for _, partition in rows_before}) > 1


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()
