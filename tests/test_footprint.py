"""Tests for shuffle size, input record counts and peak execution memory."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, concat, lit, pmod, sha2, when, xxhash64

from rollbook.core.joins import materialize_sparse_join
from rollbook.core.scratch import materialize
from rollbook.models.propensity import train_propensity
from rollbook.operators import changes
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.feed import build_change_feed
from rollbook.operators.quality import profile_columns
from rollbook.plans.packed_history import compute_row_deltas
from rollbook.plans.refresh import change_table, get_current_table
from rollbook.sources.tables import Table
from rollbook.streaming.batches import run_available
from rollbook.streaming.snapshots import (
    find_first_seen_updates,
    maintain_changes,
    maintain_current,
)
from tests.support import (
    to_multiset,
    day,
    create_history_df,
    numbers,
    collect_tuples,
    make_voter,
)

NUM_VOTERS = 3000
NUM_MOVERS = 30
CALENDAR = Calendar(tuple(map(day, range(1, 5))))
NUM_ROWS = NUM_VOTERS * len(CALENDAR.dates)
ADDRESS_BYTES = 2048


@pytest.fixture
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def history_path(spark, tmp_path_factory):
    """Write synthetic voters with long mail addresses, one file per date. A few move on the last date."""
    path = str(tmp_path_factory.mktemp("wide"))
    id_col = col("id")
    address_chunks = (
        sha2(concat(lit(f"{n}:"), id_col), 512) for n in range(ADDRESS_BYTES // 128)
    )
    voter_columns = {
        "ncid": id_col.cast("string"),
        "mail_address": concat(*address_chunks),
    }
    for date in range(1, 5):
        df = spark.range(0, NUM_VOTERS, 1, 1).crossJoin(
            create_history_df(spark, [make_voter(None, date)])
        )
        precinct = when((id_col < NUM_MOVERS) & lit(date == 4), "02").otherwise("01")
        df = df.withColumns({**voter_columns, "precinct_abbrv": precinct}).drop("id")
        df.write.parquet(path, "append")
    return path


@pytest.fixture
def history(session, history_path):
    return session.read.parquet(history_path)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(context.statusStore().lastStageAttempt(stage_id))


def assert_shuffle_bytes_bounded(stages):
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < NUM_ROWS * ADDRESS_BYTES / 5
    )


def test_change_stream_shuffles_full_rows_only_for_changes(session, history, tmp_path):
    history_table = Table(
        session, f"{tmp_path}/history", partition_by=("snapshot_date",)
    )
    table = change_table(session, f"{tmp_path}/changes")
    input_dir = f"{tmp_path}/inbox"
    is_late = (col("snapshot_date") > day(1)) & (col("ncid") != "0")
    with stages_run(session) as stages:
        for batch_df in (history.where(~is_late), history.where(is_late)):
            batch_df.write.parquet(input_dir, "append")
            stream_df = session.readStream.schema(history.schema).parquet(input_dir)
            run_available(maintain_changes(stream_df, history_table, table))
    assert (
        collect_tuples(table.read(), "delta_date", "moved_precincts")
        == [(day(4), True)] * NUM_MOVERS
    )
    assert_shuffle_bytes_bounded(stages)


def count_input_records(stages):
    return sum(stage.inputRecords() for stage in stages)


def test_history_ingestion_scans_batch_once(session, history, tmp_path):
    history_table = Table(
        session, f"{tmp_path}/history", partition_by=("snapshot_date",)
    )
    table = change_table(session, f"{tmp_path}/changes")
    input_dir = f"{tmp_path}/inbox"
    filter_by_snapshot_date(history, day(1)).write.parquet(input_dir)
    stream_df = session.readStream.schema(history.schema).parquet(input_dir)
    with stages_run(session) as stages:
        run_available(maintain_changes(stream_df, history_table, table))
    assert history_table.completion().notes == {str(day(1)): NUM_VOTERS}
    assert NUM_VOTERS <= count_input_records(stages) < 2 * NUM_VOTERS


def count_current_update_input_records(batch_df, table, input_dir):
    batch_df.write.parquet(input_dir, "append")
    stream_df = table.spark.readStream.schema(batch_df.schema).parquet(input_dir)
    with stages_run(table.spark) as stages:
        run_available(maintain_current(stream_df, table))
    return count_input_records(stages)


def test_restarted_current_stream_prunes_older_dates_at_source(
    session, history, tmp_path
):
    table = get_current_table(session, f"{tmp_path}/current")
    input_dir = f"{tmp_path}/inbox"
    count_current_update_input_records(
        filter_by_snapshot_date(history, day(4)), table, input_dir
    )
    older_df = history.where(col("snapshot_date") < day(4))
    assert count_current_update_input_records(older_df, table, input_dir) == 0
    assert collect_tuples(table.read(), "snapshot_date") == [(day(4),)] * NUM_VOTERS


def test_sorting_latest_rows_does_not_rescan_backlog(session, history, tmp_path):
    table = get_current_table(session, f"{tmp_path}/current")
    input_dir = f"{tmp_path}/inbox"
    backlog_df = history.where(
        (col("snapshot_date") < day(4)) | (col("precinct_abbrv") == "02")
    )
    assert (
        count_current_update_input_records(backlog_df, table, input_dir)
        < 2.5 * backlog_df.count()
    )
    assert collect_tuples(table.read(), "snapshot_date") == [(day(4),)] * NUM_MOVERS


def test_sparse_join_matches_exactly_and_preserves_session_config(session):
    original_conf = session.conf.getAll
    df = numbers(session, 1, 2, 2, None)
    keys_df = numbers(session, 2, None).select(col("n").cast("long"))
    assert sorted(
        collect_tuples(materialize_sparse_join(df, keys_df, ["n"])), key=str
    ) == [(2,), (2,), (None,)]
    assert session.conf.getAll == original_conf


def test_precinct_diff_shuffles_full_rows_only_for_changes(session, history):
    with stages_run(session) as stages:
        actual = changes.compute_precinct_diff_history(history, CALENDAR).collect()
    assert sorted(int(row.ncid) for row in actual) == list(range(NUM_MOVERS))
    assert_shuffle_bytes_bounded(stages)


def assert_scan_does_not_buffer(stages):
    scans = [
        s
        for s in stages
        if s.inputRecords() == NUM_ROWS and s.shuffleWriteRecords() >= NUM_VOTERS
    ]
    assert [scan.peakExecutionMemory() for scan in scans] == [0]


def test_profiling_does_not_buffer_during_scan(session, history):
    with stages_run(session) as stages:
        profiles = profile_columns(history).collect()
    assert [row.distinct_count for row in profiles if row.column_name == "ncid"] == [
        NUM_VOTERS
    ] * 4
    assert_scan_does_not_buffer(stages)


def test_profiling_aggregates_categorical_columns_before_shuffle(session, history):
    def measure_shuffle_bytes(df):
        with stages_run(session) as stages:
            profile_columns(df).collect()
        return sum(stage.shuffleWriteBytes() for stage in stages)

    categorical_columns = (
        "county_id",
        "precinct_abbrv",
        "birth_year",
        "party_cd",
        "race_code",
        "zip_code",
    )
    ids_df = history.select("snapshot_date", "ncid")
    categorical_df = ids_df.withColumns(
        {name: pmod(xxhash64("ncid", lit(name)), 5) for name in categorical_columns}
    )
    assert measure_shuffle_bytes(categorical_df) < 1.2 * measure_shuffle_bytes(ids_df)


@pytest.mark.parametrize(("label", "positives"), [("lapsed", 0), ("moved", NUM_MOVERS)])
def test_training_does_not_buffer_during_scan(session, history, label, positives):
    with stages_run(session) as stages:
        quality = train_propensity(history, CALENDAR, label).quality
    assert (quality.cases, quality.positives) == (NUM_VOTERS, positives)
    assert_scan_does_not_buffer(stages)


def test_change_feed_shuffles_full_rows_only_for_updates(session, history):
    with stages_run(session) as stages:
        actual = collect_tuples(
            build_change_feed(history, CALENDAR), "action", "changed_columns"
        )
    assert actual == [("update", "precinct_abbrv")] * NUM_MOVERS
    assert_shuffle_bytes_bounded(stages)


def test_row_deltas_do_not_buffer_during_scan(session, history):
    with stages_run(session) as stages:
        assert (
            compute_row_deltas(history, CALENDAR).count() == NUM_VOTERS + 2 * NUM_MOVERS
        )
    assert_scan_does_not_buffer(stages)


def test_first_seen_updates_do_not_buffer_join_and_aggregation_in_same_task(
    session, history
):
    # Use sort-merge joins because Spark includes their memory in a task's peak execution memory.
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    cohort = col("ncid").cast("int") % 4
    snapshots = (
        filter_by_snapshot_date(history, day(date)).where(cohort < date)
        for date in (1, 2, 3)
    )
    first_df, second_df, third_df = (
        find_first_seen_updates(df, None) for df in snapshots
    )
    existing_df = materialize(first_df.union(second_df).union(third_df))
    with stages_run(session) as stages:
        actual = find_first_seen_updates(
            history.where(col("snapshot_date") >= day(2)), existing_df
        ).collect()
    replaced_dates = {2: day(3), 3: None}
    expected = [
        (1, str(n), day(2), replaced_dates[n % 4])
        for n in range(NUM_VOTERS)
        if n % 4 in replaced_dates
    ]
    assert to_multiset(actual) == to_multiset(expected)
    # Each sort or hash table in a task allocates at least one memory page.
    page_bytes = (
        session._jvm.org.apache.spark.SparkEnv.get().memoryManager().pageSizeBytes()
    )
    assert (
        max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)
        < 3 * page_bytes
    )
