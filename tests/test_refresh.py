from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from rollbook.operators.calendar import Calendar
from rollbook.operators.changes import delta_history
from rollbook.operators.snapshots import compute_file_versions
from rollbook.plans.refresh import (
    RefreshReport,
    WorkFolder,
    get_completed_pairs,
    refresh,
    refresh_changes,
    refresh_current,
    refresh_restaged,
)
from rollbook.schema import STANDARD_COLUMNS
from rollbook.sources.tables import Table
from tests.support import (
    to_multiset,
    day,
    write_download,
    get_file_mtimes,
    create_history_df,
    format_roll_text,
    collect_tuples,
    make_voter,
    zip_text,
    zstd,
)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work földer")


@pytest.fixture
def work(spark, work_dir):
    return WorkFolder(spark, work_dir)


class SimulatedInterruption(Exception):
    pass


def stop(*_):
    raise SimulatedInterruption


def create_moving_voter_history(spark, *days):
    """Create a history for one voter whose precinct changes on each snapshot date."""
    return create_history_df(
        spark, [make_voter("V", day_num, precinct=f"P{day_num}") for day_num in days]
    )


def archive(*ncids, names=STANDARD_COLUMNS):
    return zip_text(
        format_roll_text([make_voter(ncid, ward_no="07") for ncid in ncids], names)
    )


def assert_equals_full_rebuild(table, history_df):
    assert to_multiset(table.read().collect()) == to_multiset(
        delta_history(history_df, Calendar.of(history_df)).collect()
    )


def test_incremental_refresh_computes_only_missing_dates(spark, work):
    assert refresh_changes(create_moving_voter_history(spark, 1, 2), work.changes) == [
        day(2)
    ]
    mtimes_before = get_file_mtimes(work.changes.root)
    assert refresh_changes(create_moving_voter_history(spark, 1, 2), work.changes) == []
    assert get_file_mtimes(work.changes.root) == mtimes_before
    assert refresh_changes(
        create_moving_voter_history(spark, 1, 2, 3), work.changes
    ) == [day(3)]
    assert mtimes_before.items() <= get_file_mtimes(work.changes.root).items()
    assert_equals_full_rebuild(
        work.changes, create_moving_voter_history(spark, 1, 2, 3)
    )


def test_date_without_changes_is_marked_complete(spark, work):
    history_df = create_history_df(spark, [make_voter("V", 1), make_voter("V", 2)])
    assert refresh_changes(history_df, work.changes) == [day(2)]
    assert refresh_changes(history_df, work.changes) == []
    assert work.changes.read().collect() == []


def test_late_arriving_snapshot_recomputes_next_date(spark, work):
    rows = [
        make_voter("V", 1),
        make_voter("V", 3, precinct="02"),
        make_voter("V", 4, precinct="03"),
    ]
    refresh_changes(create_history_df(spark, rows), work.changes)
    history_df = create_history_df(spark, [*rows, make_voter("V", 2, precinct="02")])
    assert refresh_changes(history_df, work.changes) == [day(2), day(3)]
    assert get_completed_pairs(work.changes) == [
        (day(1), day(2)),
        (day(2), day(3)),
        (day(3), day(4)),
    ]
    assert sorted(collect_tuples(work.changes.read(), "delta_date")) == [
        (day(2),),
        (day(4),),
    ]


def test_late_arriving_row_retracts_new_registration(spark, work):
    rows = [make_voter("V", 1), make_voter("V", 2), make_voter("late", 2)]
    refresh_changes(create_history_df(spark, rows), work.changes)
    assert refresh_changes(
        create_history_df(spark, [*rows, make_voter("late", 1)]), work.changes
    ) == [day(2)]
    assert work.changes.read().collect() == []


@pytest.mark.parametrize("job", [refresh_changes, refresh_current])
def test_refresh_interrupted_before_commit_is_recomputed(
    spark, work, monkeypatch, start_new_run, job
):
    table = work.changes if job is refresh_changes else work.current
    job(create_moving_voter_history(spark, 1, 2), table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Table, "complete", stop)
        job(create_moving_voter_history(spark, 1, 2, 3), table)
    assert collect_tuples(table.read(), "precinct_abbrv") == [("P2",)]
    (orphan_dir,) = table.unused_folders()

    start_new_run()
    assert job(create_moving_voter_history(spark, 1, 2, 3), table)
    assert collect_tuples(table.read(), "precinct_abbrv").count(("P3",)) == 1
    assert orphan_dir in table.unused_folders()


@pytest.mark.parametrize("job", [refresh_changes, refresh_current])
def test_writer_cleans_up_own_uncommitted_and_replaced_files(
    spark, work, monkeypatch, job
):
    table = work.changes if job is refresh_changes else work.current
    job(create_moving_voter_history(spark, 1, 2, 4), table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Table, "complete", stop)
        job(create_moving_voter_history(spark, 1, 2, 3, 4, 5), table)
    job(create_moving_voter_history(spark, 1, 2, 3, 4, 5), table)

    expected = ["P2", "P3", "P4", "P5"] if job is refresh_changes else ["P5"]
    partition_dirs = [path.parent.name for path in Path(table.root).rglob("*.parquet")]
    assert sorted(partition_dirs) == [f"precinct_abbrv={code}" for code in expected]
    assert sorted(row.precinct_abbrv for row in table.read().collect()) == expected
    assert table.unused_folders() == []


def test_interrupted_backfill_keeps_committed_batches(spark, work, monkeypatch):
    history_df = create_moving_voter_history(spark, 1, 2, 3, 4)
    original_complete = Table.complete

    def fail_second_commit(table, base_commit, *args):
        return (
            stop()
            if base_commit.version == 1
            else original_complete(table, base_commit, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Table, "complete", fail_second_commit)
        refresh_changes(history_df, work.changes, dates_per_step=2)
    assert refresh_changes(history_df, work.changes, dates_per_step=2) == [day(4)]
    assert_equals_full_rebuild(work.changes, history_df)


def test_changes_are_retained_after_source_snapshots_expire(spark, work):
    refresh_changes(create_moving_voter_history(spark, 1, 2, 3), work.changes)
    assert refresh_changes(
        create_moving_voter_history(spark, 3, 4), work.changes, expired_before=day(3)
    ) == [day(4)]
    assert (
        refresh_changes(
            create_moving_voter_history(spark), work.changes, expired_before=day(5)
        )
        == []
    )
    assert_equals_full_rebuild(
        work.changes, create_moving_voter_history(spark, 1, 2, 3, 4)
    )


def test_detects_correction_with_unchanged_row_count(spark, work):
    for precinct in ("01", "02"):
        history_df = create_history_df(
            spark, [make_voter("V", 1), make_voter("V", 2, precinct=precinct)]
        )
        assert refresh_changes(history_df, work.changes) == [day(2)]
        assert refresh_current(history_df, work.current)
    for table in (work.changes, work.current):
        assert collect_tuples(table.read(), "precinct_abbrv") == [("02",)]


def test_file_versions_detect_correction_without_reading_data_columns(
    spark, work, tmp_path
):
    def write_and_refresh(*rows):
        for row in rows:
            path = tmp_path / f"{row['snapshot_date']}.parquet"
            pq.write_table(create_history_df(spark, [row]).toArrow(), path)
        history_df = spark.read.parquet(f"{tmp_path}/*.parquet")
        unreadable_df = history_df.withColumn(
            "ncid", raise_error("read").cast("string")
        )
        return refresh_changes(
            history_df, work.changes, compute_file_versions(unreadable_df)
        )

    assert write_and_refresh(
        make_voter("V", 1), make_voter("V", 2), make_voter("V", 3)
    ) == [day(2), day(3)]
    assert write_and_refresh() == []
    assert write_and_refresh(make_voter("V", 3, precinct="02")) == [day(3)]
    assert collect_tuples(work.changes.read(), "delta_date", "precinct_abbrv") == [
        (day(3), "02")
    ]


def test_deleting_snapshot_removes_its_changes(spark, work):
    refresh_changes(create_moving_voter_history(spark, 1, 2, 3), work.changes)
    assert refresh_changes(create_moving_voter_history(spark, 1, 2), work.changes) == []
    assert_equals_full_rebuild(work.changes, create_moving_voter_history(spark, 1, 2))


def test_task_failure_during_refresh_leaves_table_unchanged(spark, work):
    refresh_current(create_moving_voter_history(spark, 1), work.current)
    failing_df = create_moving_voter_history(spark, 1, 2).withColumn(
        "zip_code", raise_error("stop").cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        refresh_current(failing_df, work.current, {day(1): 1, day(2): 1})
    assert collect_tuples(work.current.read(), "precinct_abbrv") == [("P1",)]


def test_refresh_current_drops_stale_precincts_and_skips_unchanged_input(spark, work):
    assert refresh_current(create_moving_voter_history(spark, 1), work.current)
    assert refresh_current(create_moving_voter_history(spark, 1, 2), work.current)
    assert collect_tuples(work.current.read(), "precinct_abbrv") == [("P2",)]
    mtimes_before = get_file_mtimes(work.current.root)
    assert not refresh_current(create_moving_voter_history(spark, 1, 2), work.current)
    assert get_file_mtimes(work.current.root) == mtimes_before


def test_output_tables_are_partitioned_and_sorted_by_street(spark, work, tmp_path):
    addresses = [
        None,
        "REMOVED",
        *(f"1 {number * 37 % 100} ST  " for number in range(60)),
    ]
    rows = [
        make_voter(f"V{n}", 2, res_street_address=address)
        for n, address in enumerate(addresses)
    ]
    history_df = create_history_df(spark, [make_voter("first", 1), *rows])
    refresh_changes(history_df, work.changes)
    refresh_current(history_df, work.current)
    for pattern in ("changes/*/delta_date=2024-01-02", "current/*"):
        paths = sorted(
            tmp_path.glob(f"*/{pattern}/county_id=1/precinct_abbrv=01/*.parquet")
        )
        streets = [
            s
            for path in paths
            for s in pq.ParquetFile(path).read()["street_name"].to_pylist()
        ]
        assert streets == [*sorted(streets[: len(rows) - 1]), None]


def test_refresh_ingests_only_new_dated_versions_and_is_idempotent(
    spark, work, work_dir
):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "A\n", archive("unchanged"))
    write_download(work_dir, day(3), None, archive("no etag"))
    write_download(
        work_dir,
        day(4),
        "B",
        archive("a"),
        archive("b", names=["ward_no", *STANDARD_COLUMNS]),
    )
    write_download(work_dir, day(5), "no archive")
    write_download(work_dir, day(6), "A", archive("a", "c"))
    write_download(work_dir, "2024-02-30", "C", archive("no date"))

    assert refresh(spark, work_dir) == RefreshReport(4, [], [day(4), day(6)], True)
    changes = collect_tuples(work.changes.read(), "delta_date", "ncid", "ward_no")
    assert sorted(changes) == [(day(4), "b", "07"), (day(6), "c", None)]
    assert sorted(collect_tuples(work.current.read(), "ncid")) == [("a",), ("c",)]

    mtimes_before = get_file_mtimes(work_dir)
    assert refresh(spark, work_dir) == RefreshReport(0, [], [], False)
    assert get_file_mtimes(work_dir) == mtimes_before


def test_snapshot_is_held_back_until_rejected_archive_is_fixed(spark, work, work_dir):
    write_download(work_dir, day(1), "A", archive("a", "b"))
    write_download(work_dir, day(2), "B", archive("a"), b"")
    assert refresh(spark, work_dir) == RefreshReport(3, [day(2)], [], True)
    assert work.changes.read().collect() == []
    assert Calendar.of(work.history()).dates == (day(1),)
    assert refresh(spark, work_dir) == RefreshReport(0, [day(2)], [], False)

    with open(f"{work.downloads}/{day(2)}/volume 2.zip", "wb") as file:
        file.write(archive("b", "c"))
    assert refresh(spark, work_dir) == RefreshReport(1, [], [day(2)], True)
    assert collect_tuples(work.changes.read(), "ncid") == [("c",)]


def test_staged_snapshot_is_retained_after_download_is_deleted(spark, work, work_dir):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "B", archive("a", "b"))
    refresh(spark, work_dir)
    for path in Path(work.downloads).glob("*/*"):
        path.unlink()
    write_download(work_dir, day(3), "C", archive("b", "c"))
    assert refresh(spark, work_dir) == RefreshReport(1, [], [day(3)], True)
    assert sorted(collect_tuples(work.changes.read(), "ncid")) == [("b",), ("c",)]


def test_backfilled_download_supersedes_later_date_with_same_etag(
    spark, work, work_dir
):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(3), "B", archive("b"))
    refresh(spark, work_dir)
    write_download(work_dir, day(2), "B", archive("b"))
    assert refresh(spark, work_dir) == RefreshReport(1, [], [day(2)], True)
    assert collect_tuples(work.changes.read(), "delta_date", "ncid") == [(day(2), "b")]


def test_missing_work_dir_raises_without_creating_tables(spark, work_dir):
    with pytest.raises(FileNotFoundError, match="downloads"):
        refresh(spark, work_dir)
    assert not Path(work_dir).exists()


def test_header_only_snapshot_empties_current_roll(spark, work, work_dir):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "B", archive())
    assert refresh(spark, work_dir) == RefreshReport(2, [], [day(2)], True)
    assert work.current.read().collect() == []


def test_load_interrupted_before_ledger_commit_does_not_duplicate_rows(
    spark, work, work_dir, monkeypatch
):
    write_download(work_dir, day(1), "A", archive("a"))
    original_complete = Table.complete

    def fail_ledger_commit(table, *args):
        return (
            stop() if table == work.staging.entries else original_complete(table, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Table, "complete", fail_ledger_commit)
        refresh(spark, work_dir)
    refresh(spark, work_dir)
    assert collect_tuples(work.staging.rows.read(), "ncid") == [("a",)]


def read_published_ids(work):
    return [
        sorted(row.ncid for row in t.read().collect())
        for t in (work.changes, work.current)
    ]


def test_holding_back_published_first_snapshot_invalidates_next_delta(
    spark, work, work_dir
):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "B", archive("a", "b"))
    refresh(spark, work_dir)
    Path(f"{work.downloads}/{day(1)}/late.zip").write_bytes(b"")
    assert refresh(spark, work_dir) == RefreshReport(1, [day(1)], [], False)
    assert read_published_ids(work) == [[], ["a", "b"]]


@pytest.mark.parametrize("stops_once", [False, True])
def test_redelivered_archive_replaces_its_rows(
    spark, work, work_dir, monkeypatch, stops_once
):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "B", archive("wrong"), archive("a", "b"))
    refresh(spark, work_dir)
    write_download(work_dir, day(2), "C", archive("right"))
    if stops_once:
        with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
            patch.setattr(Table, "put", stop)
            refresh(spark, work_dir)
    assert refresh(spark, work_dir) == RefreshReport(1, [], [day(2)], True)
    assert read_published_ids(work) == [["b", "right"], ["a", "b", "right"]]


def test_refresh_reconciles_deleted_and_renamed_archives(spark, work, work_dir):
    write_download(work_dir, day(1), "A", archive("a"))
    write_download(work_dir, day(2), "B", archive("a"), archive("b"), b"")
    assert refresh(spark, work_dir).held_back == [day(2)]
    download_dir = Path(f"{work.downloads}/{day(2)}")
    (download_dir / "volume 3.zip").unlink()
    (download_dir / "volume 2.zip").rename(download_dir / "renamed.zip")
    assert refresh(spark, work_dir) == RefreshReport(1, [], [day(2)], True)
    assert read_published_ids(work) == [["b"], ["a", "b"]]
    assert refresh(spark, work_dir) == RefreshReport(0, [], [], False)


def test_restaged_rolls_are_published_with_inferred_types(spark, work, work_dir):
    def restage(day_num, ward_no, *other_files):
        row = make_voter(
            f"V{day_num}", ward_no=ward_no, poll_miles="1.5", zip_code="12345"
        )
        text = format_roll_text([row], [*STANDARD_COLUMNS, "ward_no", "poll_miles"])
        write_download(work_dir, day(day_num), None)
        for index, content in enumerate((zstd(text), *other_files)):
            Path(f"{work.downloads}/{day(day_num)}/{index}.txt.zst").write_bytes(
                content
            )

    def read_sorted_rows(table):
        return sorted(
            collect_tuples(table.read(), "ncid", "ward_no", "poll_miles", "zip_code")
        )

    restage(2, "7")
    restage(3, "8", b"not zstd")
    restage(4, "9")
    assert refresh_restaged(spark, work_dir) == RefreshReport(
        4, [], [day(3), day(4)], True
    )
    assert read_sorted_rows(work.changes) == [
        ("V3", 8, 1.5, "12345"),
        ("V4", 9, 1.5, "12345"),
    ]
    assert work.staging.ledger().where("outcome = 'rejected'").first().reason
    assert refresh_restaged(spark, work_dir) == RefreshReport(0, [], [], False)

    # A leading zero widens the column to string for all change dates, but not in the current table.
    restage(1, "07")
    assert refresh_restaged(spark, work_dir).changes_computed == [
        day(2),
        day(3),
        day(4),
    ]
    assert [row[1] for row in read_sorted_rows(work.changes)] == ["7", "8", "9"]
    assert read_sorted_rows(work.current) == [("V4", 9, 1.5, "12345")]
