"""Tests for jobs that maintain stored tables other than the two published tables."""

from itertools import permutations

import pyarrow.parquet as pq
import pytest

from rollbook.plans.catalog import refresh_catalog
from rollbook.plans.compaction import compact_changes
from rollbook.plans.master import merge_records, read_master, upsert_master
from rollbook.plans.merge import merge_roll, read_roll
from rollbook.plans.packed_history import pack_history, restore_snapshot
from rollbook.plans.quarantine import get_quarantine_table, validate_and_quarantine
from rollbook.plans.refresh import change_table, refresh_changes
from rollbook.sources.buckets import read_buckets
from rollbook.sources.datasets import load_history
from rollbook.sources.tables import Table
from tests.awkward import DATES
from tests.support import (
    to_multiset,
    day,
    get_file_mtimes,
    create_history_df,
    get_physical_plan,
    collect_tuples,
    make_voter,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path))


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    table = change_table(spark, str(tmp_path_factory.mktemp("changes")))
    refresh_changes(load_history(spark, awkward_dir), table)
    return table


@pytest.mark.parametrize("rows_per_file", [1, 25, 10**6])
def test_compaction_preserves_rows_in_fewer_sorted_files(
    spark, published, tmp_path, rows_per_file
):
    summary = compact_changes(published, str(tmp_path), rows_per_file).collect()
    rows = published.read().collect()
    assert to_multiset(
        change_table(spark, str(tmp_path), compact=True).read().collect()
    ) == to_multiset(rows)
    assert {entry.delta_date for entry in summary} == {row.delta_date for row in rows}
    for date, row_count, precinct_count, files_after in summary:
        precinct_keys = [
            (row.county_id, row.precinct_abbrv)
            for row in rows
            if row.delta_date == date
        ]
        paths = list(tmp_path.glob(f"*/delta_date={date}/*.parquet"))
        assert (row_count, precinct_count, files_after) == (
            len(precinct_keys),
            len(set(precinct_keys)),
            len(paths),
        )
        assert files_after < max(precinct_count, 2)
        for path in paths:
            arrow_table = pq.ParquetFile(path).read(
                ["county_id", "precinct_abbrv", "street_name"]
            )
            sort_keys = [
                [(v is None, v) for v in row.values()]
                for row in arrow_table.to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)


def test_refresh_resumes_from_compacted_table(spark, published, awkward_dir, tmp_path):
    compact_changes(published, str(tmp_path))
    compacted_table = change_table(spark, str(tmp_path), compact=True)
    assert refresh_changes(load_history(spark, awkward_dir), compacted_table) == []


def test_compaction_that_loses_rows_is_not_published(published, table, monkeypatch):
    original_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda self, df: original_write(self, df.where("county_id = 1"))
    )
    with pytest.raises(RuntimeError, match="rows per date"):
        compact_changes(published, table.root)
    assert not table.exists()


def test_merge_applies_each_action_and_is_idempotent(spark, table):
    def create_roll_df(*rows):
        return create_history_df(spark, rows).drop("snapshot_date")

    merge_roll(
        table,
        create_roll_df(
            make_voter("keep"),
            make_voter("edit"),
            make_voter("copy"),
            make_voter("gone"),
            make_voter(None),
        ),
    )
    source_df = create_roll_df(
        make_voter("keep"),
        make_voter("edit", party_cd=" "),
        *[make_voter("copy")] * 2,
        make_voter("new"),
        make_voter(None, county=2),
    )
    assert to_multiset(merge_roll(table, source_df).collect()) == to_multiset(
        [
            ("keep", "keep", 1, 1),
            ("edit", "update", 1, 1),
            ("copy", "update", 1, 2),
            ("gone", "delete", 1, 0),
            ("new", "insert", 0, 1),
            (None, "update", 1, 1),
        ]
    )
    assert to_multiset(read_roll(table).collect()) == to_multiset(source_df.collect())
    assert ("keep",) not in collect_tuples(table.read(["revision-1"]), "ncid")
    mtimes_before = get_file_mtimes(table.root)
    assert {row.action for row in merge_roll(table, source_df).collect()} == {"keep"}
    assert get_file_mtimes(table.root) == mtimes_before


def test_merge_compacts_revisions_when_limit_is_exceeded(spark, table, monkeypatch):
    monkeypatch.setattr("rollbook.plans.merge.MOST_REVISIONS", 3)
    for merge_index, party in enumerate(["A", "B", None, "A", "C"]):
        rows = [
            make_voter("stays"),
            *[make_voter("V", party_cd=party), make_voter(None)] * bool(party),
        ]
        merge_roll(table, roll_df := create_history_df(spark, rows))
        assert to_multiset(read_roll(table).collect()) == to_multiset(roll_df.collect())
        assert len(table.completion().parts) == merge_index % 4 + 1
    assert table.unused_folders() == []


def test_upsert_avoids_master_shuffle_and_removes_old_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "the master's földer"))
    for snapshot_day in (1, 2):
        upsert_master(
            table,
            create_history_df(
                spark,
                [make_voter(f"V{n * snapshot_day}", snapshot_day) for n in range(99)],
            ),
        )
    assert table.unused_folders() == []
    completion = table.completion()
    ((num_buckets, folder),) = completion.parts.items()
    master_df = read_buckets(
        spark, f"{table.root}/{folder}", completion.schema, "ncid", int(num_buckets)
    )
    assert len(master_df.inputFiles()) == int(num_buckets)
    assert (
        get_physical_plan(merge_records(master_df, table.read())).count(") Exchange")
        == 1
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("order", list(permutations([1, 2, 3]))[::2])
def test_master_is_independent_of_ingestion_order(spark, table, order):
    snapshots = {
        1: [make_voter("V", 1, county=1), make_voter("gone", 1)],
        2: [make_voter("V", 2, county=None), make_voter("V", 2, county=5)],
        3: [make_voter(None, 3)],
    }
    for snapshot_day in order:
        assert upsert_master(table, create_history_df(spark, snapshots[snapshot_day]))
    mtimes_before = get_file_mtimes(table.root)
    assert not upsert_master(table, create_history_df(spark, snapshots[1]))
    assert get_file_mtimes(table.root) == mtimes_before
    columns = (
        "ncid",
        "first_seen",
        "last_seen",
        "snapshots_seen",
        "on_roll",
        "county_id",
    )
    assert sorted(collect_tuples(read_master(table), *columns)) == [
        ("V", day(1), day(2), 2, False, 5),
        ("gone", day(1), day(1), 1, False, 1),
    ]


def test_catalog_detects_duplicate_snapshots_and_fingerprints_each_once(spark, table):
    ids_by_day = {1: ["a", "b"], 2: ["a", "b", "b"], 4: ["a", "B"], 7: ["b", "a"]}
    history = create_history_df(
        spark,
        [
            make_voter(ncid, snapshot_day)
            for snapshot_day, ids in ids_by_day.items()
            for ncid in ids
        ],
    )
    later_snapshots_df = history.where("day(snapshot_date) > 1")
    assert refresh_catalog(later_snapshots_df, table) == [day(2), day(4), day(7)]
    assert refresh_catalog(history.repartition(3), table) == [day(1)]
    assert refresh_catalog(history, table) == []
    assert sorted(collect_tuples(table.read().drop("fingerprint"))) == [
        (day(1), None, 2, day(1)),
        (day(2), day(1), 3, day(2)),
        (day(4), day(2), 2, day(4)),
        (day(7), day(4), 2, day(1)),
    ]


def test_catalog_detects_corrections_and_skips_unchanged_versions(spark, table):
    original_df, corrected_df = (
        create_history_df(spark, [make_voter("a", 1), make_voter(ncid, 2)])
        for ncid in "ab"
    )
    refresh_catalog(original_df, table)
    assert refresh_catalog(corrected_df, table) == [day(2)]
    assert sorted(collect_tuples(table.read(), "first_published")) == [
        (day(1),),
        (day(2),),
    ]
    refresh_catalog(corrected_df, table, {day(1): "x", day(2): "y"})
    assert refresh_catalog(original_df, table, {day(1): "z", day(2): "y"}) == [day(1)]
    assert sorted(collect_tuples(table.read(), "first_published")) == [
        (day(1),),
        (day(2),),
    ]


def test_packed_history_restores_every_snapshot(spark, awkward_dir, tmp_path):
    history = load_history(spark, awkward_dir)
    packed_table = pack_history(history, str(tmp_path))
    assert (
        str(DATES[2])
        in packed_table.completion().notes.keys()
        - packed_table.completion().parts.keys()
    )
    rows = history.collect()
    for date in DATES:
        expected = [row for row in rows if row.snapshot_date == date]
        assert to_multiset(
            restore_snapshot(Table(spark, str(tmp_path)), date).collect()
        ) == to_multiset(expected)
    with pytest.raises(ValueError, match="no snapshot"):
        restore_snapshot(packed_table, day(7))


def test_packed_history_with_missing_delta_is_not_published(spark, table, monkeypatch):
    original_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda self, df: original_write(self, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="does not restore"):
        pack_history(
            create_history_df(spark, [make_voter("a", 1), make_voter("b", 2)]),
            table.root,
        )
    assert not table.exists()


def test_quarantine_stores_invalid_rows_with_validation_outcome(spark, tmp_path):
    invalid_rows = [
        make_voter("no_precinct", precinct=None),
        make_voter("no_county", county=None),
        make_voter("blank_precinct", precinct="  "),
        make_voter("bad_race", race_code="w"),
    ]
    quarantine = get_quarantine_table(spark, str(tmp_path))
    validate_and_quarantine(
        create_history_df(
            spark, [*invalid_rows, make_voter("ok"), make_voter("lapsed", status="I")]
        ),
        quarantine,
    )
    assert to_multiset(
        collect_tuples(quarantine.read(), "ncid", "outcome")
    ) == to_multiset((r["ncid"], r["ncid"]) for r in invalid_rows)
