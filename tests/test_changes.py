from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from rollbook.core.rows import create_literal_df
from rollbook.operators import changes, snapshots
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.feed import build_change_feed
from rollbook.schema import CHANGE_FLAGS, LOCATION_KEY
from rollbook.sources.datasets import load_history
from tests.support import (
    to_multiset,
    day,
    create_history_df,
    collect_tuples,
    make_voter,
)

# Each case holds the old and new (county, precinct, status), the expected change flag, and whether
# the standalone diff reports it. A flag of "" means an unflagged change row; None means no row.
CASES = {
    "unchanged": ((1, "01", "A"), (1, "01", "A"), None, False),
    "first registration": (None, (1, "01", "A"), "new_registration", True),
    "precinct move": ((1, "01", "A"), (1, "02", "A"), "moved_precincts", True),
    "leading zero": ((1, "01", "A"), (1, "1", "A"), "moved_precincts", True),
    "county and precinct move": (
        (1, "01", "A"),
        (2, "02", "A"),
        "moved_counties",
        True,
    ),
    "county move, same code": ((1, "01", "A"), (2, "01", "A"), "moved_counties", False),
    "reactivated": ((1, "01", "I"), (1, "01", "A"), "new_registration", False),
    "lapsed while moving": ((1, "01", "A"), (1, "02", "I"), None, False),
    "removed": ((1, "01", "A"), None, None, False),
    "precinct assigned": ((1, None, "A"), (1, "01", "A"), "new_registration", False),
    "precinct lost": ((1, "01", "A"), (1, None, "A"), None, False),
    "new without a precinct": (None, (1, None, "A"), None, True),
    "precinct turns blank": ((1, "01", "A"), (1, " ", "A"), "moved_precincts", True),
    "null county, same precinct": ((None, "01", "A"), (1, "01", "A"), None, False),
    "null county, other precinct": ((None, "01", "A"), (1, "02", "A"), "", True),
}


@pytest.fixture(scope="module")
def new_and_old(spark):
    def build_snapshot(index):
        rows = [
            make_voter(name, index + 1, *case[index])
            for name, case in CASES.items()
            if case[index]
        ]
        return create_history_df(spark, rows)

    return build_snapshot(1), build_snapshot(0)


def get_change_flag(row):
    return "".join(flag for flag in CHANGE_FLAGS if row[flag])


def count_changes(spark, rows):
    history_df = create_history_df(spark, rows)
    change_rows = changes.delta_history(history_df, Calendar.of(history_df)).collect()
    return Counter(
        (row.delta_date.day, row.ncid, get_change_flag(row)) for row in change_rows
    )


def test_snapshot_delta_cases(new_and_old):
    actual = [
        (row.ncid, get_change_flag(row))
        for row in changes.compute_snapshot_delta(*new_and_old).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (name, case[2]) for name, case in CASES.items() if case[2] is not None
    )


def test_precinct_diff_cases(new_and_old):
    diff_df = changes.precinct_diff(*new_and_old)
    assert diff_df.columns == new_and_old[0].columns
    assert to_multiset(collect_tuples(diff_df, "ncid")) == to_multiset(
        (name,) for name, case in CASES.items() if case[3]
    )


def test_null_id_is_new_registration_in_every_delta(spark):
    actual = count_changes(
        spark, [make_voter(None, day_number) for day_number in (1, 2, 3)]
    )
    assert actual == {
        (2, None, "new_registration"): 1,
        (3, None, "new_registration"): 1,
    }


def test_duplicate_join_keys_multiply_change_rows(spark):
    old_rows = [make_voter("V", 1, precinct=code) for code in ("01", "02", "02", "03")]
    assert count_changes(spark, old_rows + [make_voter("V", 2)] * 2) == {
        (2, "V", "moved_precincts"): 6
    }


def test_snapshot_without_eligible_rows_is_baseline_for_next_delta(spark):
    rows = [make_voter("V", 1), make_voter("other", 2, status="I"), make_voter("V", 3)]
    assert count_changes(spark, rows) == {(3, "V", "new_registration"): 1}


def test_delta_history_equals_union_of_pairwise_deltas(spark, awkward_dir):
    history_df = load_history(spark, awkward_dir)
    calendar = Calendar.of(history_df)
    expected = [
        row
        for old, new in zip(calendar.dates[:3], calendar.dates[1:4], strict=True)
        for row in changes.compute_snapshot_delta(
            filter_by_snapshot_date(history_df, new),
            filter_by_snapshot_date(history_df, old),
        ).collect()
    ]
    actual_df = changes.delta_history(history_df, calendar, calendar.dates[:4])
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_change_counts_match_aggregated_change_rows(spark, awkward_dir):
    history_df = load_history(spark, awkward_dir)
    calendar = Calendar.of(history_df)
    group_columns = ["delta_date", "ncid", *LOCATION_KEY, *CHANGE_FLAGS]
    expected_df = (
        changes.delta_history(history_df, calendar).groupBy(*group_columns).count()
    )
    counts_df = changes.compute_change_counts(history_df, calendar)
    assert to_multiset(
        collect_tuples(counts_df, *group_columns, "freq")
    ) == to_multiset(expected_df.collect())


def test_change_counts_avoid_join_explosion_on_skewed_id(spark):
    num_precincts = 100_000
    history_df = create_history_df(
        spark, [make_voter("V", 1), make_voter("V", 2)]
    ).withColumn(
        "precinct_abbrv",
        explode(sequence(lit(1), lit(num_precincts)).cast("array<string>")),
    )
    counts_df = changes.compute_change_counts(history_df, Calendar((day(1), day(2))))
    assert counts_df.agg(F.sum("freq")).first()[0] == num_precincts * (
        num_precincts - 1
    )


def test_change_detection_supports_custom_keys_and_levels(spark):
    schema = "id int, state string, city string, ward string"
    old_df = create_literal_df(spark, [(n, "s", "c", "w") for n in range(4)], schema)
    new_df = create_literal_df(
        spark,
        [
            (0, "s", "c", "w"),
            (1, "S", "c", "W"),
            (2, "s", "C", "W"),
            (3, "s", "c", "W"),
        ],
        schema,
    )
    flags = {"state": "left_state", "city": "left_city", "ward": "left_ward"}
    classified_df = changes.classify_changes(
        changes.changed_rows(new_df, old_df, ["id"], list(flags)), flags
    )
    assert sorted(collect_tuples(classified_df, "id", *flags.values())) == [
        (1, True, False, False),
        (2, False, True, False),
        (3, False, False, True),
    ]


def test_drop_unchanged_removes_only_consecutive_duplicate_snapshots(spark):
    ids_by_day = {1: "ab", 2: "ba", 3: "abb", 4: "ab"}
    history_df = create_history_df(
        spark,
        [
            make_voter(ncid, day_number)
            for day_number, ids in ids_by_day.items()
            for ncid in ids
        ],
    )
    row_counts = Counter(
        row.snapshot_date.day for row in snapshots.drop_unchanged(history_df).collect()
    )
    assert row_counts == {1: 2, 3: 3, 4: 2}


def test_change_feed_ignores_values_swapped_between_rows_with_same_id(spark):
    old_rows = [
        make_voter("V", 1, county=1, party_cd="X"),
        make_voter("V", 1, county=2, party_cd="Y"),
    ]
    new_rows = [
        make_voter("V", 2, county=1, party_cd="Y"),
        make_voter("V", 2, county=2, party_cd="X"),
    ]
    history_df = create_history_df(spark, old_rows + new_rows)
    assert build_change_feed(history_df, Calendar.of(history_df)).collect() == []
