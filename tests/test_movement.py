"""Tests for movement operators against hand-computed results on a small synthetic history."""

import pytest

from rollbook.models.propensity import build_voter_examples
from rollbook.operators import boundaries, movement, newcomers
from rollbook.operators.calendar import Calendar
from tests.support import create_history_df, collect_tuples, make_voter

# Each voter's record on days 1 to 4, encoded as status, county, precinct and house number.
# "-" means no record for that day, and "?" means a null precinct.
LISTINGS = {
    "settled": "A1x1 A1x1 A1x1 A1x1",
    "next door": "A1x1 A1x1 A1x2 A1x2",
    "there and back": "A1x1 A2x5 A1x1 A1x1",
    "recoded": "A1x1 A1x1 A1y1 A1y1",
    "lapses": "A1x1 I1x1 A1x1 A1x1",
    "returns": "A2x1 - - A2x1",
    "incomplete": "A2x1 A2?1 A2x1 A2x1",
    "joins": "- A2x1 A1x7 A1x7",
}


@pytest.fixture(scope="module")
def roll(spark):
    """Return the history DataFrame built from LISTINGS and its calendar."""
    rows = []
    for ncid, records in LISTINGS.items():
        for snapshot_day, record in enumerate(records.split(), start=1):
            if record != "-":
                status, county, precinct, house_number = record
                location = int(county), None if precinct == "?" else precinct
                rows.append(
                    make_voter(
                        ncid,
                        snapshot_day,
                        *location,
                        status,
                        res_street_address=f"{house_number} OAK ST",
                    )
                )
    history = create_history_df(spark, rows)
    return history, Calendar.of(history)


def collect_with_day_numbers(df, *columns):
    """Collect rows as sorted tuples, replacing each date with its day of the month."""
    return sorted(
        tuple(getattr(v, "day", v) for v in row) for row in collect_tuples(df, *columns)
    )


def test_departures_include_reason_and_exclude_moves(roll):
    assert collect_with_day_numbers(movement.find_departures(*roll)) == [
        (2, "incomplete", 2, "x", "incomplete"),
        (2, "lapses", 1, "x", "not_active"),
        (2, "returns", 2, "x", "absent"),
    ]


def test_new_registrations_are_classified_by_kind(roll):
    assert collect_with_day_numbers(newcomers.count_registrations_by_kind(*roll)) == [
        (2, 2, "first_time", 1),
        (3, 1, "reactivated", 1),
        (3, 2, "completed", 1),
        (4, 2, "returned", 1),
    ]


def test_county_flows_include_net_flow(roll):
    assert collect_with_day_numbers(movement.compute_county_flows(*roll)) == [
        (1, 2, 1, 1, -1),
        (2, 1, 2, 2, 1),
    ]


def test_county_balances_reconcile(roll):
    assert collect_with_day_numbers(
        movement.compute_county_balances(*roll).where("county_id = 2").drop("county_id")
    ) == [
        (2, 2, 1, 1, 0, 2, 2),
        (3, 2, 1, 0, 2, 0, 1),
        (4, 1, 1, 0, 0, 0, 2),
    ]


def test_returning_to_previous_location_starts_new_interval(roll):
    intervals_df = movement.build_location_intervals(*roll).where(
        "ncid = 'there and back'"
    )
    actual = collect_with_day_numbers(
        intervals_df, "valid_from", "valid_to", "county_id", "snapshots"
    )
    assert actual == [(1, 2, 1, 1), (2, 3, 2, 1), (3, None, 1, 2)]


def test_distinguishes_precinct_recodes_from_moves_within_precinct(roll):
    assert collect_with_day_numbers(boundaries.precinct_recodes(*roll)) == [
        (3, 1, "x", "y", 1, 0.25)
    ]
    assert collect_with_day_numbers(movement.find_moves_within_precincts(*roll)) == [
        (3, "next door", 1, "x", "2 OAK ST")
    ]


def test_status_changes_require_record_in_both_snapshots(roll):
    assert collect_with_day_numbers(movement.count_status_changes(*roll)) == [
        (2, 1, "A", "I", 1),
        (3, 1, "I", "A", 1),
    ]


def test_arrivals_lasting_one_snapshot_count_as_reverted(roll):
    assert collect_with_day_numbers(newcomers.count_reverted_arrivals(*roll)) == [
        (2, 2, 2, 2, 1.0),
        (3, 1, 4, 0, 0.0),
        (3, 2, 1, 0, 0.0),
    ]


def test_moved_voter_counts_toward_cohort_but_not_precinct_retention(roll):
    actual = collect_with_day_numbers(newcomers.compute_cohort_retention(*roll))
    assert actual == [(2, 2, 1, 1, 1), (2, 3, 1, 1, 0), (2, 4, 1, 1, 0)]


def test_example_features_do_not_use_future_snapshots(roll):
    examples = build_voter_examples(*roll).collect()

    def get_flagged_days(column, ncid):
        return sorted(
            row.snapshot_date.day
            for row in examples
            if row.ncid == ncid and row[column]
        )

    assert get_flagged_days("moved", "there and back") == [1, 2]
    assert get_flagged_days("just_moved", "there and back") == [2, 3]
    assert get_flagged_days("ever_moved", "there and back") == [2, 3, 4]
    assert get_flagged_days("lapsed", "lapses") == [1]
    assert get_flagged_days("ever_inactive", "lapses") == [3, 4]
