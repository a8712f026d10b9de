"""Tests that Timelines matches reference counts regardless of how history is split into periods."""

from collections import Counter
from itertools import pairwise

import pytest

from rollbook.operators.calendar import Calendar
from rollbook.operators.timelines import UNKEYED, Timelines
from rollbook.sources.datasets import load_history
from tests.awkward import DATES
from tests.support import (
    to_multiset,
    day,
    create_history_df,
    read_table_rows,
    collect_tuples,
    make_voter,
)

COLUMNS = ["ncid", "party_cd"]


@pytest.fixture(params=[1, 3, 4, 16])
def timelines(spark, awkward_dir, request):
    history_df = load_history(spark, awkward_dir)
    return Timelines.of(
        history_df, Calendar.of(history_df), COLUMNS, most_steps=request.param
    )


@pytest.fixture(scope="module")
def counts(awkward_dir):
    """Return row counts per (date, ncid, party) and per (date, ncid)."""
    rows = read_table_rows(awkward_dir, "voter_snapshots")
    states = [(row["snapshot_date"], row["ncid"], row["party_cd"]) for row in rows]
    return Counter(states), Counter(state[:2] for state in states)


def reference_transitions(counts):
    state_counts, key_counts = counts
    for prev_date, curr_date in pairwise(DATES):
        for ncid, party in {
            state[1:] for state in state_counts if state[0] in (prev_date, curr_date)
        }:
            state_count_pair = (
                state_counts[prev_date, ncid, party],
                state_counts[curr_date, ncid, party],
            )
            key_count_pair = (
                state_count_pair
                if ncid is None
                else (key_counts[prev_date, ncid], key_counts[curr_date, ncid])
            )
            yield curr_date, ncid, party, *state_count_pair, *key_count_pair


def test_steps_count_rows_in_previous_and_current_snapshots(timelines, counts):
    assert to_multiset(
        timelines.steps(["ncid"]).drop(UNKEYED).collect()
    ) == to_multiset(reference_transitions(counts))


def test_unsettled_excludes_only_non_null_keys_with_single_unchanged_state(
    timelines, counts
):
    expected = [
        step
        for step in reference_transitions(counts)
        if step[1] is None or 0 in step[3:5] or step[3:5] != step[5:]
    ]
    assert to_multiset(
        timelines.unsettled(["ncid"]).drop(UNKEYED).collect()
    ) == to_multiset(expected)


def test_period_boundary_date_is_not_duplicated(timelines, counts):
    state_counts, key_counts = counts
    expected = [
        (
            date,
            DATES.index(date),
            ncid,
            party,
            state_count if ncid is None else key_counts[date, ncid],
        )
        for (date, ncid, party), state_count in state_counts.items()
    ]
    assert to_multiset(timelines.dates(["ncid"]).collect()) == to_multiset(expected)


def test_ignores_dates_outside_calendar(spark):
    history_df = create_history_df(
        spark,
        [make_voter("V", 1), make_voter("V", 2, party_cd="X"), make_voter("V", 3)],
    )
    timelines = Timelines.of(history_df, Calendar((day(1), day(3))), COLUMNS)
    assert collect_tuples(timelines.steps()) == [(day(3), "V", None, 1, 1)]
