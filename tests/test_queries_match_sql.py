"""Tests that every query with reference SQL returns the same results as DuckDB."""

from pathlib import Path

import pytest

from rollbook.queries.directory import discover_queries
from tests.support import assert_matches_sql, get_reference_sql, collect_tuples

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

FILE_BASED_QUERIES = (
    "refresh_changes",
    "street_order",
    "extract_current",
    "export_county_rolls",
    "newcomer_walk_lists",
)

CROSS_SNAPSHOT_QUERIES = (
    "delta_history",
    "precinct_diff",
    "compare_diff_rules",
    "change_spikes",
    "full_change_feed",
    "departed_voters",
    "reconcile_roll_counts",
    "voter_location_spells",
    "party_switches",
    "precinct_recodes",
    "new_registration_kinds",
    "newcomer_retention",
    "upsert_voter_master",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "tables", ["small_dir", "awkward_dir", "one_date_dir", "empty_dir"]
)
def test_query_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", CROSS_SNAPSHOT_QUERIES)
def test_query_matches_sql_with_long_history(spark, many_dates_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, many_dates_dir),
        many_dates_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", FILE_BASED_QUERIES)
def test_query_matches_sql_with_path_unsafe_values(spark, hostile_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, hostile_dir),
        hostile_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - QUERIES_WITH_SQL.keys())
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"| `{name}` |" not in guide] == []
