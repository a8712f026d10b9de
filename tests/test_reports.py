import pytest

from rollbook.operators import extracts, reports
from rollbook.plans.refresh import WorkFolder, refresh_changes, refresh_current
from rollbook.schema import STANDARD_COLUMNS
from tests.support import day, create_history_df, collect_tuples, make_voter


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    history_df = create_history_df(
        spark,
        [
            make_voter("stays", 1),
            make_voter("stays", 2),
            make_voter("joins", 2, precinct="1"),
            make_voter(
                "stays", 3, birth_year=1990, party_cd="AMB", full_phone_number=" "
            ),
            make_voter("joins", 3, birth_year=1950, race_code=" "),
            make_voter("late", 3, precinct="1", party_cd="AMB"),
            make_voter("far", 3, county=2),
        ],
    )
    work = WorkFolder(spark, str(tmp_path_factory.mktemp("work")))
    refresh_changes(history_df, work.changes)
    refresh_current(history_df, work.current)
    return work


@pytest.fixture(scope="module")
def current(work):
    return work.current.read()


@pytest.fixture(scope="module")
def changes(work):
    return work.changes.read()


def test_counts_daily_changes_for_county_and_precinct(changes):
    assert collect_tuples(reports.count_daily_county_changes(changes, 1)) == [
        (1, day(2), 1),
        (1, day(3), 2),
    ]
    assert collect_tuples(reports.count_daily_precinct_changes(changes, 1, "01")) == [
        (1, "01", day(3), 1)
    ]


def test_lists_precincts_for_county(current):
    assert collect_tuples(reports.precincts(current, 1), "precinct_id") == [
        ("01",),
        ("1",),
    ]


def test_cross_tab_uses_requested_dimension_order_with_nulls_last(current):
    cross_tab_df = reports.build_cross_tab(
        current, 1, "01", by=["party", "race", "party"]
    )
    assert cross_tab_df.columns == ["county_id", "precinct_id", "freq", "party", "race"]
    assert collect_tuples(cross_tab_df, "freq", "party", "race") == [
        (1, "AMB", "U"),
        (1, None, " "),
    ]


@pytest.mark.parametrize(
    ("filters", "generations"),
    [
        ({"has_phone": None}, ["boomer1", "millennial"]),
        ({"has_phone": True}, ["millennial"]),
        ({"has_phone": False}, ["boomer1"]),
        ({"party": "AMB", "race": "U"}, ["millennial"]),
        ({"party": "unheard of"}, []),
    ],
)
def test_cross_tab_filters(current, filters, generations):
    cross_tab_df = reports.build_cross_tab(current, 1, "01", by=[], **filters)
    assert [row.generation for row in cross_tab_df.collect()] == generations


@pytest.mark.parametrize(
    "arguments", [{"by": ["age"]}, {"race": "w"}, {"generation": ""}, {"age": 3}]
)
def test_cross_tab_rejects_unknown_dimensions_and_codes(current, arguments):
    with pytest.raises(ValueError, match="Unknown"):
        reports.build_cross_tab(current, 1, "01", **arguments)


def test_default_columns_start_with_location_and_exclude_flags(current, changes):
    location_columns = ["county_id", "precinct_abbrv", "street_name"]
    expected = location_columns + [
        name for name in STANDARD_COLUMNS if name not in location_columns
    ]
    assert extracts.extract(current, 1, columns=[]).columns == expected
    assert extracts.extract(changes, 1, delta_date=day(3)).columns == [
        "delta_date",
        *expected,
    ]


def test_extract_selects_requested_columns_including_flags_and_duplicates(changes):
    extract_df = extracts.extract(
        changes, 1, "01", ["ncid", "moved_precincts", "ncid"], day(3)
    )
    assert collect_tuples(extract_df) == [("joins", True, "joins")]


@pytest.mark.parametrize(
    "name", ["NCID", "delta_date", "snapshot_date", "ncid; DROP TABLE x"]
)
def test_extract_rejects_unknown_columns(current, name):
    with pytest.raises(ValueError, match="Unknown columns"):
        extracts.extract(current, 1, columns=[name])


@pytest.mark.parametrize(
    ("precinct", "rows"), [(None, 3), ("", 3), ("1", 1), ("x' OR '1'='1", 0)]
)
def test_extract_precinct_filter_is_optional_and_safe_from_sql_injection(
    current, precinct, rows
):
    assert extracts.extract(current, 1, precinct).count() == rows


def test_extract_prunes_partitions_and_columns_without_shuffle(changes, capsys):
    extracts.extract(changes, 1, "01", ["ncid"], day(3)).explain("formatted")
    plan = capsys.readouterr().out
    partition_filters = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert all(
        value in partition_filters for value in ("= 2024-01-03", "= 1)", "= 01)")
    )
    assert "ReadSchema: struct<ncid:string>" in plan
    assert "Exchange" not in plan


def test_daily_change_counts_read_no_data_columns(changes, capsys):
    reports.count_daily_precinct_changes(changes, 1, "01").explain("formatted")
    assert "ReadSchema: struct<>" in capsys.readouterr().out
