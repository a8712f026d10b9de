"""Query tests on small synthetic datasets, with all expected values calculated by hand."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.queries.directory import discover_queries
from tests.support import HISTORY_SCHEMA, to_multiset, day, collect_tuples, make_voter

SCHEMAS = {
    "download_folders": "folder_name string, etag string",
    "roll_lines": "file_id long, download_date date, line_no long, raw_line binary",
    "extract_requests": """request_id long, county_id long, precinct_id string, route string,
        delta_date string, column_names array<string>""",
    "stats_requests": """request_id long, county_id long, precinct_id string, aggs array<string>,
        generation string, party string, has_phone boolean, race string, ethnicity string""",
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on voter snapshots and any tables passed by keyword."""

    def run_query(query_name, snapshots=(), **tables):
        for table_name, rows in {"voter_snapshots": snapshots, **tables}.items():
            schema = (
                StructType.fromDDL(SCHEMAS[table_name])
                if table_name in SCHEMAS
                else HISTORY_SCHEMA
            )
            arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return collect_tuples(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def make_extract_requests(*overrides):
    """Build requests with IDs from 0, defaulting to county 1, precinct 01. Duplicate the first."""
    defaults = {"county_id": 1, "precinct_id": "01", "route": "whole_csv"}
    rows = [
        {"request_id": request_id, **defaults, **fields}
        for request_id, fields in enumerate(overrides)
    ]
    return [*rows, rows[0]]


def make_street_address(street_name):
    return {"res_street_address": f"1 {street_name}  "}


def test_validate_requests(ask):
    delta_request = {"route": "delta_csv", "delta_date": "2024-02-29"}
    extract_cases = [
        (
            {"column_names": ["ncid", "street_name", "ncid"], "delta_date": "unused"},
            None,
        ),
        ({"county_id": 999, "precinct_id": None, "column_names": []}, None),
        ({**delta_request, "column_names": ["delta_date", "moved_precincts"]}, None),
        ({"route": "WHOLE_CSV", "county_id": None}, "route"),
        ({"route": None}, "route"),
        ({**delta_request, "county_id": None, "delta_date": None}, "county_id"),
        (
            {**delta_request, "delta_date": "2023-02-29", "column_names": ["age"]},
            "delta_date",
        ),
        ({**delta_request, "delta_date": "2024-2-3"}, "delta_date"),
        ({"column_names": ["delta_date"]}, "column_names"),
        ({**delta_request, "column_names": ["snapshot_date"]}, "column_names"),
        ({"column_names": ["ncid", None]}, "column_names"),
    ]
    stats_cases = [
        ({"aggs": ["race", "race"], "party": "NONE", "precinct_id": " "}, None),
        ({"generation": "gena", "race": "P", "ethnicity": "UN", "aggs": []}, None),
        ({"county_id": None, "precinct_id": None}, "county_id"),
        ({"precinct_id": "", "aggs": ["age"]}, "precinct_id"),
        ({"aggs": [None], "generation": "x"}, "aggs"),
        ({"generation": "GENX", "race": "w"}, "generation"),
        ({"race": "W ", "ethnicity": ""}, "race"),
        ({"ethnicity": ""}, "ethnicity"),
    ]
    cases_by_kind = {"extract": extract_cases, "stats": stats_cases}
    tables = {
        f"{kind}_requests": make_extract_requests(*(r for r, _ in cases))
        for kind, cases in cases_by_kind.items()
    }
    assert to_multiset(ask("validate_requests", **tables)) == to_multiset(
        (kind, request_id, invalid_field is None, invalid_field)
        for kind, cases in cases_by_kind.items()
        for request_id, (_, invalid_field) in enumerate(cases)
    )


def test_answer_stats_requests(ask):
    snapshots = [
        *[make_voter("a", 2, party_cd="X", birth_year=1980, full_phone_number=" ")] * 2,
        make_voter("b", 2, party_cd="X", birth_year=1981, ethnic_code="NL"),
        make_voter("c", 2),
        *(
            make_voter("earlier", 1),
            make_voter("lapsed", 2, status="I"),
            make_voter("apart", 2, precinct="1"),
        ),
    ]
    requests = make_extract_requests(
        {"aggs": ["party", "party"]},
        {"aggs": ["generation"], "has_phone": False},
        {"aggs": [], "generation": "genx"},
        {"party": "X", "ethnicity": "NL"},
        {"party": "NONE"},
        {"race": "u"},
    )
    assert to_multiset(
        ask("answer_stats_requests", snapshots, stats_requests=requests)
    ) == to_multiset(
        [
            (0, 3, None, "X", None, None, None),
            (0, 1, None, None, None, None, None),
            (1, 1, "millennial", None, None, None, None),
            (1, 1, None, None, None, None, None),
            (2, 2, "genx", "X", True, "U", None),
            (3, 1, "millennial", "X", False, "U", "NL"),
        ]
    )


def test_change_summary(ask):
    snapshots = [
        *(make_voter(ncid) for ncid in ("far", "near", "near", "lost", "quiet", None)),
        *(
            make_voter("far", 2, 2, "02"),
            make_voter("near", 2, 1, "1"),
            make_voter(None, 2),
            make_voter("new", 2),
        ),
        *(make_voter("lost", 2, None, "02"), make_voter("quiet", 2, None)),
    ]
    assert ask("change_summary", snapshots) == [
        (day(2), 1, False, False, True, 2),
        (day(2), 1, True, False, False, 2),
        (day(2), 2, False, True, False, 1),
        (day(2), None, False, False, False, 1),
    ]


def test_change_spikes(ask):
    new_voter_counts = {
        1: [1, 1, 2, 5],
        2: [1, 1, 1, 3],
        3: [0, 0, 1, 0],
        None: [9, 0, 0, 0],
    }
    snapshots = [make_voter("first", 1, county=4)] + [
        make_voter(None, day_num, county)
        for county, counts in new_voter_counts.items()
        for day_num, count in enumerate(counts, start=2)
        for _ in range(count)
    ]
    assert sorted(ask("change_spikes", snapshots)) == [
        (county, day(day_num), count, median, (county, day_num) in [(1, 5), (3, 4)])
        for county, median in {1: 1.5, 2: 1.0, 3: 0.0}.items()
        for day_num, count in enumerate(new_voter_counts[county], start=2)
    ]


def test_compare_diff_rules(ask):
    snapshots = [
        *(make_voter("back", 1, status="I"), make_voter("back", 2)),
        *(make_voter("county", 1), make_voter("county", 2, county=2)),
        *(make_voter("both", 1), make_voter("both", 2, precinct="1")),
        *(make_voter("placed", 1, precinct=None), make_voter("placed", 2)),
        *(
            make_voter("stale", 1),
            make_voter("stale", 1, precinct="9", status="R"),
            make_voter("stale", 2),
        ),
        *[make_voter("no race", 2, race_code=None), make_voter(None, 2, race_code=None)]
        * 2,
    ]
    assert sorted(ask("compare_diff_rules", snapshots)) == [
        (day(2), "back", "change_table"),
        (day(2), "county", "change_table"),
        (day(2), "no race", "stand_alone"),
        (day(2), "placed", "change_table"),
        (day(2), "stale", "stand_alone"),
    ]


def test_demographic_cube(ask):
    cube = ask(
        "demographic_cube",
        [*[make_voter("a", party_cd="X")] * 2, make_voter("b", county=None)],
    )
    # Each grouping set yields two rows, except the 16 state-level sets that do not group by party.
    assert len(cube) == 3 * 32 * 2 - 16
    assert to_multiset(
        (*row[:4], row[5], row[-1]) for row in cube if row[1] in ("", "party")
    ) == to_multiset(
        [
            ("state", "", None, None, None, 3),
            *(
                ("state", "party", None, None, "X", 2),
                ("state", "party", None, None, None, 1),
            ),
            *(("county", "", 1, None, None, 2), ("county", "", None, None, None, 1)),
            *(
                ("county", "party", 1, None, "X", 2),
                ("county", "party", None, None, None, 1),
            ),
            *(
                ("precinct", "", 1, "01", None, 2),
                ("precinct", "", None, "01", None, 1),
            ),
            *(
                ("precinct", "party", 1, "01", "X", 2),
                ("precinct", "party", None, "01", None, 1),
            ),
        ]
    )


def test_duplicate_voter_ids(ask):
    snapshots = [
        *[make_voter("copy", county=None), make_voter(None)] * 2,
        *(
            make_voter("V"),
            make_voter("V", party_cd=" "),
            make_voter("V", precinct="1", status="I"),
        ),
        *[make_voter("V", 2, precinct=None)] * 2,
        *(make_voter("v"), make_voter("copy", 2)),
    ]
    assert sorted(ask("duplicate_voter_ids", snapshots)) == [
        (day(1), "V", 3, 3, 2, 2),
        (day(1), "copy", 2, 1, 1, 2),
        (day(2), "V", 2, 1, 1, 0),
    ]


def test_household_mailing_list(ask):
    snapshots = [
        make_voter("a", party_cd="b", res_street_address=" 7  élm rd "),
        make_voter(
            "a", party_cd="Z", res_street_address="7 ÉLM RD", full_phone_number=" "
        ),
        make_voter("b", party_cd=" ", res_street_address="7 ÉLM RD"),
        make_voter("c", res_street_address="7 ÉLM RD  APT 2"),
        *(
            make_voter(None),
            make_voter("d", county=None),
            make_voter("e", res_street_address="  "),
        ),
    ]
    assert sorted(ask("household_mailing_list", snapshots)) == [
        (1, "01", "7 ÉLM RD", 2, 1, " ,Z,b"),
        (1, "01", "7 ÉLM RD APT 2", 1, 0, ""),
    ]


def test_month_end_party_shares(ask):
    parties_by_day = {5: "YYY", 31: ["X", "X", "X", None], 61: "XY"}
    snapshots = [
        make_voter("V", day_num, party_cd=party)
        for day_num, parties in parties_by_day.items()
        for party in parties
    ]
    jan_end = day(31)
    feb_end = datetime.date(2024, 2, 29)
    mar_end = datetime.date(2024, 3, 31)
    assert to_multiset(ask("month_end_party_shares", snapshots)) == to_multiset(
        [
            (jan_end, day(31), 1, "X", 3, 0.75, None),
            (jan_end, day(31), 1, None, 1, 0.25, None),
            *(
                (feb_end, day(31), 1, "X", 3, 0.75, 0),
                (feb_end, day(31), 1, None, 1, 0.25, 0),
            ),
            *(
                (mar_end, day(61), 1, "X", 1, 0.5, -2),
                (mar_end, day(61), 1, "Y", 1, 0.5, 1),
            ),
        ]
    )


def test_newcomer_demographics(ask):
    snapshots = [
        *(
            make_voter(ncid, day_num, county)
            for ncid, county in (("a", 1), ("b", 2))
            for day_num in (1, 2, 3)
        ),
        *[make_voter("new", 3, birth_year=2012, party_cd="X")] * 3,
        make_voter("passing", 2, birth_year=2013),
        make_voter("gone", 2, county=None),
    ]
    assert to_multiset(ask("newcomer_demographics", snapshots)) == to_multiset(
        [
            (1, None, None, 0, 1, 0.0, 0.25),
            (1, "zoomer", "X", 3, 3, 0.75, 0.75),
            (1, "gena", None, 1, 0, 0.25, 0.0),
            (2, None, None, 0, 1, None, 1.0),
            (None, None, None, 1, 0, 1.0, None),
        ]
    )


def test_party_switches(ask):
    parties_by_voter = {
        "plain": ("XX", "YY"),
        "torn": ("XY", "XY"),
        "blank": ("X", " "),
        "unknown": ([None], "Y"),
        None: ("X", "Y"),
    }
    snapshots = [
        make_voter(
            ncid,
            day_num,
            None if ncid == "blank" and day_num == 2 else 1,
            party_cd=party,
        )
        for ncid, party_history in parties_by_voter.items()
        for day_num, parties in enumerate(party_history, start=1)
        for party in parties
    ]
    snapshots += [
        make_voter("gap", 1, party_cd="X"),
        make_voter("gap", 3, party_cd="Y"),
    ]
    assert to_multiset(ask("party_switches", snapshots)) == to_multiset(
        [
            (day(2), 1, "X", "Y", 2),
            (day(2), 1, "Y", "X", 1),
            (day(2), None, "X", " ", 1),
        ]
    )


def test_precinct_lineage(ask):
    snapshots = [
        *(make_voter("a", 1, 1, "b"), make_voter("a", 2, 1, "c", "I")),
        *(make_voter("b", 2, 1, "c"), make_voter("b", 3, 1, "Z")),
        *(
            make_voter("mover", 1, 1, "b"),
            make_voter("mover", 2, 1, "m", **make_street_address("ELM")),
        ),
        *(
            make_voter("gap", 1, 1, "b"),
            make_voter("gap", 2, 1, " "),
            make_voter("gap", 3, 1, "g"),
        ),
        *(make_voter("far", 1, 1, "b"), make_voter("far", 2, 2, "c")),
    ]
    assert sorted(ask("precinct_lineage", snapshots)) == [
        *((1, "Z", "Z", 3), (1, "b", "Z", 3), (1, "c", "Z", 3)),
        *((1, "g", "g", 1), (1, "m", "m", 1), (2, "c", "c", 1)),
    ]


def test_profile_snapshot_columns(ask):
    last_names = ["PEÑA ", "peña", "peña", "  ", None]
    snapshots = [
        *(make_voter("V", county=-10, last_name=name) for name in last_names),
        make_voter("V", 2),
    ]
    profiles = {row[:2]: row[2:] for row in ask("profile_snapshot_columns", snapshots)}
    assert len(profiles) == 2 * 17
    assert profiles[day(1), "last_name"] == (5, 1, 1, 3, 5)
    assert profiles[day(1), "county_id"] == (5, 0, 0, 1, 3)
    assert profiles[day(2), "last_name"] == (1, 1, 0, 0, None)


def test_rake_phone_weights(ask):
    # Generation and party are independent, so one raking iteration recovers each cell's count.
    cell_counts = {(1980, "X"): 1, (1980, None): 2, (1981, "X"): 3, (1981, None): 6}
    snapshots = [
        make_voter(
            "V",
            birth_year=year,
            party_cd=party,
            full_phone_number=None if row_index else "100",
        )
        for (year, party), row_count in cell_counts.items()
        for row_index in range(row_count)
    ]
    # No voter in party Y has a phone. Race is raked last, so weights sum to its marginal total of 3.
    snapshots += [make_voter("V", county=2, party_cd="X", full_phone_number="100")] * 2
    snapshots += [
        make_voter("V", county=2, party_cd="Y"),
        make_voter("V", county=None, full_phone_number="1"),
    ]
    assert to_multiset(ask("rake_phone_weights", snapshots)) == to_multiset(
        [
            *((1, "genx", "X", "U", 1, 1.0), (1, "genx", None, "U", 1, 2.0)),
            *(
                (1, "millennial", "X", "U", 1, 3.0),
                (1, "millennial", None, "U", 1, 6.0),
            ),
            (2, None, "X", "U", 2, 1.5),
        ]
    )


def test_registration_lag(ask):
    raw_dates = [
        "01/21/2024",
        "01/19/2024",
        "01/15/2024",
        "12/31/2023",
        "1/2/2024",
        "02/30/2023",
    ]
    snapshots = [
        *(make_voter("old", 1), make_voter("old", 20, registr_dt="01/01/1990")),
        *[
            make_voter(f"V{i}", 20, status="I", registr_dt=raw_date)
            for i, raw_date in enumerate(raw_dates)
        ]
        * 2,
        make_voter("V0", 30, registr_dt="01/01/1990"),
        make_voter("undated", 30, county=None),
    ]
    # The lags are -1, 1, 5 and 20 days.
    expected = [(1, 6, 2, 1, 20, 20), (None, 1, 1, None, None, None)]
    assert to_multiset(ask("registration_lag", snapshots)) == to_multiset(expected)


def test_top_newcomer_streets(ask):
    snapshots = [
        *(make_voter("mover", 1, precinct=code) for code in "23"),
        make_voter("mover", 2, **make_street_address("zoo ")),
        *(
            make_voter(None, 2, **make_street_address(street))
            for street in ["ZOO", *"ÉKJIHGFEDCBA"]
        ),
        *[
            make_voter(None, 2, res_street_address="REMOVED"),
            make_voter(None, 2, county=None),
        ]
        * 5,
    ]
    assert sorted(ask("top_newcomer_streets", snapshots)) == [
        (1, 1, "ZOO", 3),
        *((1, rank, street, 1) for rank, street in enumerate("ABCDEFGHI", start=2)),
    ]


def test_recover_missing_precincts(ask):
    def make_resident(ncid, precinct, street="ELM", zip_code="00012", **overrides):
        return make_voter(
            ncid,
            precinct=precinct,
            zip_code=zip_code,
            **make_street_address(street),
            **overrides,
        )

    snapshots = [
        *(
            make_resident("a", "2"),
            make_resident("a", "2"),
            make_resident("a", "10"),
            make_resident("b", "2"),
        ),
        *(
            make_resident("c", "10", "elm", race_code=None),
            make_resident("d", "2", status="I"),
        ),
        *(
            make_resident("lost", None),
            make_resident("lost", "  "),
            make_resident(None, None),
        ),
        *(make_resident("alone", None, "OAK"), make_resident("e", "2", zip_code=None)),
        make_resident("no zip", None, zip_code=None),
    ]
    assert sorted(ask("recover_missing_precincts", snapshots)) == [
        ("alone", 1, "00012", "OAK", None, 0, 0),
        ("lost", 1, "00012", "ELM", "10", 2, 3),
        ("no zip", 1, None, "ELM", None, 0, 0),
    ]
