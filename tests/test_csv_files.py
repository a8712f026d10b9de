import csv
from collections import defaultdict

import pytest

from rollbook.core.rows import create_literal_df
from rollbook.operators.calendar import Calendar
from rollbook.operators.newcomers import find_recent_arrivals
from rollbook.operators.requests import CURRENT_ROUTE
from rollbook.operators.snapshots import build_current_roll
from rollbook.plans import exports
from rollbook.plans.diff import DiffCounts, diff_files
from rollbook.plans.refresh import change_table, refresh_changes
from rollbook.schema import STANDARD_COLUMNS
from rollbook.sources.csv_files import CRLF, LF, read_csv, write_csv
from rollbook.sources.datasets import load_table, load_history
from tests.support import (
    to_multiset,
    create_history_df,
    format_roll_text,
    collect_tuples,
    make_voter,
    zstd,
)

EDGE_CASE_VALUES = [
    "a,b",
    'a"b',
    '"',
    "a\\",
    '\\"',
    "\t",
    " a ",
    "007",
    "É’",
    "#a",
    "\\N",
    None,
]
MULTILINE_VALUES = ["a\nb", "a\r\nb", "a\r", '",\n"']


def records(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def list_part_files(directory):
    return sorted(directory.rglob("part-*"))


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_VALUES, EDGE_CASE_VALUES + MULTILINE_VALUES],
    ids=["plain", "line breaks"],
)
@pytest.mark.parametrize("line_end", [CRLF, LF])
@pytest.mark.parametrize("folders", [None, {"key": "first"}])
def test_values_round_trip_through_python_and_spark_readers(
    spark, tmp_path, values, line_end, folders
):
    rows = [(value, index, value) for index, value in enumerate(values)]
    df = create_literal_df(spark, rows, "first string, n int, last string")
    write_csv(df, f"{tmp_path}/out", folders, line_end=line_end)

    written_rows = []
    for path in list_part_files(tmp_path):
        assert path.read_bytes().startswith(f"first,n,last{line_end}".encode())
        written_rows += records(path)[1:]
    assert to_multiset(written_rows) == to_multiset(
        (value or "", str(n), value or "") for value, n, _ in rows
    )
    assert to_multiset(
        read_csv(spark, f"{tmp_path}/out", df.schema, line_end).collect()
    ) == to_multiset(rows)


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
@pytest.mark.parametrize(
    ("folders", "order", "names"),
    [
        (None, (), ["part-00000.csv", "part-00001.csv"]),
        ({"key": "n"}, (), [f"key={n}/part-00000.csv" for n in range(3)]),
        ({"key": "n"}, ["text"], [f"key={n}/part-00000.csv" for n in range(3)]),
    ],
)
def test_output_layout_is_unaffected_by_multiline_values(
    spark, tmp_path, text, folders, order, names
):
    df = create_literal_df(
        spark, [(n, text) for n in range(3)], "n int, text string"
    ).coalesce(1)
    output_dir = tmp_path / "out"
    write_csv(df, str(output_dir), folders, order, rows_per_file=2)
    written_files = sorted(
        str(path.relative_to(output_dir))
        for path in output_dir.rglob("*")
        if path.is_file()
    )
    assert written_files == ["_SUCCESS", *names]
    assert all(records(output_dir / name)[0] == ["n", "text"] for name in names)


def test_empty_dataframe_writes_header_only(spark, tmp_path):
    write_csv(
        create_literal_df(spark, [], "a string, b int").select("a", "b", "a"),
        f"{tmp_path}/out",
    )
    assert [path.read_bytes() for path in list_part_files(tmp_path)] == [b"a,b,a\r\n"]


def test_single_empty_field_is_quoted_to_preserve_row(spark, tmp_path):
    write_csv(
        create_literal_df(spark, [(None,), ("",)], "a string").coalesce(1),
        f"{tmp_path}/out",
    )
    assert [path.read_bytes() for path in list_part_files(tmp_path)] == [
        b'a\r\n""\r\n""\r\n'
    ]


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        write_csv(create_literal_df(spark, [("a",)], "a string"), str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
def test_sort_order_is_preserved_across_part_files(spark, tmp_path, text):
    df = create_literal_df(
        spark, [(1, n, text) for n in range(25, 0, -1)], "g int, n int, t string"
    )
    write_csv(df, f"{tmp_path}/out", {"group": "g"}, order=["n"], rows_per_file=10)
    values_per_file = [
        [int(record[1]) for record in records(path)[1:]]
        for path in list_part_files(tmp_path)
    ]
    assert values_per_file == [
        list(range(1, 11)),
        list(range(11, 21)),
        list(range(21, 26)),
    ]


def test_county_export_partitions_by_county_and_retains_county_column(spark, tmp_path):
    rows = [
        make_voter("a", county=1),
        make_voter("b", county=2),
        make_voter("c", county=None),
    ]
    exports.export_county_rolls(
        build_current_roll(create_history_df(spark, rows)), f"{tmp_path}/out"
    )
    actual = {
        path.parent.name: [record[0] for record in records(path)]
        for path in list_part_files(tmp_path)
    }
    assert actual == {"county=1": ["county_id", "1"], "county=2": ["county_id", "2"]}


def test_exports_one_walk_list_per_precinct_sorted_by_street(spark, tmp_path):
    arrivals = [
        make_voter(
            f"{code}{street}", 2, precinct=code, res_street_address=f"1 {street} ST  "
        )
        for code in ("01", "1")
        for street in "DBEAC"
    ]
    history_df = create_history_df(
        spark, [make_voter("settled", 1), make_voter("settled", 2), *arrivals]
    )
    exports.export_walk_lists(
        find_recent_arrivals(history_df, Calendar.of(history_df)), f"{tmp_path}/out"
    )
    streets = [
        [record[2] for record in records(path)] for path in list_part_files(tmp_path)
    ]
    assert streets == [["street_name", "A ST", "B ST", "C ST", "D ST", "E ST"]] * 2


def test_extract_files_match_returned_records(spark, tmp_path, awkward_dir):
    current_df = build_current_roll(load_history(spark, awkward_dir))
    requests_df = load_table(spark, awkward_dir, "extract_requests")
    rows_by_request = defaultdict(list)
    result_df = exports.process_extract_requests(
        current_df, requests_df, CURRENT_ROUTE, str(tmp_path)
    )
    for row in result_df.collect():
        rows_by_request[row.request_id].append(
            (row.is_header, *next(csv.reader([row.csv_line])))
        )

    for request_id, expected in rows_by_request.items():
        (path,) = list_part_files(tmp_path / "extracts" / f"request_id={request_id}")
        written_rows = [
            (index == 0, *record) for index, record in enumerate(records(path))
        ]
        assert to_multiset(written_rows) == to_multiset(expected)
    rejected_ids = {
        row.request_id for row in spark.read.parquet(f"{tmp_path}/refused").collect()
    }
    request_ids = {
        row.request_id for row in requests_df.collect() if row.route == CURRENT_ROUTE
    }
    assert rejected_ids == request_ids - rows_by_request.keys()
    assert rejected_ids


def test_change_table_partitions_are_pruned_to_requested_dates_and_counties(
    spark, tmp_path
):
    table = change_table(spark, str(tmp_path))
    voters = [
        make_voter(f"V{day_number}{county}", day_number, county)
        for day_number in (1, 2, 3)
        for county in (1, 2, None)
    ]
    refresh_changes(create_history_df(spark, voters), table)
    request_rows = [
        *(("delta_csv", "2024-01-03", county) for county in (2, 2, 7, None)),
        ("delta_csv", "../x", 1),
        ("whole_csv", "2024-01-02", 1),
    ]
    requests_df = create_literal_df(
        spark, request_rows, "route string, delta_date string, county_id long"
    )
    (path,) = exports.filter_requested_partitions(
        table, requests_df, "delta_csv"
    ).inputFiles()
    assert "delta_date=2024-01-03/county_id=2/" in path


def test_diff_files_writes_new_and_moved_voters(spark, tmp_path):
    old_rows = [make_voter("stays"), make_voter("moves"), make_voter("leaves")]
    new_rows = [
        make_voter("stays"),
        make_voter("moves", precinct="1"),
        make_voter("joins", precinct=None),
        make_voter("x", status="I"),
    ]
    (tmp_path / "old.txt").write_text(format_roll_text(old_rows) + "malformed\n")
    (tmp_path / "new.txt").write_text(
        format_roll_text(new_rows, [*STANDARD_COLUMNS, "ward_no"])
    )
    counts = diff_files(
        spark, f"{tmp_path}/old.txt", f"{tmp_path}/new.txt", f"{tmp_path}/out"
    )
    assert counts == DiffCounts(old_rows=3, new_rows=4, changed_rows=2)
    output_df = spark.read.csv(f"{tmp_path}/out", header=True)
    assert output_df.columns == [*STANDARD_COLUMNS, "ward_no"]
    assert sorted(collect_tuples(output_df, "ncid")) == [("joins",), ("moves",)]


def test_diff_files_accepts_minimal_schema(spark, tmp_path):
    (tmp_path / "old.txt").write_text("precinct_abbrv\tncid\n01\tstays\n01\tmoves\n")
    rows = [make_voter("stays"), make_voter("moves", precinct="1")]
    (tmp_path / "new.txt").write_text(
        format_roll_text(rows, ["ncid", "status_cd", "precinct_abbrv"])
    )
    counts = diff_files(
        spark, f"{tmp_path}/old.txt", f"{tmp_path}/new.txt", f"{tmp_path}/out"
    )
    assert counts == DiffCounts(old_rows=2, new_rows=2, changed_rows=1)
    (path,) = list_part_files(tmp_path)
    assert path.read_text() == "ncid,status_cd,precinct_abbrv\nmoves,A,1\n"


def test_diff_by_header_skips_malformed_lines_and_invalid_files(spark, tmp_path):
    # The malformed lines and invalid files are synthetic.
    minimal_header = b"ncid\tprecinct_abbrv\tstatus_cd\r\n"
    extended_header = b"birth_year\tward_no\tstatus_cd\tncid\tprecinct_abbrv\n"
    contents = {
        "old/1.zst": zstd(b"precinct_abbrv\tncid\n01\tstays\n01\tmoves\n02\tmoves"),
        "new/1.zst": zstd(
            minimal_header + b'stays\t01\tA\n\xc9\t01\tA\nshort\nq"\t01\tA\nmoves\t1\tA'
        ),
        "new/2.zst": zstd(
            extended_header + b"1980\t07\tA\tjoins\t\n19x0\t07\tA\tmistyped\t01\n"
        ),
        "new/3.zst": zstd(b"ncid\tprecinct_abbrv\nno status\t01\n"),
        "new/4.zst": zstd(minimal_header + b"cut off\t01\tA\n" * 9000)[:-3],
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    paths = (str(tmp_path / name) for name in ("old", "new", "out"))
    assert diff_files(spark, *paths, by_header=True) == DiffCounts(3, 3, 3)
    output_df = read_csv(spark, f"{tmp_path}/out", line_end=LF)
    assert output_df.columns == [
        "ncid",
        "precinct_abbrv",
        "status_cd",
        "birth_year",
        "ward_no",
    ]
    moved_rows = [("moves", "1", "A", None, None)] * 2
    assert to_multiset(output_df.collect()) == to_multiset(
        [*moved_rows, ("joins", None, "A", "1980", "07")]
    )
