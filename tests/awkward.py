"""Small input tables in which nearly every row covers an edge case.

All people, numbers and corrupted lines here are synthetic test data.
"""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.functions.voters import DIMENSIONS
from rollbook.schema import STANDARD_COLUMNS
from tests.support import (
    HISTORY_SCHEMA,
    day,
    format_roll_line,
    format_roll_text,
    zip_text,
    zstd,
)

# February has no snapshot. The third duplicates the second, and the fifth has no eligible rows.
DATES = [day(number) for number in (6, 13, 20, 70, 77, 84, 91, 105, 114)]

# More dates than fit in a single timeline period or bitset word.
MANY_DATES = [day(number) for number in range(1, 140, 2)]

VALUES = {
    "county_id": [1, 1, 1, 2, 2, -3, None],
    "county_desc": ["ASH", "ash", "ASH ", "ÉLM", None],
    "precinct_abbrv": ["01", "01", "1", "N/A", " ", "a%2Fb=é", None],
    "precinct_desc": ["NORTH, UPPER", "SOUTH", None],
    "status_cd": ["A"] * 9 + ["I", "I", "a", "A ", None],
    "res_street_address": [
        "12 OAK ST  ",
        "12  oak st   ",
        "12 OAK ST  APT 4  ",
        "7   ÉLM RD  ",
        "7 élm rd",
        "9 A\rB ST  ",
        "REMOVED",
        " ",
        None,
    ],
    "birth_year": [1927, 1928, 1980, 1980, 1980, 1981, 2013, 0, 9999, None],
    "party_cd": ["AMB", "AMB", "amb", "COB", "COB", "UNA", " ", None],
    "full_phone_number": [
        "1005550001",
        "(100) 555-0001",
        "1005550002",
        "0000000000",
        "100",
        " ",
        None,
        None,
    ],
    "race_code": ["W", "W", "B", "U", "w", " ", None],
    "ethnic_code": ["NL", "HL", "nl", " ", None],
    "last_name": ["O’NEIL", "o’neil ", "PEÑA", "PENA", " ", None],
    "first_name": ["ANN", "ANNA", "anna ", "ANNE", "NAN", "ÉNN", "A", "B", " ", None],
    "zip_code": ["00012", "12", None],
    "registr_dt": [
        "01/02/2024",
        "02/29/2020",
        "12/31/1999",
        "06/01/2024",
        "02/30/2020",
        "1/2/2024",
        "##/##/####",
        None,
    ],
    "mail_address": [
        'PO "BOX", 7',
        "a\tb\\",
        '"',
        "two\nlines",
        "two\r\nlines",
        "x" * 3000,
        None,
        None,
    ],
}

# Values with special meaning in paths, globs or CSV files.
ADVERSARIAL_VALUES = VALUES | {
    "county_id": [1, 1, 2, 0, 10**18 - 1, 1 - 10**18, None],
    "precinct_abbrv": [
        *(
            "01",
            "01",
            "1",
            "..",
            "_x",
            ".h",
            "*",
            "{a,b}",
            "[1]",
            "a:b",
            "%",
            "+1",
            "a#?\\",
        ),
        *("a\tb", "P\r", '"', "\xa0", "null", "__HIVE_DEFAULT_PARTITION__", "x" * 300),
    ],
    "res_street_address": ["1 A\nB  ", "\t", "#1 X  ", "  1  B  ", '1 "Q", ST  ', None],
    "zip_code": ["\\", "#", "\\N", '""', " x ", None],
}


def write_tables(output_dir, dates, seed=7, values=VALUES):
    """Write all input tables, with one snapshot per date, and return the output directory."""
    rng = random.Random(seed)
    history = _make_history(rng, dates, values)
    snapshots = {
        date: [row for row in history if row["snapshot_date"] == date] for date in dates
    }
    request_count = 120 if dates else 0
    tables = {
        "voter_snapshots": pa.Table.from_pylist(
            history, to_arrow_schema(HISTORY_SCHEMA)
        ),
        "download_folders": _make_folders(dates),
        "roll_archives": _make_archives(snapshots),
        "staged_files": _make_staged_files(snapshots),
        "roll_lines": _make_lines(snapshots),
        "extract_requests": _make_extract_requests(rng, request_count),
        "stats_requests": _make_stats_requests(rng, request_count),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_table(rows, **column_types):
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _make_history(rng, dates, values):
    def randomize_columns(row, column_count):
        columns = rng.sample(list(values), column_count)
        return row | {name: rng.choice(values[name]) for name in columns}

    ids = (
        [f"V{number}" for number in range(60)]
        + ["v1", "V1 "]
        + [None] * 4
        + ["OFTEN"] * 30
    )
    voters = [randomize_columns({"ncid": ncid}, len(values)) for ncid in ids]
    history, rows = [], []
    for index, date in enumerate(dates):
        if index != 2:
            voters = [
                randomize_columns(voter, rng.choice([0, 0, 1, 3])) for voter in voters
            ]
            rows = [
                voter
                for voter in voters[max(0, 24 - 4 * index) :]
                if rng.random() < 0.9
            ]
            rows += [
                randomize_columns(row, rng.choice([0, 4]))
                for row in rng.sample(rows, 12)
            ]
        status_override = {"status_cd": "I"} if index == 4 else {}
        history += [row | status_override | {"snapshot_date": date} for row in rows]
    rng.shuffle(history)
    return history


def _filter_single_line_rows(rows):
    return [row for row in rows if "\n" not in format_roll_line(row)]


def _make_volumes(snapshots):
    """Yield three (date, text) volumes per snapshot, with schema drift between snapshots.

    The second-to-last snapshot includes a malformed line.
    """
    for index, (date, rows) in enumerate(snapshots.items()):
        columns = (
            [*STANDARD_COLUMNS[:-1], "ward_no"][::-1] if index % 2 else STANDARD_COLUMNS
        )
        rows = [
            row | {"ward_no": f"{row_index % 3:0{index}}"}
            for row_index, row in enumerate(_filter_single_line_rows(rows))
        ]
        yield date, format_roll_text(rows[:10], columns)
        yield date, format_roll_text(rows[10:], columns, "\n\n").rstrip("\n")
        yield date, format_roll_text([], columns) + (
            "too\tshort" if index == len(snapshots) - 2 else ""
        )


def _make_folders(dates):
    rows = [
        (str(date), f' "version-{1 if index == 2 else index}"\r\n')
        for index, date in enumerate(dates)
    ]
    invalid_rows = [
        ("tmp", "x"),
        ("2024-02-30", "x"),
        ("2024-2-3", "x"),
        ("2024-02-04", " \n"),
        ("2024-02-05", None),
    ]
    return _make_table(
        rows + (invalid_rows if dates else []),
        folder_name=pa.string(),
        etag=pa.string(),
    )


def _make_archives(snapshots):
    files = [(str(date), zip_text(text)) for date, text in _make_volumes(snapshots)]
    files += (
        [("tmp", b""), ("2024-02-05", b""), ("../a/b", files[0][1])] if files else []
    )
    received_at = datetime.datetime(2024, 6, 1)
    return _make_table(
        [
            (archive_id, folder, received_at, content)
            for archive_id, (folder, content) in enumerate(files, start=-1)
        ],
        archive_id=pa.int64(),
        folder_name=pa.string(),
        received_at=pa.timestamp("us"),
        content=pa.binary(),
    )


def _make_staged_files(snapshots):
    files = [(date, zstd(text)) for date, text in _make_volumes(snapshots)]
    files += [(day(200), b""), (day(200), files[0][1][:-5])] if files else []
    received_at = datetime.datetime(2024, 6, 1)
    return _make_table(
        [
            (file_id, date, received_at, content)
            for file_id, (date, content) in enumerate(files, start=-1)
        ],
        file_id=pa.int64(),
        snapshot_date=pa.date32(),
        received_at=pa.timestamp("us"),
        content=pa.binary(),
    )


def _make_lines(snapshots):
    header = "\t".join(STANDARD_COLUMNS).encode()
    rows = []
    for file_id, (date, voters) in enumerate(list(snapshots.items())[:4]):
        valid_lines = [
            format_roll_line(row).encode() for row in _filter_single_line_rows(voters)
        ]
        invalid_type_line = format_roll_line(
            _filter_single_line_rows(voters)[0] | {"birth_year": "1" * 19}
        ).encode()
        invalid_lines = [
            b"",
            header,
            valid_lines[0] + b"\t",
            valid_lines[0] + b'\t"',
            b"x" + valid_lines[0],
            b"\xc9" + valid_lines[0],
            invalid_type_line,
        ]
        rows += [
            (file_id, date, line_no, line)
            for line_no, line in enumerate(
                [header, *valid_lines, *invalid_lines], start=1
            )
        ]
    return _make_table(
        rows,
        file_id=pa.int64(),
        download_date=pa.date32(),
        line_no=pa.int64(),
        raw_line=pa.binary(),
    )


def _requests(rng, count, column_specs):
    column_specs = {
        "county_id": (pa.int64(), [1, 1, 1, 2, 2, -3, 99, None]),
        "precinct_id": (
            pa.string(),
            ["01", "01", "1", " ", "N/A", "x' OR '1'='1", "", None],
        ),
        **column_specs,
    }
    rows = [
        (
            request_id,
            datetime.datetime(2024, 6, 1),
            *(rng.choice(values) for _, values in column_specs.values()),
        )
        for request_id in range(count)
    ]
    column_types = {name: data_type for name, (data_type, _) in column_specs.items()}
    return _make_table(
        rows + rows[:10],
        request_id=pa.int64(),
        requested_at=pa.timestamp("us"),
        **column_types,
    )


def _make_extract_requests(rng, count):
    column_lists = [
        None,
        [],
        ["mail_address"],
        ["zip_code", "street_name", "zip_code"],
        ["delta_date", "moved_counties"],
    ]
    invalid_column_lists = [["snapshot_date"], ["NCID"], ["ncid", None]]
    column_specs = {
        "route": (pa.string(), ["delta_csv", "whole_csv"] * 6 + ["WHOLE_CSV", None]),
        "delta_date": (
            pa.string(),
            [*map(str, DATES), "2024-02-30", "2024-3-10", None],
        ),
        "column_names": (
            pa.list_(pa.string()),
            column_lists * 2 + invalid_column_lists,
        ),
    }
    return _requests(rng, count, column_specs)


def _make_stats_requests(rng, count):
    dimension_lists = [
        None,
        [],
        ["party"],
        ["race", "has_phone", "race"],
        list(DIMENSIONS),
    ]
    nulls = [None] * 12
    column_specs = {
        "aggs": (pa.list_(pa.string()), dimension_lists * 2 + [["Party"], [None]]),
        "generation": (pa.string(), [*nulls, "genx", "ww2", "GENX"]),
        "party": (pa.string(), [*nulls, "AMB", " ", "NONE"]),
        "has_phone": (pa.bool_(), [None, None, True, False]),
        "race": (pa.string(), [*nulls, "W", "w"]),
        "ethnicity": (pa.string(), [*nulls, "NL", ""]),
    }
    return _requests(rng, count, column_specs)
