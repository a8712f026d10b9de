"""Tests for strict and lenient parsing. All corrupt files and malformed lines are synthetic."""

import re

import pytest

from rollbook.core.rows import create_literal_df
from rollbook.operators.inference import with_inferred_types
from rollbook.schema import STANDARD_COLUMNS
from tests.support import (
    day,
    reference_parse_roll,
    format_roll_text,
    read_table_rows,
    collect_tuples,
    typed,
    make_voter,
    zip_text,
)

VALID_ROLL_TEXT = format_roll_text([make_voter("V")])
LARGE_ROLL_TEXT = format_roll_text(
    [make_voter(f"V{number}", last_name=f"É{number**5}") for number in range(3000)]
)


def damaged(content):
    middle = len(content) // 2
    return content[:middle] + bytes(20) + content[middle + 20 :]


REJECTED_ARCHIVES = {
    "empty": (b"", "cannot be unpacked"),
    "cut off": (zip_text(VALID_ROLL_TEXT)[:-30], "cannot be unpacked"),
    "damaged": (damaged(zip_text(LARGE_ROLL_TEXT)), "cannot be unpacked"),
    "other member": (
        zip_text(VALID_ROLL_TEXT, member="other.txt"),
        "no member roll.txt",
    ),
    "undefined byte": (
        zip_text(LARGE_ROLL_TEXT.encode("windows-1252") + b"\x81"),
        "not windows-1252 text",
    ),
    "no text": (zip_text(""), "no column ncid, county_id"),
    "column missing": (
        zip_text(format_roll_text([], STANDARD_COLUMNS[1:])),
        "no column ncid",
    ),
    "broken header": (
        zip_text(format_roll_text([], [*STANDARD_COLUMNS, '"'])),
        "malformed header",
    ),
    "short line": (zip_text(LARGE_ROLL_TEXT + "\nV\t1\n"), "wrong fields in line 3003"),
    "long line": (
        zip_text(VALID_ROLL_TEXT.rstrip() + "\tmore"),
        "wrong fields in line 2",
    ),
    "stray quote": (
        zip_text(VALID_ROLL_TEXT.replace('"V"', 'V"')),
        "wrong fields in line 2",
    ),
    "bad integer": (
        zip_text(format_roll_text([make_voter("V", birth_year=" 1")])),
        "not an integer in line 2",
    ),
    "repeated header": (
        zip_text(VALID_ROLL_TEXT + VALID_ROLL_TEXT),
        "not an integer in line 3",
    ),
}


def iter_accepted_files(data_dir):
    for row in read_table_rows(data_dir, "staged_files"):
        if parsed := reference_parse_roll(row["content"], is_zip=False):
            yield row["snapshot_date"], *parsed


def test_casts_unknown_columns_to_inferred_types(spark):
    columns = {
        "flag": (["TRUE", "false", None], "boolean"),
        "ward.no": (["0", "-12", "7"], "bigint"),
        "miles": (["1", "2.50", None], "double"),
        "checked_on": (["2024-02-29", None, None], "date"),
        "code": (["1", "2", "03"], "string"),
        "mixed": (["1", "true", "2024-01-01"], "string"),
        "unused": ([None, None, None], "string"),
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    raw_df = create_literal_df(
        spark, zip(*(values for values, _ in columns.values()), strict=True), schema
    )
    inferred_df = with_inferred_types(raw_df, list(columns))
    assert inferred_df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert collect_tuples(inferred_df)[0] == (True, 0, 1.0, day(60), "1", "1", None)
