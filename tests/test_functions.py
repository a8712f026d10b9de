import csv
import datetime
import io
from itertools import combinations, product

import pytest
from pyspark.sql.functions import levenshtein, lit, transform, when

from rollbook.core.rows import create_literal_df
from rollbook.functions import dates, delimited, text, voters
from rollbook.functions.columns import row_digest
from tests.support import reference_split_line, collect_tuples

CASES = {
    text.street_name: {
        "12 OAK ST  ": "OAK ST",
        "12  OAK ST  ": "OAK ST",
        "12  OAK ST   ": "OAK ST ",
        "12   OAK ST  ": " OAK ST",
        "12 N OAK ST  APT 4": "N OAK ST",
        "12 OAK ST  APT 4  ": "OAK ST  APT 4",
        "12 1/2 OAK ST  ": "1/2 OAK ST",
        "12 OAK\rST  ": "OAK\rST",
        "12 OAK\nST  ": "",
        "12 OAK ST": "",
        "REMOVED": "",
        None: None,
    },
    text.door_address: {
        " 12  élm   st  ": "12 ÉLM ST",
        "12\tELM": "12\tELM",
        " ": "",
        None: None,
    },
    text.has_flat: {
        "12  OAK ST  APT 4": True,
        "12  OAK ST   ": False,
        "REMOVED": False,
    },
    text.stripped: {' "a b"\r\n': '"a b"', " \n": "", None: None},
    # Synthetic phone numbers.
    text.phone_digits: {
        "(100) 555-0001": "1005550001",
        "0000000000": None,
        "11005550001": None,
        "100": None,
        None: None,
    },
    dates.iso_date: {
        "2024-02-29": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "20240209", "2024-02-09\n", "0000-01-01", None]
        ),
    },
    dates.us_date: {
        "02/29/2024": datetime.date(2024, 2, 29),
        **dict.fromkeys(
            ["02/30/2024", "2/9/2024", "##/##/####", "2024-02-09", "02/09/2024 ", None]
        ),
    },
    voters.has_phone: {" ": True, "100": True, None: False},
    voters.race_label: {"M": "Two or more", "w": None, " ": None, None: None},
    voters.ethnicity_label: {"HL": "Hispanic/Latino", "nl": None, None: None},
}


def apply_column_function(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == list(
        CASES[function].values()
    )


def test_generation_bounds_are_inclusive(spark):
    bounds = {
        "ww2": (0, 1927),
        "postwar": (1928, 1945),
        "boomer1": (1946, 1954),
        "boomer2": (1955, 1964),
        "genx": (1965, 1980),
        "millennial": (1981, 1996),
        "zoomer": (1997, 2012),
        "gena": (2013, 9999),
        None: (None,),
    }
    expected = {year: name for name, years in bounds.items() for year in years}
    assert apply_column_function(spark, voters.generation, expected, "long") == list(
        expected.values()
    )


def test_names_share_key_iff_edit_distance_is_one(spark):
    names = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AÉ😀", repeat=size)
    ]
    keys = dict(
        zip(
            names,
            map(set, apply_column_function(spark, text.one_edit_keys, names)),
            strict=True,
        )
    )
    pairs_df = create_literal_df(spark, combinations(names, 2), "a string, b string")
    for a, b, distance in collect_tuples(
        pairs_df.withColumn("distance", levenshtein("a", "b"))
    ):
        assert bool(keys[a] & keys[b]) == (distance == 1)


def test_csv_line_matches_stdlib_writer(spark):
    values = [None, "", " a ", "a,b", 'a"b', "a\nb", "a\rb", "a\\", "é"]
    records = [
        list(record) for size in (1, 2) for record in product(values, repeat=size)
    ]

    def format_with_stdlib(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    def format_with_spark(fields):
        return delimited.csv_line(transform(fields, delimited.csv_field))

    assert apply_column_function(
        spark, format_with_spark, records, "array<string>"
    ) == [*map(format_with_stdlib, records)]


def three_fields(line):
    return when(
        delimited.has_field_count(line, lit(3)), delimited.parse_tsv_line(line, 3)
    )


def test_field_with_many_quotes_is_parsed_intact(spark):
    value = 'a"\t' * 50_000
    line = 'first\t"' + value.replace('"', '""') + '"\t'
    assert apply_column_function(spark, delimited.header_names, [line]) == [
        ["first", value, None]
    ]
    assert apply_column_function(spark, three_fields, [line]) == [
        ("first", value, None)
    ]


def test_tsv_validation_and_parsing_match_reference_on_short_lines(spark):
    lines = [
        "".join(line) for size in range(8) for line in product('a "\t', repeat=size)
    ]
    lines += [
        f'{token}\t"{token}"\t{token}'
        for token in ("\r", "\0", "#", "\\", "\\N", "\ufeff", "😀")
    ]
    expected = [reference_split_line(line) or () for line in lines]
    assert apply_column_function(spark, three_fields, lines) == [
        (*f,) if len(f) == 3 else None for f in expected
    ]


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_literal_df(spark, rows, "x string, y string").withColumn(
        "z", lit(None).cast("string")
    )
    digests = collect_tuples(df.select(*row_digest(["x", "y"]).values()))
    assert len(set(digests)) == len(rows)
    assert collect_tuples(df.select(*row_digest(["z", "y", "x"]).values())) == digests
