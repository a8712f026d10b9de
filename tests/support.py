"""Synthetic voter roll builders and single-machine reference implementations for tests."""

import contextlib
import datetime
import inspect
import io
import re
import zipfile
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.types import DateType, StructField, StructType

from rollbook.core.rows import create_literal_df
from rollbook.schema import (
    INTEGER_COLUMNS,
    REQUIRED_COLUMNS,
    STANDARD_COLUMNS,
    build_roll_schema,
)

HISTORY_SCHEMA = StructType(
    [StructField("snapshot_date", DateType()), *build_roll_schema()]
)

TABLES = (
    "voter_snapshots",
    "download_folders",
    "roll_archives",
    "staged_files",
    "roll_lines",
    "extract_requests",
    "stats_requests",
)


def day(number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=number)


def make_voter(ncid, day_number=1, county=1, precinct="01", status="A", **values):
    """Build a synthetic voter row, eligible by default, for the snapshot on `day(day_number)`."""
    return {
        **dict.fromkeys(HISTORY_SCHEMA.names),
        "snapshot_date": day(day_number),
        "ncid": ncid,
        "county_id": county,
        "precinct_abbrv": precinct,
        "status_cd": status,
        "res_street_address": "12 OAK ST  ",
        "race_code": "U",
        **values,
    }


def create_history_df(spark, rows):
    values = [tuple(row[name] for name in HISTORY_SCHEMA.names) for row in rows]
    return create_literal_df(spark, values, HISTORY_SCHEMA)


def numbers(spark, *values, name="n"):
    return create_literal_df(spark, [(value,) for value in values], f"{name} int")


def format_roll_line(row, columns=STANDARD_COLUMNS):
    fields = ("" if row.get(name) is None else str(row[name]) for name in columns)
    return "\t".join('"' + field.replace('"', '""') + '"' for field in fields)


def format_roll_text(rows, columns=STANDARD_COLUMNS, line_end="\r\n"):
    return "".join(
        line + line_end
        for line in ["\t".join(columns), *(format_roll_line(r, columns) for r in rows)]
    )


def zip_text(text, member="roll.txt"):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("layout.txt", "not a roll")
        archive.writestr(
            member, text.encode("windows-1252") if isinstance(text, str) else text
        )
    return buffer.getvalue()


def zstd(text):
    return zstandard.compress(text.encode() if isinstance(text, str) else text)


def write_download(work_dir, folder, etag, *archives):
    """Write archives and an optional ETag to a download folder under `work_dir`."""
    path = Path(work_dir) / "downloads" / str(folder)
    path.mkdir(parents=True, exist_ok=True)
    if etag is not None:
        (path / "etag").write_text(etag)
    for number, content in enumerate(archives, start=1):
        (path / f"volume {number}.zip").write_bytes(content)


def reference_split_line(line):
    """Split a tab-separated line into field values, or return None if it is malformed."""
    fields = re.findall(r'("(?:[^"]|"")*"|[^\t"]*)\t', line + "\t")
    if "\t".join(fields) != line:
        return None
    return [(f[1:-1].replace('""', '"') if '"' in f else f) or None for f in fields]


def reference_parse_roll(content, is_zip):
    """Parse a compressed roll into a header and untyped rows, or return None if it is invalid."""
    try:
        if is_zip:
            text = (
                zipfile.ZipFile(io.BytesIO(content))
                .read("roll.txt")
                .decode("windows-1252")
            )
        else:
            text = zstandard.decompress(content, max_output_size=1 << 26).decode()
    except (zipfile.BadZipFile, KeyError, UnicodeDecodeError, zstandard.ZstdError):
        return None
    records = [reference_split_line(line) for line in re.split("\r?\n", text) if line]
    if None in records:
        return None
    header, *body = records or [[]]
    if not set(REQUIRED_COLUMNS) <= set(header) or any(
        len(r) != len(header) for r in body
    ):
        return None
    rows = [dict(zip(header, record, strict=True)) for record in body]
    integer_fields = (
        row[name] for row in rows for name in INTEGER_COLUMNS if row[name]
    )
    return (
        (header, rows)
        if all(re.fullmatch("-?[0-9]{1,18}", n) for n in integer_fields)
        else None
    )


def typed(row, columns):
    return tuple(
        int(row[c]) if c in INTEGER_COLUMNS and row[c] else row.get(c) for c in columns
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_reference_sql(query):
    """Return the reference SQL defined in the query's module, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert to_multiset(df.collect()) == to_multiset(expected_rows)


def get_file_mtimes(directory):
    """Map each file under a directory to its modification time, to check that no files changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
