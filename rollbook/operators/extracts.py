"""Extracts of the change table and the current table, with caller-selected columns."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    explode,
    lit,
    size,
    struct,
    transform,
    when,
)

from rollbook.core.ordering import task_count
from rollbook.core.rows import where_equal
from rollbook.functions.columns import column
from rollbook.functions.delimited import csv_field, csv_line
from rollbook.functions.text import null_if_empty
from rollbook.schema import CHANGE_FLAGS

# Columns that come first in the default column order.
_LEADING_COLUMNS = ("delta_date", "county_id", "precinct_abbrv", "street_name")

# Lineage columns that trace a row to its source delivery. Not exposed to callers.
_METADATA_COLUMNS = ("snapshot_date", "source")


def get_available_columns(table_columns: Sequence[str]) -> list[str]:
    """Return the columns that a caller may request."""
    return [name for name in table_columns if name not in _METADATA_COLUMNS]


def get_default_columns(table_columns: Sequence[str]) -> list[str]:
    """Return date, county, precinct and street, then other roll columns, excluding change flags."""
    available = get_available_columns(table_columns)
    remaining = [
        name for name in available if name not in (*_LEADING_COLUMNS, *CHANGE_FLAGS)
    ]
    return [name for name in _LEADING_COLUMNS if name in available] + remaining


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select `columns` in order, or the default columns. Raise ValueError for unknown names."""
    available = get_available_columns(df.columns)
    unknown = [name for name in columns or () if name not in available]
    if unknown:
        raise ValueError(f"Unknown columns {unknown}; choose from {available}")
    return df.select(*map(column, columns or get_default_columns(available)))


def extract(
    df: DataFrame,
    county_id: int,
    precinct_id: str | None = None,
    columns: Sequence[str] | None = None,
    delta_date: datetime.date | None = None,
) -> DataFrame:
    """Return the rows for one county or precinct. For the change table, also pass `delta_date`."""
    filtered_df = where_equal(
        df,
        delta_date=delta_date,
        county_id=county_id,
        precinct_abbrv=precinct_id or None,
    )
    return select_columns(filtered_df, columns)


def _resolve_requested_columns(requests: DataFrame, df: DataFrame) -> DataFrame:
    requested = when(size("column_names") > 0, col("column_names"))
    default = lit(get_default_columns(df.columns))
    return requests.withColumn("column_names", requested.otherwise(default))


def build_extract_headers(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `request_id` and header `csv_line` for each accepted request."""
    header = csv_line(transform("column_names", csv_field))
    return _resolve_requested_columns(requests, df).select(
        "request_id", header.alias("csv_line")
    )


def build_extract_lines(
    df: DataFrame, requests: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return the `request_id` and `csv_line` for every row matching an accepted request.

    A request specifies values for `scope_cols`, an optional `precinct_id`, and `column_names`.
    All requests are served in one batch using joins, so their values are only ever treated as data.
    """
    available = get_available_columns(df.columns)
    positions = transform(
        "column_names", lambda name: array_position(lit(available), name)
    )
    resolved_requests = _resolve_requested_columns(requests, df).select(
        "request_id",
        *scope_cols,
        _area(null_if_empty(col("precinct_id"))).alias("_area"),
        positions.cast("array<int>").alias("_places"),
    )
    # Give each row a precinct key and a county-wide key, so it only joins to relevant requests.
    area_keys = array(_area(col("precinct_abbrv")), _area(lit(None).cast("string")))
    join_key = [*scope_cols, "_area"]
    string_values = array(*(column(name).cast("string") for name in available))
    selected_values = transform(
        "_places", lambda position: element_at("_texts", position)
    )
    return (
        df.withColumn("_area", explode(area_keys))
        .join(resolved_requests, join_key, "left_semi")
        # Many requests may target one area, so repartition before the join fans out to avoid skew.
        .repartition(task_count(df.sparkSession))
        .select(*join_key, string_values.alias("_texts"))
        .join(resolved_requests, join_key)
        .withColumn("_fields", transform(selected_values, csv_field))
        .select("request_id", csv_line(col("_fields")).alias("csv_line"))
    )


def _area(precinct: Column) -> Column:
    """Wrap a precinct in a struct to make a null-safe join key. Null means the whole county."""
    return struct(precinct.alias("precinct"))
