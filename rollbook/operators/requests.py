"""Validation of logged requests and batch evaluation of cross-tab requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    size,
    struct,
    when,
    zeroifnull,
)

from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of, first_matching_label, is_true
from rollbook.functions.dates import iso_date
from rollbook.functions.text import null_if_empty
from rollbook.functions.voters import CODE_LISTS, DIMENSIONS
from rollbook.operators.extracts import get_available_columns
from rollbook.operators.reports import PRECINCT_KEY
from rollbook.schema import CHANGE_FLAGS

CHANGES_ROUTE = "delta_csv"
CURRENT_ROUTE = "whole_csv"


def _contains_disallowed(array_col: str, allowed: Sequence[str]) -> Column:
    return exists(array_col, lambda name: ~is_true(name.isin(*allowed)))


def _apply_validation_rules(
    requests_df: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    return (
        requests_df.dropDuplicates(["request_id"])
        .withColumn("problem", first_matching_label(error_conditions))
        .withColumn("accepted", col("problem").isNull())
    )


def check_extract_requests(
    requests_df: DataFrame, table_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate and validate requests, adding `accepted` and `problem` (the first invalid field).

    `table_columns` may come from the history or from either published table.
    """
    change_cols = ("delta_date", *CHANGE_FLAGS)
    shared_cols = [
        "street_name",
        *(n for n in get_available_columns(table_columns) if n not in change_cols),
    ]
    is_changes_route = col("route") == CHANGES_ROUTE
    error_conditions = {
        "route": ~is_true(col("route").isin(CHANGES_ROUTE, CURRENT_ROUTE)),
        "county_id": col("county_id").isNull(),
        "delta_date": is_changes_route & iso_date("delta_date").isNull(),
        "column_names": when(
            is_changes_route,
            _contains_disallowed("column_names", [*shared_cols, *change_cols]),
        ).otherwise(_contains_disallowed("column_names", shared_cols)),
    }
    return _apply_validation_rules(requests_df, error_conditions)


def check_stats_requests(requests_df: DataFrame) -> DataFrame:
    """Validate a batch or stream of cross-tab requests. See `check_extract_requests`."""
    error_conditions = {
        "county_id": col("county_id").isNull(),
        "precinct_id": null_if_empty(col("precinct_id")).isNull(),
        "aggs": _contains_disallowed("aggs", DIMENSIONS),
        **{name: ~col(name).isin(*codes) for name, codes in CODE_LISTS.items()},
    }
    return _apply_validation_rules(requests_df, error_conditions)


def _build_query_specs(validated_df: DataFrame, *extra_fields: Column) -> DataFrame:
    """Pack each accepted request's query into a struct, so identical queries are evaluated once."""
    query = when(col("accepted"), struct(*PRECINCT_KEY, *DIMENSIONS, *extra_fields))
    return validated_df.select("request_id", "accepted", query.alias("question"))


def _join_requested_cells(queries_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Join each distinct query to its precinct's cells, flagging those that match its filters."""
    query = col("question")
    distinct_df = queries_df.select(
        query, *(query[name].alias(name) for name in PRECINCT_KEY)
    ).distinct()
    is_match = all_of(
        query[name].isNull() | (query[name] == col(name)) for name in DIMENSIONS
    )
    return distinct_df.join(cells_df, list(PRECINCT_KEY)).withColumn(
        "passes", is_true(is_match)
    )


def answer_stats_requests(validated_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute each accepted request's cross-tab from the output of `aggregate_demographic_cells`.

    Dimensions that a request does not group by are null. Requests matching no voters yield no rows.
    """
    group_by_all = ~is_true(size("aggs") > 0)
    queries_df = _build_query_specs(
        validated_df,
        *(
            (group_by_all | array_contains("aggs", n)).alias(f"by_{n}")
            for n in DIMENSIONS
        ),
    )
    group_cols = [
        when(col(f"question.by_{name}"), col(name)).alias(name) for name in DIMENSIONS
    ]
    results_df = (
        _join_requested_cells(queries_df, cells_df)
        .where("passes")
        .groupBy("question", *group_cols)
        .agg(F.sum("freq").alias("freq"))
    )
    return queries_df.join(results_df, "question").select(
        "request_id", "freq", *DIMENSIONS
    )


def compute_audience_sizes(validated_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Count the voters in each request's precinct, and those matching its filters.

    Both counts are null for a rejected request.
    """
    queries_df = _build_query_specs(validated_df)
    sizes_df = materialize(
        _join_requested_cells(queries_df, cells_df)
        .groupBy("question")
        .agg(
            F.sum("freq").alias("precinct_voters"),
            F.sum(when(col("passes"), col("freq"))).alias("matching_voters"),
        )
    )
    count_cols = [
        when(col("accepted"), zeroifnull(name)).alias(name)
        for name in ("precinct_voters", "matching_voters")
    ]
    return queries_df.join(sizes_df, "question", "left").select(
        "request_id", "accepted", *count_cols
    )
