"""Queries that validate and process the logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.core.scratch import scratch_folder
from rollbook.functions.voters import CODE_LISTS, DIMENSIONS
from rollbook.operators import requests
from rollbook.operators.reports import aggregate_demographic_cells
from rollbook.plans.exports import process_extract_requests, filter_requested_partitions
from rollbook.queries.definitions import CHANGE_CTES, CURRENT_CTES, DEFAULT_COLUMNS
from rollbook.queries.inputs import (
    load_current,
    publish_temp_changes,
    publish_temp_current,
)
from rollbook.schema import CHANGE_FLAGS, STANDARD_COLUMNS
from rollbook.sources.datasets import load_table
from rollbook.sources.tables import Table

_CHANGE_COLUMNS = ["delta_date", *DEFAULT_COLUMNS, *CHANGE_FLAGS]

_VALIDATION_CTES = f"""
    checked_extracts AS (
        SELECT DISTINCT *, CASE
            WHEN (route IN ('delta_csv', 'whole_csv')) IS NOT TRUE THEN 'route'
            WHEN county_id IS NULL THEN 'county_id'
            WHEN route = 'delta_csv'
                 AND (CAST(try_cast(delta_date AS DATE) AS TEXT) = delta_date
                      AND length(delta_date) = 10) IS NOT TRUE THEN 'delta_date'
            WHEN NOT list_has_all(if(route = 'delta_csv', {_CHANGE_COLUMNS}, {DEFAULT_COLUMNS}),
                                  [coalesce(n, '') FOR n IN column_names]) THEN 'column_names'
        END AS problem
        FROM extract_requests
    ),
    checked_stats AS (
        SELECT DISTINCT *, CASE
            WHEN county_id IS NULL THEN 'county_id'
            WHEN coalesce(precinct_id, '') = '' THEN 'precinct_id'
            WHEN NOT list_has_all({list(DIMENSIONS)}, [coalesce(n, '') FOR n IN aggs]) THEN 'aggs'
            WHEN generation NOT IN {CODE_LISTS["generation"]} THEN 'generation'
            WHEN race NOT IN {CODE_LISTS["race"]} THEN 'race'
            WHEN ethnicity NOT IN {CODE_LISTS["ethnicity"]} THEN 'ethnicity'
        END AS problem
        FROM stats_requests
    )
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate extract and cross-tab requests, reporting the invalid field for each rejection."""

    def select_results(source: str, validated_df: DataFrame) -> DataFrame:
        return validated_df.select(
            lit(source).alias("source"), "request_id", "accepted", "problem"
        )

    extract_requests_df = load_table(spark, data_dir, "extract_requests")
    stats_requests_df = load_table(spark, data_dir, "stats_requests")
    return select_results(
        "extract",
        requests.check_extract_requests(extract_requests_df, STANDARD_COLUMNS),
    ).union(select_results("stats", requests.check_stats_requests(stats_requests_df)))


VALIDATE_REQUESTS_SQL = f"""
    WITH {_VALIDATION_CTES}
    SELECT 'extract' AS source, request_id, problem IS NULL AS accepted, problem
    FROM checked_extracts
    UNION ALL SELECT 'stats', request_id, problem IS NULL, problem FROM checked_stats
"""


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cross-tab for each valid request, using its precinct, filters and dimensions."""
    validated_df = requests.check_stats_requests(
        load_table(spark, data_dir, "stats_requests")
    )
    return requests.answer_stats_requests(
        validated_df, aggregate_demographic_cells(load_current(spark, data_dir))
    )


_GROUP_EXPRS = ", ".join(
    f"if(coalesce(len(aggs), 0) = 0 OR '{name}' IN aggs, v.{name}, NULL) AS {name}"
    for name in DIMENSIONS
)
_FILTER_PREDICATE = " AND ".join(
    f"(r.{name} IS NULL OR r.{name} = v.{name})" for name in DIMENSIONS
)

ANSWER_STATS_REQUESTS_SQL = f"""
    WITH {CURRENT_CTES}, {_VALIDATION_CTES}
    SELECT request_id, count(*) AS freq, {_GROUP_EXPRS}
    FROM checked_stats r JOIN voters v USING (county_id, precinct_id)
    WHERE problem IS NULL AND {_FILTER_PREDICATE}
    GROUP BY ALL
"""


def _build_extract_sql(
    table_name: str, route: str, allowed_columns: list[str], join_condition: str
) -> str:
    default_columns = [name for name in allowed_columns if name not in CHANGE_FLAGS]
    text_exprs = ", ".join(
        f"coalesce(CAST(t.{name} AS TEXT), '')" for name in allowed_columns
    )
    return rf"""
        WITH {CHANGE_CTES}, {_VALIDATION_CTES},
        asked AS (
            SELECT *, if(len(column_names) > 0, column_names, {default_columns}) AS chosen
            FROM checked_extracts WHERE problem IS NULL AND route = '{route}'
        ),
        answers AS (
            SELECT request_id, [[{text_exprs}][list_position({allowed_columns}, n)] FOR n IN chosen] AS fields
            FROM asked r JOIN {table_name} t ON {join_condition}
            WHERE coalesce(r.precinct_id, '') IN ('', t.precinct_abbrv)
        )
        SELECT request_id, true AS is_header, array_to_string(chosen, ',') AS csv_line FROM asked
        UNION ALL
        SELECT request_id, false, if(fields = [''], '""', array_to_string(
            [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f)
             FOR f IN fields], ','))
        FROM answers
    """


def _write_extracts(table: Table, data_dir: str, route: str) -> DataFrame:
    requests_df = load_table(table.spark, data_dir, "extract_requests")
    output_dir = scratch_folder(table.spark, "extracts")
    return process_extract_requests(
        filter_requested_partitions(table, requests_df, route),
        requests_df,
        route,
        output_dir,
    )


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change table, write the requested extracts, and return their records."""
    return _write_extracts(
        publish_temp_changes(spark, data_dir), data_dir, requests.CHANGES_ROUTE
    )


EXTRACT_CHANGES_SQL = _build_extract_sql(
    "changes",
    requests.CHANGES_ROUTE,
    _CHANGE_COLUMNS,
    "t.county_id = r.county_id AND CAST(t.delta_date AS TEXT) = r.delta_date",
)


def extract_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current table, write the requested extracts, and return their records."""
    return _write_extracts(
        publish_temp_current(spark, data_dir), data_dir, requests.CURRENT_ROUTE
    )


EXTRACT_CURRENT_SQL = _build_extract_sql(
    "roll", requests.CURRENT_ROUTE, DEFAULT_COLUMNS, "t.county_id = r.county_id"
)
