"""CSV export jobs: requested extracts, county rolls and walk lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.core.scratch import materialize
from rollbook.functions.dates import iso_date
from rollbook.operators.extracts import (
    build_extract_headers,
    build_extract_lines,
    select_columns,
)
from rollbook.operators.requests import CHANGES_ROUTE, check_extract_requests
from rollbook.sources.csv_files import read_csv, write_csv, write_csv_lines
from rollbook.sources.tables import Table


def filter_requested_partitions(
    table: Table, requests_df: DataFrame, route: str
) -> DataFrame:
    """Read only the date and county partitions referenced by the requests for `route`."""
    return table.read_named_by(
        requests_df.where(col("route") == route).select(_get_scope_columns(route))
    )


def _get_scope_columns(route: str) -> list[str]:
    return ["delta_date", "county_id"] if route == CHANGES_ROUTE else ["county_id"]


def process_extract_requests(
    table_df: DataFrame, requests_df: DataFrame, route: str, path: str
) -> DataFrame:
    """Write an extract for each valid request for `route`, from that route's published table.

    Extracts go to `path/extracts/request_id=N`, and rejected requests with their `problem` to
    `path/refused`. Returns the records written, as `request_id`, `is_header` and `csv_line`.
    """
    validated_df = check_extract_requests(
        requests_df.where(col("route") == route), table_df.columns
    )
    validated_df = materialize(validated_df)
    validated_df.where(~col("accepted")).write.parquet(f"{path}/refused")

    accepted_df = validated_df.where(col("problem").isNull() & (col("route") == route))
    accepted_df = accepted_df.withColumn("delta_date", iso_date("delta_date"))
    headers_df = build_extract_headers(table_df, accepted_df)
    lines_df = materialize(
        build_extract_lines(table_df, accepted_df, _get_scope_columns(route))
    )
    write_csv_lines(lines_df, headers_df, f"{path}/extracts", ["request_id"])

    def to_output_records(df: DataFrame, is_header: bool) -> DataFrame:
        return df.select("request_id", lit(is_header).alias("is_header"), "csv_line")

    return to_output_records(headers_df, True).unionByName(
        to_output_records(lines_df, False)
    )


def export_county_rolls(current_df: DataFrame, path: str) -> DataFrame:
    """Write each county's current rows under `path/county=N`, and return a scan of the files."""
    export_df = select_columns(current_df.dropna(subset="county_id"))
    write_csv(export_df, path, folders={"county": "county_id"})
    return read_csv(current_df.sparkSession, path, export_df.schema)


def export_walk_lists(arrivals_df: DataFrame, path: str) -> DataFrame:
    """Write `find_recent_arrivals` rows as one street-sorted file per precinct, and return them."""
    export_df = materialize(arrivals_df)
    write_csv(
        export_df,
        path,
        folders={"county": "county_id", "precinct": "precinct_abbrv"},
        order=("street_name", "res_street_address", "ncid"),
    )
    return export_df
