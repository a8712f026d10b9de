"""Data quality queries on snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.functions.voters import CODE_LISTS
from rollbook.operators import quality
from rollbook.plans.quarantine import get_quarantine_table, validate_and_quarantine
from rollbook.schema import STANDARD_COLUMNS
from rollbook.sources.datasets import load_history


def validate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and return row counts by date, county and validation outcome."""
    quarantine_table = get_quarantine_table(
        spark, output_dir or scratch_folder(spark, "quarantine")
    )
    return validate_and_quarantine(load_history(spark, data_dir), quarantine_table)


VALIDATE_SNAPSHOTS_SQL = f"""
    SELECT snapshot_date, county_id, outcome,
           outcome NOT IN ('not_active', 'no_precinct', 'no_race') AS eligible, count(*) AS freq
    FROM (
        SELECT *, CASE
            WHEN status_cd IS DISTINCT FROM 'A' THEN 'not_active'
            WHEN precinct_abbrv IS NULL THEN 'no_precinct'
            WHEN race_code IS NULL THEN 'no_race'
            WHEN ncid IS NULL THEN 'no_key'
            WHEN county_id IS NULL THEN 'no_county'
            WHEN trim(precinct_abbrv, ' ') = '' THEN 'blank_precinct'
            WHEN race_code NOT IN {CODE_LISTS["race"]} THEN 'bad_race'
            WHEN ethnic_code NOT IN {CODE_LISTS["ethnicity"]} THEN 'bad_ethnicity'
            ELSE 'ok' END AS outcome
        FROM voter_snapshots
    )
    GROUP BY ALL
"""


def profile_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and maximum length, by snapshot and column."""
    return quality.profile_columns(load_history(spark, data_dir))


PROFILE_SNAPSHOT_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(*) FILTER (trim(v, ' ') = '') AS blank_count,
           count(DISTINCT v) AS distinct_count, max(length(v)) AS max_length
    FROM (SELECT snapshot_date, CAST({name} AS TEXT) AS v FROM voter_snapshots) GROUP BY ALL
    """ for name in STANDARD_COLUMNS)


def duplicate_voter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voter IDs duplicated within a snapshot, which cause change rows to fan out."""
    return quality.find_duplicate_ids(load_history(spark, data_dir))


DUPLICATE_VOTER_IDS_SQL = """
    SELECT snapshot_date, ncid, count(*) AS row_count, count(DISTINCT v) AS versions,
           count(DISTINCT row(county_id, precinct_abbrv)) AS locations,
           count(*) FILTER (status_cd = 'A' AND precinct_abbrv IS NOT NULL
                            AND race_code IS NOT NULL) AS eligible_rows
    FROM voter_snapshots v WHERE ncid IS NOT NULL GROUP BY snapshot_date, ncid HAVING count(*) > 1
"""
