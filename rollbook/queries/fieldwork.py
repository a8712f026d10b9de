"""Queries that build mailing, canvassing and call lists."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.operators import fieldwork
from rollbook.operators.extracts import select_columns
from rollbook.plans import exports
from rollbook.queries.definitions import (
    CURRENT_CTES,
    DEFAULT_COLUMNS,
    DOOR_ADDRESS,
    STREET_NAME,
)
from rollbook.queries.inputs import load_current
from rollbook.queries.snapshots import latest_snapshot
from rollbook.sources import csv_files


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statewide current roll as CSV and read it back."""
    roll = select_columns(load_current(spark, data_dir))
    path = f"{scratch_folder(spark, 'csv')}/roll"
    csv_files.write_csv(roll, path)
    return csv_files.read_csv(spark, path, roll.schema)


WRITE_CSV_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT * REPLACE (nullif(street_name, '') AS street_name)
    FROM (SELECT {", ".join(DEFAULT_COLUMNS)} FROM roll)
"""


def export_county_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current roll as CSV partitioned by county and read it back."""
    path = f"{scratch_folder(spark, 'export')}/counties"
    return exports.export_county_rolls(load_current(spark, data_dir), path)


EXPORT_COUNTY_ROLLS_SQL = f"{WRITE_CSV_SQL} WHERE county_id IS NOT NULL"


def household_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per address, so that each household is mailed or visited once."""
    return fieldwork.aggregate_households(load_current(spark, data_dir))


HOUSEHOLD_MAILING_LIST_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT county_id, precinct_abbrv, {DOOR_ADDRESS} AS address, count(DISTINCT ncid) AS voters,
           count(DISTINCT ncid) FILTER (full_phone_number IS NOT NULL) AS phone_voters,
           coalesce(string_agg(DISTINCT party_cd, ',' ORDER BY party_cd), '') AS parties
    FROM roll WHERE address <> '' AND county_id IS NOT NULL AND ncid IS NOT NULL GROUP BY ALL
"""


def canvass_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each precinct's addresses, sorted by street, into evenly sized turfs of at most 50."""
    return fieldwork.assign_turfs(load_current(spark, data_dir))


CANVASS_TURFS_SQL = f"""
    WITH {CURRENT_CTES},
    doors AS (
        SELECT county_id, precinct_abbrv, {DOOR_ADDRESS} AS address,
               coalesce(min(nullif(upper(trim(street_name, ' ')), '')), '') AS street
        FROM roll WHERE address <> '' AND county_id IS NOT NULL GROUP BY ALL
    )
    SELECT * EXCLUDE (total),
           ntile((total + 49) // 50) OVER (PARTITION BY county_id, precinct_abbrv
                                           ORDER BY street, address) AS turf
    FROM (SELECT *, count(*) OVER (PARTITION BY county_id, precinct_abbrv) AS total FROM doors)
"""


def stratified_phone_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of voters with a phone, stratified by county and party."""
    return fieldwork.sample_call_list(load_current(spark, data_dir))


def rake_phone_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so that voters with a phone match their county's marginal totals."""
    return fieldwork.compute_raked_phone_weights(load_current(spark, data_dir))


RAKE_PHONE_WEIGHTS_SQL = f"""
    WITH RECURSIVE {CURRENT_CTES},
    cells AS (
        SELECT county_id, generation, party, race, count(*) AS all_rows,
               count(*) FILTER (has_phone) AS phone_rows
        FROM voters WHERE county_id IS NOT NULL GROUP BY ALL
    ),
    raked AS (
        SELECT *, 0 AS step, CAST(1 AS DOUBLE) AS weight FROM cells
        UNION ALL
        SELECT * EXCLUDE (step, weight), step + 1,
               weight * sum(all_rows) OVER margin / nullif(sum(weight * phone_rows) OVER margin, 0)
        FROM raked WHERE step < 60
        WINDOW margin AS (PARTITION BY county_id, [generation, party, race][step % 3 + 1])
    )
    SELECT county_id, generation, party AS party_cd, race AS race_code, phone_rows, weight
    FROM raked WHERE step = 60 AND phone_rows > 0
"""


def recover_missing_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For active voters missing a precinct, suggest the most common precinct on their street."""
    return fieldwork.suggest_precincts(latest_snapshot(spark, data_dir))


RECOVER_MISSING_PRECINCTS_SQL = f"""
    WITH active AS (
        SELECT *, nullif(upper(trim({STREET_NAME}, ' ')), '') AS street,
               coalesce(trim(precinct_abbrv, ' '), '') <> '' AS is_placed
        FROM voter_snapshots
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM voter_snapshots)
          AND status_cd = 'A' AND ncid IS NOT NULL
    ),
    streets AS (
        SELECT county_id, zip_code, street, count(DISTINCT ncid) AS street_voters
        FROM active WHERE is_placed GROUP BY ALL
    ),
    best AS (
        SELECT county_id, zip_code, street, precinct_abbrv, count(DISTINCT ncid) AS support
        FROM active WHERE is_placed GROUP BY county_id, zip_code, street, precinct_abbrv
        QUALIFY row_number() OVER (PARTITION BY county_id, zip_code, street
                                   ORDER BY support DESC, precinct_abbrv) = 1
    )
    SELECT ncid, county_id, zip_code, street, precinct_abbrv AS suggested_precinct,
           coalesce(support, 0) AS support, coalesce(street_voters, 0) AS street_voters
    FROM (SELECT DISTINCT ncid, county_id, zip_code, street FROM active WHERE NOT is_placed)
    LEFT JOIN streets USING (county_id, zip_code, street)
    LEFT JOIN best USING (county_id, zip_code, street)
"""
