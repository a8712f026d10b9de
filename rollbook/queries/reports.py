"""Lookups and demographic reports on the current roll."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.functions.voters import DIMENSIONS
from rollbook.operators import extracts, reports
from rollbook.queries.definitions import (
    CURRENT_CTES,
    DEFAULT_COLUMNS,
    ETHNICITY_LABELS,
    RACE_LABELS,
)
from rollbook.queries.inputs import load_current
from rollbook.sources.tables import Table

_DIMENSIONS = ", ".join(DIMENSIONS)


def list_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counties that have current voters, sorted by name."""
    return reports.counties(load_current(spark, data_dir))


LIST_COUNTIES_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT DISTINCT county_id, county_desc AS county_name FROM roll ORDER BY county_name, county_id
"""


def list_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precincts in each county that have current voters."""
    return reports.precincts(load_current(spark, data_dir))


LIST_PRECINCTS_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT DISTINCT county_id, precinct_abbrv AS precinct_id, precinct_desc
    FROM roll WHERE county_id IS NOT NULL ORDER BY ALL
"""


def list_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct party codes on the current roll."""
    return reports.parties(load_current(spark, data_dir))


LIST_PARTIES_SQL = (
    f"WITH {CURRENT_CTES} SELECT DISTINCT party_cd FROM roll ORDER BY ALL"
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the default extract columns from the current roll."""
    return extracts.select_columns(load_current(spark, data_dir))


SELECT_COLUMNS_SQL = (
    f"WITH {CURRENT_CTES} SELECT {', '.join(DEFAULT_COLUMNS)} FROM roll"
)


def demographic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current voter's five demographic dimensions, with race and ethnicity labels."""
    return reports.build_demographic_view(load_current(spark, data_dir))


DEMOGRAPHIC_VIEW_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT *, {RACE_LABELS}[race] AS race_label, {ETHNICITY_LABELS}[ethnicity] AS ethnicity_label
    FROM voters
"""


def filter_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the demographic view to current voters without a phone number."""
    return reports.filter_demographics(
        demographic_view(spark, data_dir), has_phone=False
    )


FILTER_DEMOGRAPHICS_SQL = f"{DEMOGRAPHIC_VIEW_SQL} WHERE NOT has_phone"


def precinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's cross-tab over all five dimensions."""
    return reports.build_cross_tab(load_current(spark, data_dir))


PRECINCT_STATS_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT county_id, precinct_id, count(*) AS freq, {_DIMENSIONS}
    FROM voters WHERE county_id IS NOT NULL
    GROUP BY ALL ORDER BY county_id, precinct_id, {_DIMENSIONS}
"""


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cross-tab at precinct, county and state level, and read the table back."""
    table = Table(spark, scratch_folder(spark, "cube"), partition_by=("area_level",))
    table.replace(reports.demographic_cube(load_current(spark, data_dir)))
    return table.read()


_GROUPED_BY = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in DIMENSIONS
)

DEMOGRAPHIC_CUBE_SQL = f"""
    WITH {CURRENT_CTES}
    SELECT CASE WHEN grouping(precinct_id) = 0 THEN 'precinct'
                WHEN grouping(county_id) = 0 THEN 'county' ELSE 'state' END AS area_level,
           concat_ws(',', {_GROUPED_BY}) AS grouped_by,
           county_id, precinct_id, {_DIMENSIONS}, count(*) AS freq
    FROM voters GROUP BY ROLLUP (county_id, precinct_id), CUBE ({_DIMENSIONS})
    HAVING count(*) > 0
"""
