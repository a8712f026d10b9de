"""Column names and types of the voter roll and its derived tables."""

from collections.abc import Iterable

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Columns required in every source file. Any others pass through as strings.
REQUIRED_COLUMNS = (
    "ncid",
    "county_id",
    "county_desc",
    "precinct_abbrv",
    "precinct_desc",
    "status_cd",
    "res_street_address",
    "birth_year",
    "party_cd",
    "full_phone_number",
    "race_code",
    "ethnic_code",
)

# The publisher's standard layout, in file order.
STANDARD_COLUMNS = (
    *REQUIRED_COLUMNS,
    "last_name",
    "first_name",
    "zip_code",
    "registr_dt",
    "mail_address",
)

INTEGER_COLUMNS = ("county_id", "birth_year")

# Code, geography and date columns, which have low cardinality even in a large roll.
CODED_COLUMNS = (
    "county_id",
    "county_desc",
    "precinct_abbrv",
    "precinct_desc",
    "status_cd",
    "birth_year",
    "party_cd",
    "race_code",
    "ethnic_code",
    "zip_code",
    "registr_dt",
)

# Composite key of a voter's location. Precinct codes are unique only within a county.
LOCATION_KEY = ("county_id", "precinct_abbrv")

# The move flag for each level of the location key, from coarse to fine.
MOVE_FLAGS = {"county_id": "moved_counties", "precinct_abbrv": "moved_precincts"}

CHANGE_FLAGS = ("new_registration", *MOVE_FLAGS.values())

# Columns added by the jobs. These names are reserved and cannot be used in a source file.
ADDED_COLUMNS = (
    "source",
    "snapshot_date",
    "delta_date",
    "street_name",
    "write_id",
    *CHANGE_FLAGS,
)


def build_roll_schema(columns: Iterable[str] = STANDARD_COLUMNS) -> StructType:
    """Build the schema for source columns: long for `INTEGER_COLUMNS`, string for all others."""
    return StructType(
        [
            StructField(name, LongType() if name in INTEGER_COLUMNS else StringType())
            for name in columns
        ]
    )
