"""Voter eligibility rules and the five reporting dimensions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollbook.functions.columns import column, first_matching_label, lookup

ACTIVE = "A"
INACTIVE = "I"
UNAFFILIATED = "UNA"

# Last birth year (inclusive) of each generation. The youngest has no upper bound yet.
GENERATIONS = {
    "ww2": 1927,
    "postwar": 1945,
    "boomer1": 1954,
    "boomer2": 1964,
    "genx": 1980,
    "millennial": 1996,
    "zoomer": 2012,
    "gena": None,
}

# The roll's race and ethnicity codes, with their labels.
RACES = {
    "A": "Asian",
    "B": "Black",
    "I": "American Indian or Alaskan Native",
    "M": "Two or more",
    "O": "Other",
    "P": "Hawaiian or Pacific Islander",
    "U": "Undesignated",
    "W": "White",
}
ETHNICITIES = {
    "HL": "Hispanic/Latino",
    "NL": "Non-Hispanic/Latino",
    "UN": "Undesignated",
}

DIMENSIONS = ("generation", "party", "has_phone", "race", "ethnicity")

# Dimensions with a fixed set of allowed values. Party is excluded because parties change over time.
CODE_LISTS = {
    "generation": tuple(GENERATIONS),
    "race": tuple(RACES),
    "ethnicity": tuple(ETHNICITIES),
}


def is_active() -> Column:
    """Check whether the status exactly matches the active code. Returns null for a null status."""
    return col("status_cd") == ACTIVE


def is_eligible() -> Column:
    """Check whether the voter is active with a non-null precinct and race. Blanks are accepted."""
    return (
        is_active() & col("precinct_abbrv").isNotNull() & col("race_code").isNotNull()
    )


def generation(birth_year: str | Column = "birth_year") -> Column:
    """Map a birth year to its generation without range validation. Returns null for null input."""
    year = column(birth_year)
    return first_matching_label(
        {
            name: year.isNotNull() if last_year is None else year <= last_year
            for name, last_year in GENERATIONS.items()
        }
    )


def has_phone(phone: str | Column = "full_phone_number") -> Column:
    """Check whether the phone field is non-null, without validating its contents."""
    return column(phone).isNotNull()


def race_label(code: str | Column = "race_code") -> Column:
    """Return the label for a race code, or null if the code is unknown."""
    return lookup(RACES, code)


def ethnicity_label(code: str | Column = "ethnic_code") -> Column:
    """Return the label for an ethnicity code, or null if the code is unknown."""
    return lookup(ETHNICITIES, code)


def dimension_columns() -> list[Column]:
    """Return the five reporting dimensions as aliased columns, leaving source codes unchanged."""
    exprs = (
        generation(),
        col("party_cd"),
        has_phone(),
        col("race_code"),
        col("ethnic_code"),
    )
    return [expr.alias(name) for name, expr in zip(DIMENSIONS, exprs, strict=True)]
