"""Features derived from a single voter roll row."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when, year

from rollbook.functions.columns import is_true
from rollbook.functions.text import has_flat
from rollbook.functions.voters import GENERATIONS, generation, has_phone

# A birth year that implies an age outside this range is treated as a placeholder.
_YOUNGEST, _OLDEST = 16, 110


def plausible_generation() -> Column:
    """Return the voter's generation, or null if the birth year is a placeholder."""
    age = year("snapshot_date").cast("double") - col("birth_year")
    return when(age.between(_YOUNGEST, _OLDEST), generation())


def generation_features() -> dict[str, Column]:
    """One-hot encode the `generation` column as boolean flags."""
    return {f"is_{name}": col("generation").eqNullSafe(name) for name in GENERATIONS}


def contact_features() -> dict[str, Column]:
    """Return flags for whether the voter has a phone number and whether they live in a flat."""
    return {"has_phone": has_phone(), "has_flat": is_true(has_flat())}
