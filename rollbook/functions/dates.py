"""Strict date parsing that returns null for invalid input, regardless of session settings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from rollbook.functions.columns import column


def iso_date(text: str | Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    text = column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def us_date(text: str | Column) -> Column:
    """Parse a date in strict MM/DD/YYYY format, returning null if it is invalid."""
    text = column(text)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso_text.try_cast("date")
    )
