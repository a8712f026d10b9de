"""Type inference for string columns, based on all values rather than a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, zeroifnull

from rollbook.functions.columns import column, first_matching_label
from rollbook.functions.dates import iso_date

# Values with a leading zero are treated as codes, since a numeric cast would drop the zero.
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"

# Candidate column types in order of precedence, each mapped to the value types it can hold.
_COMPATIBLE_TYPES = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
}


def infer_types(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in `RollFiles.cells`, per date and column."""
    key = ["snapshot_date", "column_name"]
    return (
        cells.groupBy(*key, _infer_value_type(col("value")).alias("own_type"))
        .count()
        .join(headers, key, "right")
        .groupBy(*key)
        .agg(
            _resolve_common_type(col("own_type")).alias("inferred_type"),
            zeroifnull(F.sum("count")).alias("value_count"),
        )
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all of its values.

    Readers load unknown columns as strings to prevent type drift between deliveries. Use this for
    analyses that need those columns typed. Triggers a full scan.
    """
    if not columns:
        return df
    value_types = df.select(
        *(_infer_value_type(column(name)).alias(name) for name in columns)
    )
    types = value_types.agg(
        *(_resolve_common_type(column(name)).alias(name) for name in columns)
    ).first()
    return df.withColumns({name: column(name).cast(types[name]) for name in columns})


def _infer_value_type(value: Column) -> Column:
    """Return the inferred type name of a single value, or null if the value is null."""
    return first_matching_label(
        {
            # Fast path: the first character identifies most strings without a regex match.
            "string": ~F.ascii(value).isin(*map(ord, "-0123456789tTfF")),
            "bigint": value.rlike(rf"\A{_INTEGER_PATTERN}\z"),
            "double": value.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"),
            "boolean": value.rlike(r"(?i)\A(?:true|false)\z"),
            "date": iso_date(value).isNotNull(),
            "other": value.isNotNull(),
        }
    )


def _resolve_common_type(value_type: Column) -> Column:
    """Aggregate to the first type compatible with all values in a group, defaulting to string."""
    checks = {
        name: every(value_type.isin(*types))
        for name, types in _COMPATIBLE_TYPES.items()
    }
    return first_matching_label(checks, otherwise="string")
