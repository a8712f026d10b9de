"""Column expressions that make partition values safe to use in folder names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, sha2, when

from rollbook.functions.columns import column

SURROGATE_PREFIX = "~~"

# Spark's path escaping can expand one byte to three, and most file systems cap names at 255 bytes.
_MAX_VALUE_LENGTH = 72

# Spark reads '' and the Hive default partition as null, and skips `._COPYING_` paths as incomplete.
_UNSAFE_VALUE_PATTERN = (
    rf"\A(?:|__HIVE_DEFAULT_PARTITION__)\z|\._COPYING_\z|\A{SURROGATE_PREFIX}"
)


def needs_surrogate(value: str | Column) -> Column:
    """Check whether a value would fail to round-trip through a partition folder name."""
    return (octet_length(value) > _MAX_VALUE_LENGTH) | column(value).rlike(
        _UNSAFE_VALUE_PATTERN
    )


def safe_partition_value(value: str | Column) -> Column:
    """Return the value if it is safe in a partition folder name, otherwise a SHA-256 surrogate."""
    surrogate = concat(lit(SURROGATE_PREFIX), sha2(value, 256))
    return when(needs_surrogate(value), surrogate).otherwise(column(value))
