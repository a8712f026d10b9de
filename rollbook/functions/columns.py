"""General building blocks for Column expressions."""

import operator
import zlib
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    when,
    xxhash64,
)


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding floating-point precision loss."""
    return call_function("div", dividend, lit(divisor))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def lookup(mapping: Mapping[str, str], key: str | Column) -> Column:
    """Look up a key in a small static mapping, returning null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, column(key))


def row_digest(column_names: Iterable[str]) -> dict[str, Column]:
    """Compute a 128-bit hash of the given columns, split into `digest_0` and `digest_1`.

    Shuffling the hash instead of a wide row makes full-row comparisons cheap. Spark's hash skips
    nulls, so each non-null value is prefixed with a column tag. As a result, (null, 'a') and
    ('a', null) hash differently, while column order and all-null columns have no effect.
    """
    hash_inputs = []
    for name in sorted(column_names):
        hash_inputs += [
            when(column(name).isNotNull(), zlib.crc32(name.encode())),
            column(name),
        ]
    return {f"digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}
