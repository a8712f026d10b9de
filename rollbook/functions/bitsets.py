"""Bitsets of small integers, such as calendar indexes, stored as arrays of 64-bit words.

Unlike `collect_set`, a bitset union has a fixed size, so Spark aggregates it with codegen and
without sorting. `size` is the number of possible members, which range from 0 to `size - 1`.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    get,
    lit,
    shiftright,
    when,
    zeroifnull,
    zip_with,
)

from rollbook.functions.columns import is_true


def bit_mask(bit_index: Column) -> Column:
    """Return a word with only the bit at `bit_index` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def singleton(member: Column, size: int) -> Column:
    """Return a bitset containing only `member`."""
    return array(
        *(
            when(_word_index(member) == index, bit_mask(member)).otherwise(0)
            for index in _words(size)
        )
    )


def union(bitsets: Column, size: int) -> Column:
    """Aggregate a group's bitsets into their union. Inputs may be smaller than `size`."""
    return array(*(zeroifnull(bit_or(get(bitsets, index))) for index in _words(size)))


def either(left: Column, right: Column) -> Column:
    """Return the union of two bitsets, which may be null or differ in size."""
    merged = zip_with(left, right, lambda a, b: zeroifnull(a).bitwiseOR(zeroifnull(b)))
    return coalesce(merged, left, right)


def contains(bitset: Column, value: Column) -> Column:
    """Check whether the bitset contains `value`. Out-of-range values return false."""
    return is_true(get(bitset, _word_index(value)).bitwiseAND(bit_mask(value)) != 0)


def cardinality(bitset: Column) -> Column:
    """Count the set bits."""
    return aggregate(
        bitset, lit(0).cast("long"), lambda acc, word: acc + bit_count(word)
    )


def _words(size: int) -> range:
    return range(max(math.ceil(size / 64), 1))


def _word_index(member: Column) -> Column:
    return shiftright(member, 6)
