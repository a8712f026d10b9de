"""Null-safe join utilities."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, shiftrightunsigned, xxhash64

from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of, column

# By default, Spark injects a runtime Bloom filter only for a scan of at least 10 GB and a creation
# side under 10 MB. The filter is fixed at 16 MB, so more keys mean more false positives.
_RUNTIME_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1p",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**27),
}


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = all_of(
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), keys_match, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but for groups of any size.

    The aggregates are materialized before being joined back. Spark can then broadcast them if they
    are small, or else apply skew join optimization, which it skips directly after an aggregation.
    The input is scanned twice.
    """
    totals_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(rows, materialize(totals_df), keys)


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join optimized for a low match rate in `rows`.

    `lookup_df` is materialized first, so Spark knows its size up front and avoids shuffling `rows`
    if it can broadcast. The join uses a single hash of all keys, because a runtime filter applies
    to only one join key, and a date or ID alone is not selective enough.
    """
    hash_cols = [
        key
        for key in keys
        if rows.schema[key].dataType == lookup_df.schema[key].dataType
    ]
    key_hash = shiftrightunsigned(xxhash64(lit(0), *map(column, hash_cols)), 1)
    key_aliases = {key: f"_right_{key}" for key in keys}
    materialized_df = materialize(
        lookup_df.withColumn("_key_hash", key_hash)
    ).withColumnsRenamed(key_aliases)
    # Spark builds a runtime filter only if the creation side has a comparison predicate.
    materialized_df = materialized_df.where(col("_key_hash") >= 0)
    # Use `least` instead of AND so Spark does not extract the exact comparisons as join keys.
    keys_match = least(
        lit(True),
        *(column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()),
    )
    joined_df = rows.join(materialized_df, (key_hash == col("_key_hash")) & keys_match)
    return joined_df.drop("_key_hash", *key_aliases.values())


def materialize_sparse_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize `join_sparse` with a runtime Bloom filter on the scan of `rows`.

    This drops unmatched rows before the shuffle even if `lookup_df` is too large to broadcast.
    """
    joined_df = join_sparse(rows, lookup_df, keys)
    with _temporary_conf(rows.sparkSession, _RUNTIME_FILTER_CONF):
        return materialize(joined_df)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
