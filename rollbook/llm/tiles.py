"""Split per-bucket searches into tasks of bounded size, regardless of bucket skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.frames import materialize_and_clean_shuffle

TILE_KEY = ("bucket", "probe_part", "target_part")


def replicate_into_tiles(
    df: DataFrame, id_col: str, tile_size: int, weight: Column | int = 1
) -> DataFrame:
    """Replicate each `bucket`'s rows into tiles so every probe-target pair occurs exactly once.

    `df` must have the flags `is_probe` and `is_target`, and is scanned twice. In the result, the
    flags give a row's roles in the tile identified by `TILE_KEY`. A tile's total `weight` per role
    is at most about `tile_size`. A bucket within these limits is one tile and is not replicated.
    """
    weight = least(lit(weight), lit(tile_size))
    part_counts = df.groupBy("bucket").agg(
        ceil(F.sum(when(col("is_probe"), weight)) / tile_size).alias("probe_parts"),
        ceil(F.sum(when(col("is_target"), weight)) / tile_size).alias("target_parts"),
    )
    skewed_buckets = materialize_and_clean_shuffle(
        part_counts.where(greatest("probe_parts", "target_parts") > 1)
    )
    probe_parts = greatest("probe_parts", lit(1))
    target_parts = greatest("target_parts", lit(1))
    probe_salt = pmod(xxhash64(id_col), probe_parts)
    target_salt = pmod(xxhash64(lit(1), id_col), target_parts)

    def part_ids(role_col: str, count: Column) -> Column:
        return when(col(role_col), sequence(lit(0), count - 1)).otherwise(array())

    def make_tile(probe_part: Column, target_part: Column) -> Column:
        return struct(probe_part.alias("probe_part"), target_part.alias("target_part"))

    probe_tiles = transform(
        part_ids("is_probe", target_parts), lambda part: make_tile(probe_salt, part)
    )
    target_tiles = transform(
        part_ids("is_target", probe_parts), lambda part: make_tile(part, target_salt)
    )
    target_only_tiles = F.filter(
        target_tiles, lambda t: ~col("is_probe") | (t["probe_part"] != probe_salt)
    )
    role_flags = {
        "is_probe": col("is_probe") & (col("probe_part") == probe_salt),
        "is_target": col("is_target") & (col("target_part") == target_salt),
    }
    return (
        df.join(skewed_buckets, "bucket", "left")
        .select("*", inline(concat(probe_tiles, target_only_tiles)))
        .withColumns(role_flags)
        .drop("probe_parts", "target_parts")
    )
