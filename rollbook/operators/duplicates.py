"""Detect voter ids that probably belong to the same person, using blocking and fuzzy matching.

Two rows match if they have the same birth year, first names within edit distance 1, and the same
last name or phone. Rows are blocked on birth year plus last name or phone, then grouped by first
name within each block. Similar names are found through `one_edit_keys`, so only matching pairs are
generated, regardless of block size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rollbook.core.ordering import task_count
from rollbook.core.scratch import materialize
from rollbook.functions.text import folded, null_if_empty, one_edit_keys, phone_digits
from rollbook.graphs.components import label_components

# Pair generation between large name groups is split into tiles of about this many ids per side.
_IDS_PER_TILE = 1000

_NAME_KEY = ["block", "first_name"]


def normalize_identities(snapshot: DataFrame) -> DataFrame:
    """Drop rows with a null id and normalize names and phone numbers for matching."""
    return snapshot.dropna(subset="ncid").withColumns(
        {
            "first_name": null_if_empty(folded("first_name")),
            "last_name": null_if_empty(folded("last_name")),
            "phone": phone_digits(),
        }
    )


def match_similar_names(
    names_df: DataFrame, block_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct pairs `a`, `b` with `first_name` within edit distance 1, in both orders.

    Both are structs of all columns except `block_cols`. Self-pairs are included. At most one name
    per character of the alphabet shares an edit key, which bounds the window size.
    """
    name_struct = struct(*(name for name in names_df.columns if name not in block_cols))
    names_sharing_key = collect_list("a").over(Window.partitionBy("key", *block_cols))
    fuzzy_pairs = (
        _explode_edit_keys(names_df)
        .select(*block_cols, "key", name_struct.alias("a"))
        .withColumn("sharing", names_sharing_key)
        .select(*block_cols, "a", explode("sharing").alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )
    return fuzzy_pairs.union(names_df.select(*block_cols, name_struct, name_struct))


def find_duplicate_pairs(
    snapshot: DataFrame, tile_ids: int = _IDS_PER_TILE
) -> DataFrame:
    """Return all matching id pairs with their agreement flags and minimum `name_distance`."""
    candidates = _get_block_candidates(snapshot)
    num_tiles = ceil(count("*") / tile_ids)
    name_groups = materialize(
        candidates.groupBy(*_NAME_KEY).agg(num_tiles.alias("tiles"))
    )
    ids_by_tile = (
        candidates.join(name_groups, _NAME_KEY)
        .groupBy(*_NAME_KEY, pmod(xxhash64("ncid"), "tiles").alias("tile"))
        .agg(collect_list("ncid").alias("ids"))
    )
    name_pairs = match_similar_names(name_groups, ["block"])
    name_distance = (col("a.first_name") != col("b.first_name")).cast("long")
    return (
        _explode_tiles(_explode_tiles(name_pairs, "a", ids_by_tile), "b", ids_by_tile)
        .repartition(
            task_count(snapshot.sparkSession), "block", "a", "tile_a", "tile_b"
        )
        .withColumn("ncid_a", explode("ids_a"))
        .withColumn("ncid_b", explode("ids_b"))
        .where(col("ncid_a") < col("ncid_b"))
        .groupBy("ncid_a", "ncid_b")
        .agg(
            bool_or(col("block.shares") == "last_name").alias("same_last_name"),
            bool_or(col("block.shares") == "phone").alias("same_phone"),
            F.min(name_distance).alias("name_distance"),
        )
    )


def cluster_duplicates(snapshot: DataFrame) -> DataFrame:
    """Assign each id a `person_id`, the minimum id in its connected component of matches.

    Each id is linked to the minimum id of its name group, which is linked to the minimum among the
    groups sharing an edit key. This gives the same components as pairwise edges in linear space.
    """
    candidates = _get_block_candidates(snapshot)
    name_groups = materialize(
        candidates.groupBy(*_NAME_KEY).agg(F.min("ncid").alias("a"))
    )
    intra_group_edges = candidates.join(name_groups, _NAME_KEY).select(
        "a", col("ncid").alias("b")
    )
    min_id_per_key = F.min("a").over(Window.partitionBy("key", "block"))
    inter_group_edges = _explode_edit_keys(name_groups).select(
        "a", min_id_per_key.alias("b")
    )
    ids = snapshot.select("ncid").dropna().distinct()
    return label_components(
        ids, col("ncid"), intra_group_edges.unionByName(inter_group_edges)
    ).select("ncid", col("least").alias("person_id"), col("size").alias("cluster_size"))


def _get_block_candidates(snapshot: DataFrame) -> DataFrame:
    """Return distinct `block`, `first_name` and `ncid` for the few blocks with multiple rows.

    Blocks are counted by hash; a collision is harmless, as it only retains an unneeded block.
    """
    blocking_keys = [
        struct("birth_year", lit(name).alias("shares"), col(name).alias("value"))
        for name in ("last_name", "phone")
    ]
    block_members = materialize(
        normalize_identities(snapshot)
        .where(col("birth_year").isNotNull() & col("first_name").isNotNull())
        .select(explode(array(*blocking_keys)).alias("block"), "first_name", "ncid")
        .where(col("block.value").isNotNull())
        .withColumn("block_hash", xxhash64("block"))
    )
    multi_row_blocks = materialize(
        block_members.groupBy("block_hash").count().where(col("count") > 1)
    )
    return materialize(
        block_members.join(multi_row_blocks, "block_hash")
        .select(*_NAME_KEY, "ncid")
        .distinct()
    )


def _explode_edit_keys(names_df: DataFrame) -> DataFrame:
    """Explode each name into its edit keys, repartitioning first to distribute the fan-out."""
    repartitioned_df = names_df.repartition(
        task_count(names_df.sparkSession), *names_df.columns
    )
    return repartitioned_df.withColumn("key", explode(one_edit_keys("first_name")))


def _explode_tiles(
    name_pairs: DataFrame, side: str, ids_by_tile: DataFrame
) -> DataFrame:
    """Explode each name pair into one row per tile of `side` and join that tile's ids."""
    tile_index = explode(sequence(lit(0), col(f"{side}.tiles") - 1))
    return (
        name_pairs.withColumn("first_name", col(f"{side}.first_name"))
        .withColumn("tile", tile_index)
        .join(ids_by_tile, [*_NAME_KEY, "tile"])
        .withColumnsRenamed({"tile": f"tile_{side}", "ids": f"ids_{side}"})
    )
