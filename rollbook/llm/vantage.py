"""Find near-duplicate 64-bit fingerprints by Hamming distance, using vantage-point trees.

Each node splits its fingerprints into those inside and outside a radius around its vantage point.
By the triangle inequality, a query only has to visit both branches if it is near that boundary.
A tree's upper levels partition the fingerprints into shards, and each shard builds the lower ones.

Over all 64 bits, two thirds of queries fall within four bits of a boundary, so little is pruned.
Three trees are used instead, each measuring distance on one band of a third of the bits. Two
fingerprints within four bits are within one bit on the first or second band, or equal on the last.
No pair is missed, and at most a third of the queries visit both branches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.core.ordering import task_count
from rollbook.llm.arrays import expand_ranges, lengths_to_offsets, is_run_start, mix64
from rollbook.llm.blocks import Columns, map_batches, broadcast_with_code
from rollbook.llm.frames import materialize_and_clean_shuffle
from rollbook.llm.tiles import TILE_KEY, replicate_into_tiles
from rollbook.llm.union_find import DisjointSet

# Bits 0 to 20, 21 to 41 and 42 to 63.
_BAND_MASKS = (0x00000000001FFFFF, 0x000003FFFFE00000, 0xFFFFFC0000000000)

SHARD_SIZE = 16_384

# The upper levels are fitted to a sample, which affects shard balance but not the result.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1_000_000

_LEAF_SIZE = 16
_SEARCHES_PER_STEP = 4096
_PAIRS_PER_STEP = 500_000


class VantagePointTree:
    """A complete binary tree over `points`, using Hamming distance on the bits of `mask`.

    Node n has inner child 2n and outer child 2n + 1. Its vantage point is one of its own points,
    and its radius is the distance that splits them most evenly.
    """

    def __init__(self, points: np.ndarray, mask: int, leaf_size: float) -> None:
        self.mask = np.uint64(mask)
        self.depth = round(math.log2(max(len(points) / leaf_size, 1)))
        self.vantages = np.zeros(1 << self.depth, dtype=np.uint64)
        self.radii = np.zeros(1 << self.depth, dtype=np.int8)

        points = points[np.argsort(mix64(points))]
        nodes = np.ones(len(points), dtype=np.int64)
        num_bins = mask.bit_count() + 1
        for level in range(self.depth):
            first_node = 1 << level
            # Each node keeps the last point assigned to it. Rolling varies that choice by level.
            self.vantages[np.roll(nodes, first_node)] = np.roll(points, first_node)
            bins = (nodes - first_node) * num_bins + self._beyond(points, nodes)
            cumulative = (
                np.bincount(bins, minlength=first_node * num_bins)
                .reshape(first_node, num_bins)
                .cumsum(1)
            )
            self.radii[first_node : 2 * first_node] = np.abs(
                2 * cumulative - cumulative[:, -1:]
            ).argmin(1)
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf each point belongs to."""
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def visits(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf that may hold a neighbour within `reach` bits."""
        indexes = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            margins = self._beyond(points[indexes], nodes)
            visit_inner = margins <= reach
            visit_outer = margins > -reach
            indexes = np.concatenate((indexes[visit_inner], indexes[visit_outer]))
            nodes = np.concatenate((2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1))
        return indexes, nodes - (1 << self.depth)

    def _beyond(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each point's distance to its node's vantage point, minus the node's radius."""
        distances = np.bitwise_count((points ^ self.vantages[nodes]) & self.mask)
        return distances.view(np.int8) - self.radii[nodes]


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same components as all pairs within `max_distance` bits.

    `points` must be a materialised table of distinct `fingerprint` values. Each is a target in its
    own shard, and a probe there and in every later shard its search radius overlaps. Shards skewed
    by a dense cluster are searched in tiles. Each tile emits a spanning forest, not all its pairs.
    """
    spark = points.sparkSession
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(points.count(), 1), 0.5
    )
    sample = _unsigned_fingerprints(
        points.select("fingerprint").sample(fraction, seed=0).toArrow()
    )
    leaf_size = max(fraction * shard_size, 2)
    trees = broadcast_with_code(
        spark, [VantagePointTree(sample, m, leaf_size) for m in _BAND_MASKS]
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for fingerprints in map(_unsigned_fingerprints, batches):
            for band, tree in enumerate(trees.value):
                indexes, leaves = tree.visits(
                    fingerprints, _search_radius(max_distance, band)
                )
                shard_offsets = leaves - tree.homes(fingerprints)[indexes]
                yield {
                    "bucket": leaves[shard_offsets >= 0] * len(_BAND_MASKS) + band,
                    "fingerprint": fingerprints[indexes[shard_offsets >= 0]].view(
                        np.int64
                    ),
                    "is_target": shard_offsets[shard_offsets >= 0] == 0,
                }

    schema = "bucket long, fingerprint long, is_target boolean"
    routed = materialize_and_clean_shuffle(
        map_batches(points.select("fingerprint"), schema, route_to_shards)
    )
    return (
        replicate_into_tiles(
            routed.withColumn("is_probe", lit(True)), "fingerprint", 4 * shard_size
        )
        .repartition(task_count(spark), *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _search_tile(tile, max_distance), "a long, b long")
    )


def _search_radius(max_distance: int, band: int) -> int:
    """Return a band's search radius. A pair outside all three radii exceeds `max_distance`."""
    return max(max_distance - band, 0) // len(_BAND_MASKS)


def _search_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    # Sort so that a retried task produces the same forest.
    tile = tile.sort_by("fingerprint")
    points = _unsigned_fingerprints(tile)
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_probe", "is_target")
    )
    band = tile["bucket"][0].as_py() % len(_BAND_MASKS)
    tree = VantagePointTree(points[targets], _BAND_MASKS[band], _LEAF_SIZE)
    target_leaves = tree.homes(points[targets])
    targets = targets[np.argsort(target_leaves)]
    sizes = np.bincount(target_leaves, minlength=1 << tree.depth)
    starts = lengths_to_offsets(sizes)

    forest = DisjointSet(len(points))
    for offset in range(0, len(probes), _SEARCHES_PER_STEP):
        batch = probes[offset : offset + _SEARCHES_PER_STEP]
        indexes, leaves = tree.visits(points[batch], _search_radius(max_distance, band))
        splits = np.flatnonzero(
            is_run_start(lengths_to_offsets(sizes[leaves])[:-1] // _PAIRS_PER_STEP)
        )[1:]
        for chunk_probes, chunk_leaves in zip(
            np.split(batch[indexes], splits), np.split(leaves, splits)
        ):
            left = np.repeat(chunk_probes, sizes[chunk_leaves])
            right = targets[expand_ranges(starts[chunk_leaves], sizes[chunk_leaves])]
            is_match = np.bitwise_count(points[left] ^ points[right]) <= max_distance
            forest.unite(left[is_match], right[is_match])
    nodes, roots = forest.links()
    return pa.table(
        {"a": points[nodes].view(np.int64), "b": points[roots].view(np.int64)}
    )


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
