"""Exact nearest-neighbour search by inner product, using a block join of queries and vectors.

Each tile multiplies int8-quantised vectors and bounds the error of every product. Only pairs whose
upper bound reaches the query's k-th largest lower bound are rescored in double precision, so
quantisation saves work without losing recall. A heap per query merges the results across tiles.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rollbook.core.ordering import task_count
from rollbook.functions.columns import column
from rollbook.llm.arrays import expand_ranges, is_run_start
from rollbook.llm.blocks import Columns, map_batches

# Each block is replicated once per block on the other side, so use the largest safe block size.
VALUES_PER_BLOCK = 2_000_000

_QUERY_KEY = ("query_id", "version")
_VALUES_PER_STEP = 500_000
_QUERIES_PER_BATCH = 512
_MAX_CODE = 127


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Ranks start at 1, and ties are
    broken by lowest id. A query never matches a vector with the same id. Both inputs need an
    integer id column and a numeric array column; other columns are ignored.

    Rows with a null id are skipped, as are vectors that are null, empty, all zeros or contain a
    null or non-finite value. Only vectors of the same length are compared. Queries are
    deduplicated, while a duplicate vector can be returned once per occurrence.
    """
    if min(k, values_per_block) < 1:
        raise ValueError("k and the block size must be positive")
    queries = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    num_partitions = task_count(vectors.sparkSession)

    def compute_num_blocks(df: DataFrame) -> int:
        num_values = df.agg(F.sum("length")).first()[0] or 0
        return math.ceil(max(num_values / values_per_block, math.sqrt(num_partitions)))

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    tile_key = ("query_block", "vector_block", "length")
    num_query_blocks = compute_num_blocks(queries)
    num_vector_blocks = compute_num_blocks(vectors)
    query_tiles = queries.select(
        "*",
        xxhash64("vector").alias("version"),
        hash_to_block(num_query_blocks).alias("query_block"),
        explode_block_ids(num_vector_blocks).alias("vector_block"),
    )
    vector_tiles = (
        vectors.groupBy(*vectors.columns)
        .agg(count("*").alias("copies"))
        .withColumn("vector_block", hash_to_block(num_vector_blocks))
        .withColumn("query_block", explode_block_ids(num_query_blocks))
    )
    query_tiles, vector_tiles = (
        df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
        for df in (query_tiles, vector_tiles)
    )
    top_k_per_tile = query_tiles.cogroup(vector_tiles).applyInArrow(
        lambda query_block, vector_block: _search_tile(query_block, vector_block, k),
        "query_id long, version long, ids array<long>, scores array<double>",
    )
    return map_batches(
        top_k_per_tile.repartition(*_QUERY_KEY).sortWithinPartitions(*_QUERY_KEY),
        "query_id long, rank int, vec_id long, score double",
        partial(_merge_tiles, k),
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = df.where(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_df.withColumn("length", size("vector"))


class Quantised(NamedTuple):
    """Vectors quantised as int8 `codes` times `scales`. `norms` and `errors` are in code units."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise non-zero rows, scaling each row's largest absolute value to the maximum code."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_CODE
        codes = np.rint(scaled)
        norms = np.linalg.norm(scaled, axis=1)
        # The margin is well above float64 rounding error and well below the quantisation error.
        errors = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norms
        return cls(codes.astype(np.int8), max_abs / _MAX_CODE, norms, errors)

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return Cauchy-Schwarz lower and upper bounds on all pairwise inner products."""
        # NumPy matmul is only fast for floats. This dtype holds every sum of code products exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error_factors = np.column_stack((self.errors, self.norms + self.errors))
        max_error = error_factors @ np.stack((other.norms, other.errors))
        pair_scales = np.outer(self.scales, other.scales)
        return (products - max_error) * pair_scales, (
            products + max_error
        ) * pair_scales


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(vectors):
        results += _top_k_pairs(queries, vectors.sort_by("id"), k)
    rows, ids, scores = map(np.concatenate, zip(*results))
    offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
    return pa.table(
        {
            "query_id": queries["id"],
            "version": queries["version"],
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "scores": pa.ListArray.from_arrays(offsets, scores),
        }
    )


def _top_k_pairs(
    queries: pa.Table, vectors: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's top k as (query row, vector id, score) arrays, sorted by row and rank."""
    query_matrix = _to_matrix(queries)
    vector_matrix = _to_matrix(vectors)
    query_ids = queries["id"].to_numpy()
    vector_ids = vectors["id"].to_numpy()
    copies = vectors["copies"].to_numpy()
    quantised = Quantised.of(vector_matrix)
    kth = max(len(vector_matrix) - k, 0)
    batch_size = _VALUES_PER_STEP // len(vector_matrix) + 1
    for start in range(0, len(query_matrix), batch_size):
        batch = slice(start, start + batch_size)
        lower, upper = Quantised.of(query_matrix[batch]).product_bounds(quantised)
        is_self_match = query_ids[batch, None] == vector_ids
        lower[is_self_match] = -np.inf
        threshold = np.partition(lower, kth, axis=1)[:, kth, None]
        rows, columns = np.nonzero(~(is_self_match | (upper < threshold)))

        scores = _inner_products(query_matrix[batch], rows, vector_matrix, columns)
        ranked = np.lexsort((-scores, rows))
        ranked = ranked[_first_n_per_group(rows[ranked], k)]
        ranked = np.repeat(ranked, np.minimum(copies[columns[ranked]], k))
        ranked = ranked[_first_n_per_group(rows[ranked], k)]
        yield start + rows[ranked], vector_ids[columns[ranked]], scores[ranked]


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().cast(pa.float64())
    return values.to_numpy().reshape(len(table), -1)


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing sequentially so equal vectors score the same in any tile."""
    scores = np.empty(len(rows))
    batch_size = _VALUES_PER_STEP // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(left[rows[batch]] * right[columns[batch]], axis=1)[
            :, -1
        ]
    return scores


def _first_n_per_group(groups: np.ndarray, n: int) -> np.ndarray:
    starts = np.flatnonzero(is_run_start(groups))
    return expand_ranges(starts, np.minimum(np.diff(starts, append=len(groups)), n))


def _merge_tiles(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge any number of tile results per query by streaming them through a heap of size k."""

    def merge_top_k(query_id: int, tiles: Iterator[dict]) -> list[tuple]:
        pairs = ((-s, i) for tile in tiles for s, i in zip(tile["scores"], tile["ids"]))
        top_k = enumerate(heapq.nsmallest(k, pairs), start=1)
        return [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]

    tiles = (tile for batch in batches for tile in batch.to_pylist())
    results = (
        merge_top_k(key[0], group)
        for key, group in groupby(tiles, itemgetter(*_QUERY_KEY))
    )
    results = filter(None, results)
    while output_rows := [
        row for rows in islice(results, _QUERIES_PER_BATCH) for row in rows
    ]:
        yield dict(zip(("query_id", "rank", "vec_id", "score"), zip(*output_rows)))
