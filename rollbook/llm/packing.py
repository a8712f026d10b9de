"""Best-fit bin packing of documents into fixed-length training sequences, with conflict rules.

Best-fit decreasing (Ding et al., "Fewer truncations improve language modeling", 2024) never splits
a document that fits in one sequence. In addition, a sequence here must not contain duplicate texts,
which would teach the model to copy, or too many documents from the same source.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rollbook.core.ordering import task_count
from rollbook.functions.columns import column, quotient
from rollbook.llm.frames import materialize_and_clean_shuffle

DEFAULT_CAPACITY = 2048
MAX_PER_SOURCE = 2
CHUNKS_PER_SHARD = 4096

_CHUNK_COLUMNS = ("doc_id", "first_token", "n_tokens", "source", "cluster")
_PLACEMENT_COLUMNS = ("bin_id", "bin_offset")


def pack_best_fit(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    *,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    source_col: str = "source",
    cluster_col: str = "cluster",
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens without dropping any tokens.

    Longer documents are split into full-capacity chunks plus a remainder. The output has one row
    per chunk: `doc_id`, `first_token`, `n_tokens`, `source`, `cluster`, `bin_id` and `bin_offset`.
    A bin holds at most one chunk per duplicate cluster and `max_per_source` chunks per source.

    Chunks are hash-partitioned into shards that are packed independently, so each shard reflects
    the corpus's source distribution and no source or cluster can cause skew. Ties are broken by id,
    and the result does not depend on input order or partitioning.

    A null source or cluster never conflicts. A document with a null or non-positive length produces
    one row with no tokens and no bin. Duplicate rows and rows with a null id are packed normally.
    Other columns are ignored.
    """
    if min(capacity, max_per_source, pieces_per_shard) < 1:
        raise ValueError("The capacity and the limits must be positive")
    length = greatest(column(length_col).cast("long"), lit(0))
    items = docs.select(column(id_col), length, column(source_col), column(cluster_col))
    items = items.toDF("doc_id", "length", "source", "cluster")
    items = materialize_and_clean_shuffle(
        items.groupBy(*items.columns).agg(F.count("*").alias("copies"))
    )

    last_chunk_index = quotient(greatest(col("length") - 1, lit(0)), capacity)
    num_chunks = (
        items.agg(F.sum((last_chunk_index + 1) * col("copies"))).first()[0] or 1
    )
    chunks = (
        items.withColumn("first_token", explode(sequence(lit(0), last_chunk_index)))
        .withColumn("first_token", col("first_token") * capacity)
        .withColumn(
            "n_tokens", least(col("length") - col("first_token"), lit(capacity))
        )
    )
    sharded = _assign_shards(chunks, lit(math.ceil(num_chunks / pieces_per_shard)))
    schema = sharded.select(
        *_CHUNK_COLUMNS,
        *(lit(0).cast("long").alias(name) for name in _PLACEMENT_COLUMNS),
    ).schema
    return (
        sharded.repartition(task_count(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_per_source),
            schema.toNullable(),
        )
    )


def _assign_shards(chunks: DataFrame, num_shards: Column) -> DataFrame:
    """Assign each chunk a `shard` by hash, distributing duplicate `copies` round-robin."""
    shard_offsets = sequence(lit(0), least("copies", num_shards) - 1)
    first_shard = pmod(xxhash64(*_CHUNK_COLUMNS), num_shards)
    return chunks.withColumn("turn", explode(shard_offsets)).select(
        *_CHUNK_COLUMNS,
        ((first_shard + col("turn")) % num_shards).alias("shard"),
        quotient(col("copies") - col("turn") + num_shards - 1, num_shards).alias(
            "copies"
        ),
    )


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _CHUNK_COLUMNS)]
    )
    chunks = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
    sizes = [size for size in chunks["n_tokens"].to_pylist() if size]
    items = zip(
        sizes,
        _assign_conflict_bits(chunks["source"]),
        _assign_conflict_bits(chunks["cluster"]),
    )
    first_bin_id = shard["shard"][0].as_py() << 32
    placements = [
        (first_bin_id + n, offset)
        for n, offset in best_fit(items, capacity, max_per_source)
    ]
    placements += [(None, None)] * (len(chunks) - len(placements))

    result = chunks.select(_CHUNK_COLUMNS)
    for name, values in zip(_PLACEMENT_COLUMNS, zip(*placements)):
        result = result.append_column(name, pa.array(values, pa.int64()))
    return result


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Assign each repeated value its own bit. Unique and null values cannot conflict and get 0."""
    values = values.to_pylist()
    repeated = (
        v for v, count in Counter(values).items() if count > 1 and v is not None
    )
    bits = {value: 1 << i for i, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]


@dataclass(slots=True)
class _Bin:
    number: int
    residual: int
    full_sources: int = 0
    clusters: int = 0
    sources: list[int] = field(default_factory=list)


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the (bin number, offset) for each (size, source bit, cluster bit) item.

    Open bins are sorted by residual capacity. The search starts at the first bin with enough room
    and scans forward until it finds one whose bitmasks do not conflict with the item.
    """
    open_bins: list[_Bin] = []
    sort_key = attrgetter("residual", "number")
    num_bins = 0
    for size, source_bit, cluster_bit in items:
        for i in range(bisect_left(open_bins, (size, 0), key=sort_key), len(open_bins)):
            target_bin = open_bins[i]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            target_bin = _Bin(num_bins, capacity)
            num_bins += 1
        yield target_bin.number, capacity - target_bin.residual

        target_bin.residual -= size
        target_bin.clusters |= cluster_bit
        target_bin.sources.append(source_bit)
        if target_bin.sources.count(source_bit) >= max_per_source:
            target_bin.full_sources |= source_bit
        if target_bin.residual:
            insort(open_bins, target_bin, key=sort_key)
