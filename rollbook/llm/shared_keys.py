"""Find the shared keys in a large collection of mostly unique hashes.

Passage anchors and line MinHash bands both produce dozens of keys per row, nearly all of them
unique. They are shuffled as packed 16-byte pairs instead of individual rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.core.ordering import task_count
from rollbook.llm.arrays import is_run_start, is_in_duplicate_run
from rollbook.llm.blocks import Columns, Texts, map_batches, iter_text_blocks

_PAIR_BYTES = 16
_PAIRS_PER_BUFFER = 500_000
_PAIRS_PER_SHARD = 1_000_000

PairExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    df: DataFrame, extract_pairs: PairExtractor, expected_pairs: int
) -> DataFrame:
    """Return (`key`, `holder`) pairs for keys with multiple holders. May contain duplicates.

    `df` has a `text` column and other columns that identify it. `extract_pairs` maps a block of
    rows to uniformly distributed 64-bit keys and their holders (64-bit source ids).
    `expected_pairs` only determines the number of shards, each of which covers a key range.

    Hot keys do not skew their shard. Two holders in a buffer are enough to confirm that a key is
    shared, so the buffer's other holders are marked `proven` and spread evenly across the shards.
    """
    num_tasks = task_count(df.sparkSession)
    num_shards = num_tasks * (expected_pairs // (num_tasks * _PAIRS_PER_SHARD) + 1)

    def shard_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pairs in _buffer_pairs(map(extract_pairs, iter_text_blocks(batches))):
            yield _partition_pairs(_deduplicate_pairs(pairs), num_shards)

    # A pair's shard depends on its buffer, so sort to keep buffers deterministic on task retries.
    df = df.sortWithinPartitions(*(name for name in df.columns if name != "text"))
    packed_pairs = map_batches(
        df, "shard int, pairs binary, proven binary", shard_pairs
    )
    # With so few shards, hash partitioning would give some tasks several times the load of others.
    partitioned = packed_pairs.repartitionById(num_tasks, "shard")
    return partitioned.groupBy("shard").applyInArrow(
        _find_shared_keys_in_shard, "key long, holder long"
    )


def _buffer_pairs(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for keys, holders in blocks:
        buffer.append(np.column_stack((keys.view(np.uint64), holders.view(np.uint64))))
        count += len(keys)
        if count >= _PAIRS_PER_BUFFER:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _deduplicate_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the distinct pairs in sorted order.

    Plain integers sort fastest, so each key's low bits are replaced with its index. Only pairs
    that tie on the remaining bits then need a full lexicographic sort.
    """
    index_bits = len(pairs).bit_length()
    packed_keys = np.sort(
        pairs[:, 0] >> index_bits << index_bits | np.arange(len(pairs), dtype=np.uint64)
    )
    pairs = pairs.take((packed_keys & (1 << index_bits) - 1).view(np.int64), axis=0)
    tied_indices = np.flatnonzero(
        is_in_duplicate_run(is_run_start(packed_keys >> index_bits))
    )
    tied_pairs = pairs.take(tied_indices, axis=0)
    pairs[tied_indices] = tied_pairs.take(
        np.lexsort((tied_pairs[:, 1], tied_pairs[:, 0])), axis=0
    )
    return pairs.compress(is_run_start(*pairs.T), axis=0)


def _partition_pairs(pairs: np.ndarray, num_shards: int) -> Columns:
    is_known_shared = np.zeros(len(pairs), dtype=bool)
    is_known_shared[2:] = pairs[2:, 0] == pairs[:-2, 0]
    known_shared = pairs.compress(is_known_shared, axis=0)
    pairs = pairs.compress(~is_known_shared, axis=0)

    shard_ids = (pairs[:, 0] >> 32) * num_shards >> 32
    starts = np.flatnonzero(is_run_start(shard_ids))
    known_shared_offsets = np.arange(len(starts) + 1) * len(known_shared) // len(starts)
    return {
        "shard": shard_ids[starts],
        "pairs": _serialize_pairs(pairs, np.append(starts, len(pairs))),
        "proven": _serialize_pairs(known_shared, known_shared_offsets),
    }


def _find_shared_keys_in_shard(parcels: pa.Table) -> pa.Table:
    pairs = _deduplicate_pairs(_deserialize_pairs(parcels["pairs"]))
    shared = pairs.compress(is_in_duplicate_run(is_run_start(pairs[:, 0])), axis=0)
    keys, holders = (
        np.concatenate((shared, _deserialize_pairs(parcels["proven"]))).view(np.int64).T
    )
    return pa.table({"key": keys, "holder": holders})


def _serialize_pairs(pairs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(pairs.ravel().view(np.uint8), offsets * _PAIR_BYTES).to_arrow()


def _deserialize_pairs(parcels: pa.ChunkedArray) -> np.ndarray:
    return Texts.of(parcels.combine_chunks()).data.view(np.uint64).reshape(-1, 2)
