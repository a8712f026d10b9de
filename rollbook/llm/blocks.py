"""Utilities for processing text with NumPy inside Spark tasks, in blocks of bounded size.

Texts are never split across blocks, so a task's memory use scales with the block size or the
longest text, whichever is larger, rather than with the partition size.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import lengths_to_offsets, is_run_start
from rollbook.llm.frames import unique_column_name

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 128 * 1024

Columns = Mapping[str, Any]


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer. String i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array that contains no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the strings as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position in `data`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their byte offsets in `data`. Requires valid UTF-8."""
        utf32 = self.data.tobytes().decode().encode("utf-32-le")
        return np.frombuffer(utf32, "<u4"), np.flatnonzero(self.data & 0xC0 != 0x80)


def split_by_size(
    batch: pa.RecordBatch,
    sizes: np.ndarray,
    target_size: int,
    may_cut: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose row `sizes` total about `target_size`, starting only at `may_cut` rows."""
    starts = np.arange(len(batch)) if may_cut is None else np.flatnonzero(may_cut)
    split_points = starts[
        is_run_start(lengths_to_offsets(sizes)[starts] // target_size)
    ]
    for start, stop in pairwise([*split_points.tolist(), len(batch)]):
        yield batch.slice(start, stop - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about `block_bytes` bytes in the `text` column."""
    for batch in batches:
        yield from split_by_size(
            batch, np.diff(Texts.of(batch["text"]).offsets), block_bytes
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric `keys` so that no group spans two batches.

    Yields each batch with a mask of the rows that start a group. For many small groups, this is
    much cheaper than one `applyInArrow` call per group. The caller must keep group sizes bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        start_mask = is_run_start(*(batch[key].to_numpy() for key in keys))
        if last_group_start := int(np.flatnonzero(start_mask)[-1]):
            yield batch.slice(0, last_group_start), start_mask[:last_group_start]
        pending = [batch.slice(last_group_start)]
    for batch in pending:
        yield batch, np.arange(len(batch)) == 0


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        spark_schema,
    )


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch], Columns],
    *,
    block_bytes: int = BLOCK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns that `compute` derives from blocks of `inputs`, which must include `text`.

    Existing columns with the same names are replaced. Only `inputs` leave the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            map(pa.RecordBatch.from_struct_array, arrays), block_bytes
        ):
            yield _to_record_batch(compute(block), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its result.
    compute_udf = arrow_udf(compute_blocks, spark_schema).asNondeterministic()
    result_col = unique_column_name(df)
    input_struct = struct(*(value.alias(name) for name, value in inputs.items()))
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
