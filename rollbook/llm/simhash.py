"""SimHash near-duplicate detection: group documents by fingerprint Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)
from xxhash import xxh64_intdigest

from rollbook.functions.columns import column
from rollbook.llm.blocks import Columns, with_computed_columns
from rollbook.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_and_clean_shuffle,
    stored_alone,
    text_bytes,
)
from rollbook.llm.union_find import union_find
from rollbook.llm.vantage import SHARD_SIZE, find_near_duplicate_edges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASHES_PER_STEP = 32_768
_ORDERABLE_TYPES = (BooleanType, DateType, NumericType, StringType, TimestampType)


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the `fingerprint` column with each text's 64-bit SimHash, as a long.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the text's shingles, including duplicates. Text shorter than
    a shingle is treated as a single shingle. Null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    compute = partial(_compute_fingerprints, shingle_words)
    return with_computed_columns(
        docs, "fingerprint long", compute, text=text_bytes(text_col)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and each
    connected component is identified by its minimum document id. The search is exact for any
    `shard_size` and processes each distinct fingerprint only once.

    Null and empty texts share a fingerprint of zero. Every row is returned, including duplicates.
    Rows with a null id are connected as usual but never supply the component id, so a component
    containing only such rows has a null id. Other columns are ignored.
    """
    prints = _materialize_fingerprints(docs, id_col, text_col, shingle_words)
    leaders = _find_component_leaders(prints, max_distance, shard_size)
    component_id = col("leader.doc_id").alias("component_id")
    return prints.join(leaders, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group found by `find_near_duplicate_groups`.

    The row with the lowest id is kept, with null ids sorting last. Ties are broken by a hash of
    the text, then by the other orderable scalar columns.
    """
    prints = _materialize_fingerprints(docs, id_col, text_col, shingle_words)
    leaders = (
        _find_component_leaders(prints, max_distance, SHARD_SIZE)
        .where("is_root")
        .select("leader.*")
    )

    orderable_cols = (
        f.name for f in docs.schema if isinstance(f.dataType, _ORDERABLE_TYPES)
    )
    tie_break = struct(*(column(name) for name in orderable_cols if name != text_col))
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("tie_break")
    key_cols = document_key(id_col, text_col)
    return (
        docs.select(*key_cols, tie_break.alias("tie_break"), struct("*").alias("row"))
        .withColumn("copy", row_number().over(doc_window))
        .where(col("copy") == 1)
        .join(leaders, list(DOCUMENT_KEY), "left_semi")
        .select("row.*")
    )


def _materialize_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    doc_cols = column(id_col).cast("long").alias("doc_id"), column(text_col).alias(
        "text"
    )
    keyed = docs.select(*document_key(id_col, text_col), *doc_cols)
    return materialize_and_clean_shuffle(
        with_fingerprint(keyed, "text", shingle_words).drop("text")
    )


@stored_alone
def _find_component_leaders(
    prints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each `fingerprint`, its component's first document (`leader`) and `is_root`."""
    if not 0 <= max_distance <= 64:
        raise ValueError("Fingerprints differ in 0 to 64 bits")
    first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    nodes = materialize_and_clean_shuffle(prints.groupBy("fingerprint").agg(first_doc))
    forest = union_find(find_near_duplicate_edges(nodes, max_distance, shard_size))
    with_roots = materialize_and_clean_shuffle(
        nodes.join(
            forest.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("is_root", col("root").isNull())
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = materialize_and_clean_shuffle(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return with_roots.join(leaders, "root").select("fingerprint", "leader", "is_root")


def _compute_fingerprints(shingle_words: int, block: pa.RecordBatch) -> Columns:
    bits = [_majority_bits(text, shingle_words) for text in block["text"].to_pylist()]
    return {"fingerprint": np.packbits(bits).view(np.int64)}


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), dtype=np.uint64)
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
