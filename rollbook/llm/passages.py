"""Exact substring deduplication using suffix arrays.

Suffixes that share their first `window` bytes are adjacent in a suffix array, and all but the
earliest are duplicates. Building a single array over the whole corpus would shuffle many times the
corpus size, so it is built in independent partitions:

1. Suffixes are bucketed by anchor (see `anchors`). Initially only the anchor hashes are shuffled.
   If an anchor occurs only once, its suffixes cannot be duplicates.
2. The remaining candidate suffixes are shuffled to their buckets as text chunks. Identical chunks
   are deduplicated, keeping the earliest, and buckets that stay skewed are split by longer anchors.
3. Tasks sort the suffixes in a block of buckets (see `suffix_sort`) and emit the first occurrence
   of each distinct window. Every candidate that is not a first occurrence is a duplicate.

Hashes only determine where a suffix is compared. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, lit, struct, when, xxhash64

from rollbook.core.ordering import task_count
from rollbook.functions.columns import column
from rollbook.llm.anchors import Runs, find_anchor_runs, extract_chunks
from rollbook.llm.arrays import expand_ranges, is_repeated, mix64
from rollbook.llm.blocks import (
    Columns,
    Texts,
    map_batches,
    split_by_size,
    iter_text_blocks,
    rebatch_by_group,
    with_computed_columns,
)
from rollbook.llm.frames import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    materialize_and_clean_shuffle,
    stored_alone,
    text_bytes,
    unique_column_name,
)
from rollbook.llm.shared_keys import find_shared_keys
from rollbook.llm.suffix_sort import WORD_BYTES, SuffixSorter

WINDOW_BYTES = 100
CHUNKS_PER_BUCKET = 1024

_SORT_BLOCK_BYTES = 512 * 1024
_CHUNKS_SCHEMA = (
    "bucket long, doc long, version long, start long, suffixes int, text binary"
)
_RUNS_SCHEMA = "doc long, version long, start long, suffixes int"


def find_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_BYTES,
    pieces_per_bucket: int = CHUNKS_PER_BUCKET,
) -> DataFrame:
    """Add `repeated_spans` and `kept_bytes` (the bytes outside those spans) for each text.

    A byte is repeated if it is part of a `window`-byte substring that also starts earlier, either
    in a document with a lower id or in the same document. Substrings never cross documents and are
    always matched against the original input. Spans are maximal and are given as byte offsets
    `start` and `stop` (exclusive).

    Null text is treated as empty, and text shorter than the window is kept in full. Rows with the
    same id and text count as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by hash. Other columns pass through unless they
    share a name with an output column. `pieces_per_bucket` only limits the work per task.
    """
    runs_col = unique_column_name(docs, "_marks")
    signed_runs = _collect_signed_runs(
        docs, id_col, text_col, window, pieces_per_bucket
    )
    return with_computed_columns(
        join_by_document_key(docs, id_col, text_col, signed_runs, runs_col),
        "repeated_spans array<struct<start: long, stop: long>>, kept_bytes binary",
        partial(_compute_spans_and_kept_bytes, window),
        text=text_bytes(text_col),
        runs=col(runs_col)["runs"],
    ).drop(runs_col)


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages`, preserving all rows and columns.

    Characters that a span partly covers are removed too, so the text remains valid UTF-8. Null
    text stays null.
    """
    runs_col = unique_column_name(docs, "_marks")
    cleaned_col = unique_column_name(docs, "_rest")
    signed_runs = _collect_signed_runs(
        docs, id_col, text_col, window, CHUNKS_PER_BUCKET
    )
    cleaned = with_computed_columns(
        join_by_document_key(docs, id_col, text_col, signed_runs, runs_col),
        f"{cleaned_col} string",
        lambda block: {cleaned_col: _remove_repeated_spans(window, block)},
        text=text_bytes(text_col),
        runs=col(runs_col)["runs"],
    )
    return cleaned.withColumn(
        text_col, when(column(text_col).isNotNull(), col(cleaned_col))
    ).drop(runs_col, cleaned_col)


@stored_alone
def _collect_signed_runs(
    docs: DataFrame, id_col: str, text_col: str, window: int, pieces_per_bucket: int
) -> DataFrame:
    """Collect each document's suffix `runs`: candidates (sign 1) and first occurrences (-1)."""
    if window < WORD_BYTES:
        raise ValueError(f"The window needs at least {WORD_BYTES} bytes")
    texts = docs.select(
        *document_key(id_col, text_col), text_bytes(text_col).alias("text")
    )
    chunks = _find_candidate_chunks(texts, window)
    buckets = (
        _split_skewed_buckets(chunks, window, pieces_per_bucket)
        .repartition(task_count(docs.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
    )
    first_occurrences = map_batches(
        buckets, _RUNS_SCHEMA, partial(_find_first_occurrences, window)
    )

    def with_sign(runs: DataFrame, sign: int) -> DataFrame:
        run = struct("start", "suffixes", lit(sign).alias("sign"))
        return runs.select(*DOCUMENT_KEY, run.alias("run"))

    signed_runs = with_sign(chunks, 1).unionByName(with_sign(first_occurrences, -1))
    return signed_runs.groupBy(*DOCUMENT_KEY).agg(collect_set("run").alias("runs"))


@stored_alone
def _find_candidate_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return the chunks around anchors that occur more than once, within or across documents."""
    anchor_bytes = window // 3
    texts = texts.withColumn("holder", xxhash64(*DOCUMENT_KEY))

    def extract_anchor_pairs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = find_anchor_runs(Texts.of(block["text"]), anchor_bytes, window)
        return runs.anchors, block["holder"].to_numpy()[runs.owners]

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            runs = find_anchor_runs(Texts.of(block["text"]), anchor_bytes, window)
            in_other_docs = np.isin(
                runs.anchors.view(np.int64), block["shared"].flatten().to_numpy()
            )
            repeated_in_doc = is_repeated(runs.anchors ^ mix64(runs.owners))
            yield _build_chunk_columns(
                block, runs.where(in_other_docs | repeated_in_doc), window
            )

    corpus_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    expected_anchors = 2 * corpus_bytes // (window - anchor_bytes)
    shared = find_shared_keys(
        texts.select("holder", "text"), extract_anchor_pairs, expected_anchors
    )
    shared_by_doc = materialize_and_clean_shuffle(
        shared.groupBy("holder").agg(collect_set("key").alias("shared"))
    )
    joined = texts.join(shared_by_doc, "holder", "left").withColumn("start", lit(0))
    return map_batches(joined, _CHUNKS_SCHEMA, extract_candidates)


def _split_skewed_buckets(
    chunks: DataFrame, window: int, pieces_per_bucket: int
) -> DataFrame:
    """Deduplicate chunks, keeping the earliest, and split skewed buckets using longer anchors.

    The final pass uses the full window as the anchor, so all chunks in a bucket share a prefix.
    """

    def rechunk(
        anchor_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            yield _build_chunk_columns(
                block,
                find_anchor_runs(Texts.of(block["text"]), anchor_bytes, window),
                window,
            )

    unskewed_chunks = []
    chunks = _deduplicate_chunks(chunks)
    for anchor_bytes in (window - window // 8, window):
        bucket_sizes = chunks.groupBy("bucket").count()
        skewed_buckets = materialize_and_clean_shuffle(
            bucket_sizes.where(col("count") > pieces_per_bucket)
        )
        if skewed_buckets.isEmpty():
            break
        unskewed_chunks.append(chunks.join(skewed_buckets, "bucket", "left_anti"))
        chunks = chunks.join(skewed_buckets, "bucket", "left_semi")
        chunks = _deduplicate_chunks(
            map_batches(chunks, _CHUNKS_SCHEMA, partial(rechunk, anchor_bytes))
        )
    return reduce(DataFrame.unionByName, unskewed_chunks, chunks)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    first_location = F.min(struct(*DOCUMENT_KEY, "start", "suffixes")).alias("place")
    return materialize_and_clean_shuffle(
        chunks.groupBy("bucket", "text")
        .agg(first_location)
        .select("bucket", "place.*", "text")
    )


def _build_chunk_columns(block: pa.RecordBatch, runs: Runs, window: int) -> Columns:
    texts = Texts.of(block["text"])
    runs, chunks = extract_chunks(texts, runs, window)
    base_offsets = block["start"].to_numpy() - texts.offsets[:-1]
    return {
        "bucket": runs.anchors.view(np.int64),
        **{key_col: block[key_col].take(runs.owners) for key_col in DOCUMENT_KEY},
        "start": base_offsets[runs.owners] + runs.starts,
        "suffixes": runs.counts,
        "text": chunks,
    }


def _find_first_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, group_starts in rebatch_by_group(batches, ["bucket"]):
        sizes = batch["suffixes"].to_numpy() + window
        for block in split_by_size(
            batch, sizes, _SORT_BLOCK_BYTES, may_cut=group_starts
        ):
            yield _find_first_occurrences_in_block(block, window)


def _find_first_occurrences_in_block(block: pa.RecordBatch, window: int) -> Columns:
    """Return the runs of suffixes whose first `window` bytes have no earlier occurrence."""
    # Sort the chunks into corpus order so that a lower block offset means an earlier occurrence.
    block = block.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    texts = Texts.of(block["text"])
    sorter = SuffixSorter(texts.data)
    is_first = np.zeros(len(texts.data), dtype=bool)
    starts = expand_ranges(texts.offsets[:-1], block["suffixes"].to_numpy())
    for suffixes in sorter.sorted_buckets(starts):
        group_starts = np.flatnonzero(sorter.opens_prefix(suffixes, window))
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True

    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_indices = texts.owners(starts)
    return {
        **{key_col: block[key_col].take(row_indices) for key_col in DOCUMENT_KEY},
        "start": block["start"].to_numpy()[row_indices]
        + starts
        - texts.offsets[row_indices],
        "suffixes": stops - starts,
    }


def _split_on_repeated_spans(
    window: int, block: pa.RecordBatch
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield each text's repeated spans and the byte segments outside them."""
    texts = Texts.of(block["text"])
    starts, counts, signs = (
        values.to_numpy() for values in block["runs"].flatten().flatten()
    )
    starts = starts + texts.offsets[block["runs"].value_parent_indices().to_numpy()]
    endpoints, inverse = np.unique(
        np.concatenate((starts, starts + counts)), return_inverse=True
    )
    repeat_indices = np.flatnonzero(
        np.bincount(inverse, np.concatenate((signs, -signs))).cumsum() > 0
    )

    spans: list[list[list[int]]] = [[] for _ in range(len(texts))]
    row_indices = texts.owners(endpoints[repeat_indices])
    span_starts = endpoints[repeat_indices] - texts.offsets[row_indices]
    span_stops = endpoints[repeat_indices + 1] - texts.offsets[row_indices] + window - 1
    for row, start, stop in zip(
        row_indices.tolist(), span_starts.tolist(), span_stops.tolist()
    ):
        if spans[row] and start <= spans[row][-1][1]:
            spans[row][-1][1] = stop
        else:
            spans[row].append([start, stop])

    for text, text_spans in zip(block["text"].to_pylist(), spans):
        bounds = [0, *(offset for span in text_spans for offset in span), len(text)]
        yield list(map(tuple, text_spans)), [
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        ]


def _compute_spans_and_kept_bytes(window: int, block: pa.RecordBatch) -> Columns:
    spans, segments = zip(*_split_on_repeated_spans(window, block))
    return {"repeated_spans": spans, "kept_bytes": list(map(b"".join, segments))}


def _remove_repeated_spans(window: int, block: pa.RecordBatch) -> list[str]:
    return [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for _, segments in _split_on_repeated_spans(window, block)
    ]
