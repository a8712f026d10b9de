"""Corpus-wide exact and near-duplicate line removal, keeping the first occurrence.

The first stage shuffles only line hashes and MinHash band hashes. Lines with colliding hashes are
then fetched, verified exactly and clustered with union-find.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rollbook.core.ordering import task_count
from rollbook.functions.columns import column
from rollbook.llm.arrays import is_run_start, mix64
from rollbook.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    Texts,
    map_batches,
    split_by_size,
    rebatch_by_group,
    with_computed_columns,
)
from rollbook.llm.frames import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    materialize_and_clean_shuffle,
    stored_alone,
    unique_column_name,
    valid_text,
)
from rollbook.llm.minhash import ShingleSets, SimilarityConfig
from rollbook.llm.shared_keys import find_shared_keys
from rollbook.llm.tiles import TILE_KEY, replicate_into_tiles
from rollbook.llm.union_find import DisjointSet, union_find

TILE_BYTES = 256 * 1024

# Approximate fixed cost per line, in bytes, on top of its length.
_LINE_OVERHEAD = 1024

# Must match the seed of Spark's `xxhash64`, which is later used to look lines up by hash.
_SPARK_SEED = 42


def find_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Add `duplicate_lines` (0-based line numbers) and `kept_text` (the text without those lines).

    Texts are split on line feeds. Two lines match if they are equal, or if they are MinHash
    candidates that pass the exact `similarity` check. Only the first line of each connected
    component is kept, ordered by document id and then line number. Lines containing only ASCII
    whitespace are always kept.

    A null text stays null and has no duplicates. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Other columns pass through unless they share a name with an output column.
    Lines are never truncated for comparison; `tile_bytes` only limits the work per task.
    """
    match_col = unique_column_name(docs, "_found")
    duplicates = _find_duplicate_line_numbers(
        docs, id_col, text_col, similarity, tile_bytes
    )
    line_numbers = col(match_col)["numbers"]
    output_columns = {
        "duplicate_lines": coalesce(line_numbers, array()),
        "kept_text": _remove_lines(text_col, line_numbers),
    }
    return (
        join_by_document_key(docs, id_col, text_col, duplicates, match_col)
        .withColumns(output_columns)
        .drop(match_col)
    )


def drop_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Remove the lines flagged by `find_duplicate_lines`, preserving all rows and columns."""
    match_col = unique_column_name(docs, "_found")
    duplicates = _find_duplicate_line_numbers(
        docs, id_col, text_col, similarity, TILE_BYTES
    )
    joined = join_by_document_key(docs, id_col, text_col, duplicates, match_col)
    return joined.withColumn(
        text_col, _remove_lines(text_col, col(match_col)["numbers"])
    ).drop(match_col)


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    lines = split(valid_text(text_col), "\n")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    # The outer `transform` binds the lines to a variable, so the text is not split for each line.
    kept_lines = transform(
        array(lines), lambda arr: transform(kept_indices, lambda i: get(arr, i))
    )[0]
    return when(line_numbers.isNull(), column(text_col)).otherwise(
        array_join(kept_lines, "\n")
    )


@stored_alone
def _find_duplicate_line_numbers(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Return, per document, the sorted `numbers` of lines that are not first in their cluster."""
    texts = docs.select(*document_key(id_col, text_col), column(text_col).alias("text"))
    bands, candidate_hashes = _find_hash_collisions(texts, similarity)
    occurrences = materialize_and_clean_shuffle(
        _lines_with_hashes(texts, candidate_hashes)
    )
    distinct_lines = occurrences.groupBy("line", "text").agg(F.min("place"), count("*"))
    distinct_lines = materialize_and_clean_shuffle(
        distinct_lines.toDF("line", "text", "first", "copies")
    )
    forest = union_find(
        _build_verified_edges(bands, distinct_lines, similarity, tile_bytes)
    )

    clustered = distinct_lines.join(
        forest.withColumnRenamed("node", "line"), "line", "left"
    )
    clustered = materialize_and_clean_shuffle(
        clustered.select("line", "first", coalesce("root", "line").alias("root"))
    )
    first_occurrences = materialize_and_clean_shuffle(
        clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    duplicates = occurrences.join(
        clustered.join(first_occurrences, "root"), "line"
    ).where("place != keeper")
    line_numbers = sort_array(collect_set("number")).alias("numbers")
    return duplicates.select("place.*").groupBy(*DOCUMENT_KEY).agg(line_numbers)


def _find_hash_collisions(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (`band`, `hash`) rows for bands shared by distinct lines, and all candidate hashes.

    A line hash is a candidate if it shares a band (`in_band`) or occurs more than once. A single
    shuffle finds both kinds of collision, using the lowest bit of `holder` to distinguish them.
    """

    def compute_hash_pairs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        doc_lines = pc.split_pattern(block["text"], "\n")
        lines = doc_lines.flatten()
        is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
        has_shingles = is_nonblank & (
            pc.utf8_length(lines).to_numpy() >= similarity.shingle_chars
        )
        line_bytes = lines.cast(pa.large_binary()).to_pylist()
        hashes = (
            np.fromiter(
                map(xxh64_intdigest, line_bytes, repeat(_SPARK_SEED)), np.uint64
            )
            | 1
        )

        doc_indices = doc_lines.value_parent_indices().to_numpy()
        line_numbers = np.arange(len(lines)) - doc_lines.offsets.to_numpy()[doc_indices]
        occurrence_ids = (
            mix64(block["document"].to_numpy()[doc_indices] + line_numbers) << 1
        )
        band_keys = similarity.band_keys(Texts.of(lines.filter(has_shingles))).ravel()
        return (
            np.concatenate((hashes[is_nonblank], band_keys)),
            np.concatenate(
                (
                    occurrence_ids[is_nonblank],
                    np.repeat(hashes[has_shingles], similarity.bands),
                )
            ),
        )

    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    line_count = texts.agg(F.sum(newline_count + 1)).first()[0] or 0
    keyed_texts = texts.select(xxhash64(*DOCUMENT_KEY), valid_text("text")).toDF(
        "document", "text"
    )
    collisions = materialize_and_clean_shuffle(
        find_shared_keys(
            keyed_texts, compute_hash_pairs, line_count * (similarity.bands + 1)
        )
    )
    is_band = col("holder").bitwiseAND(1) == 1
    line_hash = when(is_band, col("holder")).otherwise(col("key")).alias("hash")
    candidate_hashes = collisions.groupBy(line_hash).agg(
        bool_or(is_band).alias("in_band")
    )
    return collisions.where(is_band).toDF(
        "band", "hash"
    ), materialize_and_clean_shuffle(candidate_hashes)


def _lines_with_hashes(texts: DataFrame, candidate_hashes: DataFrame) -> DataFrame:
    """Return one row per occurrence of a candidate line.

    Each row has the position (`place`), a 128-bit digest (`line`) and, only if the line shares a
    band, its `text`.
    """
    text = when(col("in_band"), col("text")).alias("text")
    digest = struct("hash", xxhash64(lit(1), "text").alias("more"))
    lines = posexplode_outer(split("text", "\n")).alias("number", "text")
    return (
        texts.select(*DOCUMENT_KEY, lines)
        .withColumn("hash", xxhash64("text").bitwiseOR(1))
        .join(candidate_hashes, "hash")
        .where(col("text").rlike(r"\S"))
        .select(
            struct(*DOCUMENT_KEY, "number").alias("place"), text, digest.alias("line")
        )
    )


def _build_verified_edges(
    bands: DataFrame,
    distinct_lines: DataFrame,
    similarity: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Build edges that give the same connected components as all similar pairs within a band.

    Each line is first compared with the pivot, the most frequent line in its band. This resolves a
    cluster of near-duplicates in linear time. Only lines that do not match the pivot are then
    compared, in tiles, with the other lines assigned to that pivot.
    """
    num_partitions = task_count(bands.sparkSession)
    distinct_lines = distinct_lines.where(
        substring("text", similarity.shingle_chars, 1) != ""
    )
    members = bands.join(distinct_lines.select("line.hash", "line", "copies"), "hash")
    members = materialize_and_clean_shuffle(members.select("band", "line", "copies"))
    most_frequent = F.max(struct("copies", "line"))["line"].alias("pivot")
    pairs = members.join(
        materialize_and_clean_shuffle(members.groupBy("band").agg(most_frequent)),
        "band",
    )
    pairs = materialize_and_clean_shuffle(
        pairs.where("line != pivot").select("pivot", "line").distinct()
    )

    texts = distinct_lines.select("line", "text")
    pairs = pairs.join(texts, "line").join(texts.toDF("pivot", "pivot_text"), "pivot")
    compared = with_computed_columns(
        pairs,
        "is_probe boolean",
        partial(_flag_dissimilar_to_pivot, similarity),
        text=col("text"),
        pivot=col("pivot_text"),
    )
    compared = materialize_and_clean_shuffle(
        compared.withColumn("bucket", col("pivot.hash")).drop("pivot_text")
    )
    pivot_edges = (
        compared.where(~col("is_probe")).select("line", "pivot").toDF("a", "b")
    )

    is_unresolved = bool_or("is_probe") & (count("*") > 1)
    unresolved_buckets = materialize_and_clean_shuffle(
        compared.groupBy("bucket")
        .agg(is_unresolved.alias("is_target"))
        .where("is_target")
    )
    unresolved_lines = compared.drop("pivot").join(unresolved_buckets, "bucket")
    tiles = replicate_into_tiles(
        unresolved_lines, "line", tile_bytes, octet_length("text") + _LINE_OVERHEAD
    )
    digest_type = distinct_lines.schema["line"].dataType.simpleString()
    tile_edges = map_batches(
        tiles.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "is_target", "line"
        ),
        f"a {digest_type}, b {digest_type}",
        partial(_build_tile_spanning_forests, similarity),
    )
    return pivot_edges.unionByName(tile_edges)


def _flag_dissimilar_to_pivot(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> Columns:
    run_starts = np.flatnonzero(
        is_run_start(block["pivot"].dictionary_encode().indices.to_numpy())
    )
    lines = pa.concat_arrays([block["text"], block["pivot"].take(run_starts)])
    shingle_sets = ShingleSets(lines, similarity.shingle_chars)
    runs = enumerate(pairwise([*run_starts.tolist(), len(block)]), start=len(block))
    scores = np.concatenate([shingle_sets.jaccard(pivot, *run) for pivot, run in runs])
    return {"is_probe": scores < similarity.threshold}


def _build_tile_spanning_forests(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a spanning forest of each tile's similar pairs. Targets must sort last in each tile."""
    for batch, tile_starts in rebatch_by_group(batches, TILE_KEY):
        sizes = np.diff(Texts.of(batch["text"]).offsets)
        for block in split_by_size(batch, sizes, BLOCK_BYTES, may_cut=tile_starts):
            shingle_sets = ShingleSets(block["text"], similarity.shingle_chars)
            forest = DisjointSet(len(block))
            tile_ids = np.cumsum(
                is_run_start(*(block[name].to_numpy() for name in TILE_KEY))
            )
            sort_keys = 2 * tile_ids + block["is_target"].to_numpy(zero_copy_only=False)
            probes = np.flatnonzero(block["is_probe"].to_numpy(zero_copy_only=False))
            target_ranges = np.searchsorted(
                sort_keys, 2 * tile_ids[probes, None] + (1, 2)
            )
            for probe, (start, stop) in zip(probes.tolist(), target_ranges.tolist()):
                matches = np.flatnonzero(
                    shingle_sets.jaccard(probe, start, stop) >= similarity.threshold
                )
                forest.unite(np.full(len(matches), probe), start + matches)
            members, roots = forest.links()
            yield {"a": block["line"].take(members), "b": block["line"].take(roots)}
