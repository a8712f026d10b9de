"""Queries that run the corpus operators with production settings on a directory of input tables.

Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2, size, when, xxhash64

from rollbook.core.scratch import scratch_folder
from rollbook.llm import (
    bpe,
    lines,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    warc,
)
from rollbook.llm.frames import materialize_and_clean_shuffle, text_bytes
from rollbook.llm.token_counts import count_tokens
from rollbook.sources.datasets import load_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        load_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, keeping identical texts in separate sequences."""
    clustered = docs.select(
        "doc_id", "source", "text", xxhash64("text").alias("cluster")
    )
    return packing.pack_best_fit(
        count_tokens(clustered, tokenizer_file(COUNTING_TOKENIZER))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(load_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them and read each page back through the index.

    Raises OSError if an archive is corrupt, since its remaining pages would be missing.
    """
    scratch_dir = scratch_folder(spark, "warc")
    archives = warc.write_archives(
        load_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    report = warc.normalise_archives(archives, f"{scratch_dir}/by_record")
    if corrupt_archive := report.dropna(subset="problem").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.problem}")
    records = warc.read_records(
        warc.read_index(spark, f"{scratch_dir}/by_record")
    ).select(
        *("page_id", "record_type", "record_id", "refers_to"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        materialize_and_clean_shuffle(records),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    return resolved.select(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality.evaluate_repetition(docs)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    leading_cols = ("doc_id", *count_cols, "base_failed", "kept")
    return evaluated.select(
        *leading_cols, *evaluated.drop("text", *leading_cols).columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, repeated byte and span counts, and a digest of kept bytes."""
    with_spans = passages.find_repeated_passages(
        load_table(spark, data_dir, "documents")
    )
    n_bytes = length(text_bytes("text")).cast("long")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    docs = load_table(spark, data_dir, "documents")
    docs = docs.withColumn("n_bytes", length(text_bytes("text")).cast("long"))
    with_counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(tokenizer_file(ENCODING_RANKS))
    encoded = bpe.encode(load_table(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode(
        encoded.withColumn("ids_sha256", sha2("token_ids", 256)), vocabulary
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", digest)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the removed line numbers."""
    deduplicated = lines.find_duplicate_lines(load_table(spark, data_dir, "documents"))
    n_removed = size("duplicate_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select(
        "doc_id", col("kept_text").alias("text"), n_removed, "duplicate_lines"
    )
