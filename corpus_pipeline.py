"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, and stages that remove text recompute `n_chars`. Input text is never truncated, null
IDs sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rollbook.llm import lines, passages, quality, simhash
from rollbook.llm.frames import materialize_and_clean_shuffle
from rollbook.llm.queries import pack_documents
from rollbook.sources.datasets import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including null and empty ones."""
    return quality.drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence.

    Duplicate rows get identical edits. Documents that are null, blank or left blank are dropped.
    """
    return _recompute_n_chars(lines.drop_duplicate_lines(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Duplicate rows collapse to one row. All null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence.

    Duplicate rows get identical edits. Documents that are null, blank or left blank are dropped.
    """
    return _recompute_n_chars(passages.drop_repeated_passages(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences.

    Duplicate rows go to different sequences. Null or empty text produces a row with no sequence.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    non_blank_df = docs.where(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return non_blank_df
    return non_blank_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
