"""Synthetic test corpora and reference implementations of shared algorithms."""

import random

import pyarrow.parquet as pq

from rollbook.core.rows import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for splitting, hashing and decoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two WORDS",
    "ÄÖÜ straße İ ǅ joined by\u0085odd\x1cspaces",
    "tabs\tand\x0bfeeds\x0cand\rreturns\r\nand\x00nulls\x00\x00",
    "😀👩‍👩‍👧 日本語のテキスト ١٢٣ ½ é",
    "# * $ % & | < > ## <|endoftext|> it's we'll they'r I'LL 'd",
)


def generate_text(word_count, seed, vocabulary=5000):
    """Generate deterministic text from `word_count` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.randrange(vocabulary) * 2654435761 % 16**5:x}" for _ in range(word_count)
    )


def replace_random_words(text, edit_count, seed):
    """Return the text with `edit_count` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"z{rng.randrange(10**4)}"
    return " ".join(words)


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    return create_literal_df(spark, rows, schema).repartition(num_partitions)


def load_sample_documents(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
