from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.blocks import Texts
from rollbook.llm.lines import drop_duplicate_lines, find_duplicate_lines
from rollbook.llm.minhash import ShingleSets, SimilarityConfig
from rollbook.llm.queries import deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    reference_connected_components,
    load_sample_documents,
    generate_text,
)
from tests.support import to_multiset, collect_tuples


def reference_deduplicate_lines(docs):
    """Deduplicate lines by all-pairs comparison and return the remaining text by document ID."""
    occurrences = defaultdict(list)
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.encode().strip():
                occurrences[line].append((doc_id, line_no))
    shingle_sets = {
        positions[0]: {t[i : i + 8] for i in range(max(len(t) - 7, 1))}
        for t, positions in occurrences.items()
    }
    edges = [
        (p, q)
        for (p, a), (q, b) in combinations(shingle_sets.items(), 2)
        if 0.7 < len(a) / len(b) < 1.4 and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    duplicates = {p for positions in occurrences.values() for p in positions} - set(
        reference_connected_components(shingle_sets, edges).values()
    )
    return {
        i: text
        and "\n".join(
            t for n, t in enumerate(text.split("\n")) if (i, n) not in duplicates
        )
        for i, text in docs
    }


@pytest.mark.parametrize("shingles", [9, 45, 450])
def test_banding_matches_pairs_at_threshold_but_not_unrelated_pairs(shingles):
    rng = np.random.default_rng(shingles)
    shift = shingles // 9
    texts = [
        "".join(map(chr, rng.integers(97, 400, shingles + 7 + shift)))
        for _ in range(2000)
    ]
    left_keys, right_keys = (
        SimilarityConfig().band_keys(
            Texts.of(pa.array([text[text_slice] for text in texts]))
        )
        for text_slice in (slice(shift, None), slice(-shift))
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.99
    assert not (left_keys[1:] == right_keys[:-1]).any()


@pytest.mark.parametrize("width", [1, 3, 8, 11])
def test_jaccard_similarity_is_exact_for_multibyte_text(width):
    rng = np.random.default_rng(width)
    lines = [
        "".join(rng.choice([*"aaaaaaaaé😀"], rng.integers(width, 99)))
        for _ in range(30)
    ]
    reference_sets = [
        {line[start : start + width] for start in range(len(line) - width + 1)}
        for line in lines
    ]
    shingle_sets = ShingleSets(pa.array(lines), width)
    for index, shingles in enumerate(reference_sets):
        expected = [
            len(shingles & other) / len(shingles | other)
            for other in reference_sets[5:]
        ]
        assert shingle_sets.jaccard(index, 5, len(lines)).tolist() == expected


def test_query_matches_reference(spark, small_dir):
    actual = dict(
        collect_tuples(deduplicated_lines(spark, small_dir), "doc_id", "text")
    )
    assert actual == reference_deduplicate_lines(load_sample_documents(small_dir))


def test_handles_chains_clusters_and_edge_cases_with_small_tiles(spark):
    chain = [generate_text(60, 1)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 1, seed))
    cluster = [
        replace_random_words(generate_text(40, 2), 1 + seed % 3, seed)
        for seed in range(150)
    ]
    long_text = generate_text(40_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain[::2],
        *chain[1::2],
        long_text,
        replace_random_words(long_text, 9, 0),
    ]
    texts += [
        f"{line}\n\nfooter\n{generate_text(9, n)}\n" for n, line in enumerate(cluster)
    ]
    docs = list(enumerate(texts))
    result_df = find_duplicate_lines(create_df(spark, docs), tile_bytes=10_000)
    assert dict(
        collect_tuples(result_df, "doc_id", "kept_text")
    ) == reference_deduplicate_lines(docs)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "b\nc", 0),
        (2, "a\n\nb\n\nb", 0),
        (1, "a", 0),
        (1, "a", 0),
        (3, None, 0),
    ]
    deduplicated_df = drop_duplicate_lines(
        create_df(spark, rows, "doc_id long, text string, _found int")
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        [(None, "c", 0), (2, "\nb\n", 0), *rows[2:]]
    )


def test_empty_table(spark):
    assert find_duplicate_lines(create_df(spark, [])).collect() == []
