import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.passages import drop_repeated_passages, find_repeated_passages
from rollbook.llm.queries import repeated_passages
from rollbook.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    load_sample_documents,
    generate_text,
)
from tests.support import to_multiset, collect_tuples

PERIODIC_SEGMENT_STRATEGY = st.tuples(
    st.lists(st.integers(0, 2), max_size=5), st.integers(1, 150)
)


def reference_deduplicate_passages(docs, window=100):
    """Return repeated spans and remaining bytes by document ID, using a set of seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        raw = (text or "").encode()
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - window + 1):
            if raw[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(raw[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
    return results


def run_passage_deduplication(spark, docs, **options):
    result_rows = find_repeated_passages(create_df(spark, docs), **options).collect()
    assert len(result_rows) == len(docs)
    return {
        row.doc_id: (list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in result_rows
    }


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(PERIODIC_SEGMENT_STRATEGY, max_size=4))
def test_concatenated_buckets_equal_suffix_array(segments):
    text = b"".join(bytes(pattern) * repeat_count for pattern, repeat_count in segments)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_size=64)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_query_matches_reference(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, (spans, kept_bytes) in reference_deduplicate_passages(docs).items()
    ]
    assert to_multiset(repeated_passages(spark, medium_dir).collect()) == to_multiset(
        expected
    )


def test_edge_cases_match_reference(spark):
    a, b, c = (generate_text(40, seed)[:100] for seed in range(3))
    texts = [
        *EDGE_CASE_TEXTS,
        *(a[:99], a[:99] + "!", a, a, f"[{a}]"),
        *(b[:50], b[50:], b, c, b + c, f"{b}-{c}"),
        *("x" * 100, "y" * 101, "ab" * 5000, "é" * 70, "\0" * 150),
        generate_text(60_000, 4) + generate_text(50, 4),
    ]
    docs = list(enumerate(texts, start=-5))
    assert run_passage_deduplication(spark, docs) == reference_deduplicate_passages(
        docs
    )


@pytest.mark.parametrize("window", [4, 13, 40])
def test_splitting_oversized_buckets_preserves_matches(spark, window):
    rng = random.Random(window)
    noise = ["".join(rng.choices("ab", k=rng.randrange(400))) for _ in range(60)]
    boilerplate_texts = [
        f"{generate_text(9, n, 4)} a line that is on every page {generate_text(9, -n, 4)}"
        for n in range(99)
    ]
    docs = list(
        enumerate(
            [
                *noise,
                *boilerplate_texts,
                *(replace_random_words(generate_text(60, 1), 2, n) for n in range(40)),
            ]
        )
    )
    assert run_passage_deduplication(
        spark, docs, window=window, pieces_per_bucket=3
    ) == reference_deduplicate_passages(docs, window)


def test_deduplication_preserves_rows_columns_and_character_boundaries(spark):
    passage = generate_text(40, 1)
    rows = [
        *[(1, f"ä{passage}ä", 0)] * 2,
        (2, f"<Ĥ{passage}ö>", 0),
        (None, f"{passage} and more", 0),
        (3, None, 0),
    ]
    deduplicated_df = drop_repeated_passages(
        create_df(spark, rows, "doc_id long, text string, _marks int")
    )
    assert to_multiset(collect_tuples(deduplicated_df)) == to_multiset(
        [*rows[:2], (2, "<>", 0), (None, " and more", 0), (3, None, 0)]
    )


def test_empty_table(spark):
    assert run_passage_deduplication(spark, []) == {}
