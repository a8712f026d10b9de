import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rollbook.llm.queries import near_duplicate_groups as groups_query
from rollbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rollbook.llm.vantage import (
    VantagePointTree,
    _search_tile,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    reference_connected_components,
    load_sample_documents,
    generate_text,
)
from tests.support import to_multiset

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_near_pairs(fingerprints, max_distance):
    fingerprints = np.array(sorted(set(fingerprints)), dtype=np.uint64)
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return fingerprints[np.argwhere(within_distance)].tolist()


def reference_duplicate_groups(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    roots = reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, 4)
    )

    def get_min_doc_id(root):
        return min(
            (i for i, v in doc_fingerprints if roots[v] == root and i is not None),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_clustered_fingerprints():
    """Generate uniform random fingerprints, random walks from them, and one dense cluster."""
    rng = random.Random(5)

    def flip_random_bits(fingerprint, bit_count):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), bit_count))

    fingerprints = [rng.getrandbits(64) for _ in range(800)]
    for _ in range(1200):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints[-300:]), rng.randrange(1, 8))
        )
    return {
        *fingerprints,
        *(flip_random_bits(fingerprints[0], rng.randrange(1, 5)) for _ in range(900)),
    }


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(4, 64), (4, 100_000), (2, 64), (7, 200)]
)
def test_edges_form_same_components_as_all_pairs_search(
    spark, max_distance, shard_size
):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_df(
        spark,
        [((v + 2**63) % 2**64 - 2**63,) for v in fingerprints],
        "fingerprint long",
    )
    edge_rows = find_near_duplicate_edges(
        fingerprints_df, max_distance, shard_size
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, max_distance)
    )


def test_tile_edges_are_independent_of_row_order():
    fingerprints = np.array(
        list(generate_clustered_fingerprints()), dtype=np.uint64
    ).view(np.int64)

    def find_edges(fingerprints):
        constant_columns = {"bucket": 0, "is_probe": True, "is_target": True}
        tile = pa.Table.from_pylist(
            [
                {"fingerprint": fingerprint, **constant_columns}
                for fingerprint in fingerprints
            ]
        )
        return _search_tile(tile, max_distance=4)

    assert find_edges(fingerprints) == find_edges(fingerprints[::-1])


def test_vantage_point_tree_is_balanced_and_prunes_search():
    points = np.random.default_rng(0).integers(0, 2**64, 16_384, dtype=np.uint64)
    tree = VantagePointTree(points, mask=2**21 - 1, leaf_size=16)
    assert np.bincount(tree.homes(points)).max() < 80
    assert len(tree.visits(points, reach=1)[0]) < 0.03 * len(points) * 2**tree.depth


def test_query_matches_reference(spark, medium_dir):
    expected = [
        (i, f"{v:016x}", root)
        for i, v, root in reference_duplicate_groups(load_sample_documents(medium_dir))
    ]
    assert to_multiset(groups_query(spark, medium_dir).collect()) == to_multiset(
        expected
    )


def test_edge_cases_match_reference(spark):
    long_text = generate_text(70_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(replace_random_words(generate_text(600, 2), 1, seed) for seed in range(10)),
    ]
    docs = [
        *enumerate(texts),
        (4, "one"),
        (4, "other"),
        (None, "ONE"),
        (None, "no id at all"),
    ]
    docs_df = create_df(spark, docs).selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id", "3 AS doc"
    )
    actual = [
        (i, fingerprint % 2**64, root)
        for i, fingerprint, root in find_near_duplicate_groups(docs_df).collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_duplicate_groups(docs))


def test_retains_one_row_per_duplicate_group(spark):
    text = generate_text(2000, 3)
    expected_rows = [
        (3, text, "a"),
        (5, None, "a"),
        (8, generate_text(50, 4), None),
        (None, generate_text(50, 5), "a"),
    ]
    duplicate_rows = [
        (3, text, "b"),
        (3, text, "a"),
        (4, replace_random_words(text, 1, 0), "a"),
        (None, text, "a"),
    ]
    docs_df = create_df(
        spark,
        [*duplicate_rows, *expected_rows, (6, "", "a")],
        "doc_id long, text string, copy string",
    )
    assert to_multiset(drop_near_duplicates(docs_df).collect()) == to_multiset(
        expected_rows
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []
