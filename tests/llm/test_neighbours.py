import math

import numpy as np
import pytest

from rollbook.llm.neighbours import Quantised, find_nearest_neighbours
from rollbook.llm.queries import nearest_embeddings
from tests.llm.support import create_df
from tests.support import get_physical_plan, read_table_rows, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_knn_search(queries, vectors, k):
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        neighbours += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(neighbours)


def generate_skewed_vectors(count, length):
    """Generate heavy-tailed vectors whose norms span many orders of magnitude."""
    rng = np.random.default_rng(length)
    return rng.standard_cauchy((count, length)) * 10.0 ** rng.integers(
        -9, 9, (count, 1)
    )


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_bounds_contain_exact_dot_products(length):
    vectors = generate_skewed_vectors(100, length)
    lower, upper = Quantised.of(vectors[:40]).product_bounds(Quantised.of(vectors))
    exact = vectors[:40] @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()


def test_bounds_prune_most_pairs():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    lower, upper = Quantised.of(vectors[:50]).product_bounds(Quantised.of(vectors))
    assert (upper >= np.sort(lower)[:, [-20]]).mean() < 0.02


def test_query_has_full_recall(spark, medium_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    ]
    result_df = nearest_embeddings(spark, medium_dir)
    queries = [(vec_id, vector) for vec_id, vector in vectors if vec_id % 20 == 0]
    assert sorted(collect_tuples(result_df)) == reference_knn_search(
        queries, vectors, 20
    )
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_ties_and_duplicate_rows_across_tiles(spark):
    vectors = list(enumerate(generate_skewed_vectors(150, 5).tolist(), start=-20))
    vectors += [*((n, [1e9] * 5) for n in range(200, 260)), *vectors[:30], (300, [1.0])]
    queries = vectors[:210:7]
    input_dfs = (
        create_df(spark, rows, VECTORS_SCHEMA) for rows in (queries * 2, vectors)
    )
    result_df = find_nearest_neighbours(*input_dfs, 7, values_per_block=125)
    assert sorted(collect_tuples(result_df)) == reference_knn_search(
        queries, vectors, 7
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=5),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0, 1.0]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "1 AS id", "1 AS vector"
    )
    assert sorted(
        collect_tuples(find_nearest_neighbours(vectors_df, vectors_df, 20))
    ) == [(1, 1, 2, -1), (2, 1, 1, -1)]


def test_empty_tables(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert find_nearest_neighbours(single_row_df, empty_df, 3).collect() == []
