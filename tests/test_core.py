from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from rollbook.core.joins import join_sparse
from rollbook.core.ordering import add_row_numbers
from rollbook.core.rows import create_literal_df, repeat_rows
from rollbook.core.scratch import materialize, scratch_scope
from rollbook.functions import bitsets
from tests.support import to_multiset, numbers, get_physical_plan, collect_tuples


def test_materialize_writes_to_session_checkpoint_directory(spark):
    materialized_df = materialize(numbers(spark, 1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in materialized_df.inputFiles()
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = [
        (group, value)
        for group, size in [("hot", 900), (None, 3), ("one", 1)]
        for value in range(size)
    ]
    df = create_literal_df(
        spark, rows[::-1] + [("hot", None)], "group string, value int"
    )
    group_sizes = {"hot": 901, None: 3, "one": 1}
    expected = [(group, value, value + 1, group_sizes[group]) for group, value in rows]
    expected.append(("hot", None, 901, 901))
    numbered_df = add_row_numbers(df, ["group"], ["value"])
    assert to_multiset(
        collect_tuples(numbered_df, "group", "value", "position", "group_size")
    ) == to_multiset(expected)


def test_repeat_rows_handles_small_and_large_counts(spark):
    counts = [1, 2, 4095, 4096, 4097, 10_000]
    repeated_df = repeat_rows(numbers(spark, *counts), col("n"))
    assert sorted(collect_tuples(repeated_df.groupBy("n").count())) == [
        (count, count) for count in counts
    ]


def input_files_exist(df):
    return all(Path(path.removeprefix("file:")).exists() for path in df.inputFiles())


def test_scratch_scope_keep_last_transfers_result_to_outer_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark, keep_last=True):
            intermediate_df = materialize(numbers(spark, 1))
            result_df = materialize(intermediate_df)
        assert collect_tuples(result_df) == [(1,)] and not input_files_exist(
            intermediate_df
        )
    assert not input_files_exist(result_df)


def test_scratch_scope_cleans_up_only_its_own_tables_even_on_error(spark):
    unscoped_df = materialize(numbers(spark, 1))
    with pytest.raises(KeyError), scratch_scope(spark):
        outer_df = materialize(numbers(spark, 2))
        with scratch_scope(spark):
            inner_df = materialize(numbers(spark, 3))
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
        raise KeyError
    assert input_files_exist(unscoped_df) and not input_files_exist(outer_df)


def test_sparse_join_returns_exact_matches_without_shuffle(spark):
    keys = [(number or None, None if number % 7 else "x") for number in range(5000)]
    df = create_literal_df(spark, keys * 2, "n int, t string")
    lookup_df = create_literal_df(spark, [*keys[::10], (-1, None)], "n int, t string")
    joined_df = join_sparse(df, lookup_df, ["n", "t"])
    assert to_multiset(joined_df.collect()) == to_multiset(keys[::10] * 2)
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("members", [[0], [63], [64], [1, 62, 63, 64, 127, 128]])
def test_bitset_membership_and_cardinality(spark, members):
    bits = col("bits")
    union_agg = bitsets.union(bitsets.singleton(col("n"), 129), 129).alias("bits")
    members_col = F.filter(
        sequence(lit(-1), lit(200)), lambda n: bitsets.contains(bits, n)
    )
    actual_df = (
        numbers(spark, *members * 2)
        .agg(union_agg)
        .select(members_col, bitsets.cardinality(bits))
    )
    assert collect_tuples(actual_df) == [(members, len(members))]
