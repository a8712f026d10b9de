import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from rollbook.core.rows import create_literal_df
from rollbook.sources.tables import Table
from tests.support import to_multiset, numbers, collect_tuples

EDGE_CASE_CODES = ["01", "1", "1.0", " ", "N/A", "a%2Fb", "é=:*", "..", "null", None]
UNSTORABLE_CODES = ["", "__HIVE_DEFAULT_PARTITION__", "/" * 300, "a._COPYING_", "~~"]


@pytest.mark.parametrize("codes", [EDGE_CASE_CODES, EDGE_CASE_CODES + UNSTORABLE_CODES])
def test_arbitrary_string_partition_values_round_trip(spark, tmp_path, codes):
    table = Table(spark, str(tmp_path), partition_by=("code",), sort_by=("n",))
    table.replace(create_literal_df(spark, enumerate(codes), "n int, code string"))
    assert sorted(collect_tuples(table.read())) == list(enumerate(codes))


def test_skewed_partition_is_split_across_tasks_and_stays_sorted(spark, tmp_path):
    skewed_df = spark.range(0, 4000, 1, 8).select(
        lit("hot").alias("code"),
        when(col("id") % 2 == 0, xxhash64("id")).alias("street"),
    )
    Table(spark, str(tmp_path), ("code",), ("street",)).replace(skewed_df)
    streets_per_file = [
        pq.ParquetFile(path).read()["street"].to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    streets = [street for file_streets in streets_per_file for street in file_streets]
    assert max(map(len, streets_per_file)) < 1500
    assert streets == sorted(streets[:2000]) + [None] * 2000


def test_put_overwrites_existing_part(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for part, value in [("a", 1), ("b", 2), ("b", 3)]:
        table.put(numbers(spark, value), part)
    assert sorted(collect_tuples(table.read())) == [(1,), (3,)]
    assert collect_tuples(table.read(["b", "unknown"])) == [(3,)]
    assert len(table.unused_folders()) == 1


def test_put_merges_schema_and_replace_overwrites_it(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.put(numbers(spark, 1, name="old"), "a")
    table.put(numbers(spark, 2, name="new"), "b")
    assert to_multiset(collect_tuples(table.read(), "old", "new")) == to_multiset(
        [(1, None), (None, 2)]
    )
    table.replace(numbers(spark, 3, name="new"))
    assert table.read().columns == ["new"]


def test_reader_has_snapshot_isolation_during_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(numbers(spark, 1))
    original_df = table.read()
    table.replace(numbers(spark, 2))
    assert (collect_tuples(original_df), collect_tuples(table.read())) == (
        [(1,)],
        [(2,)],
    )


def test_write_is_invisible_until_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    write_dir = table.write(numbers(spark, 1))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.unused_folders() == [f"{tmp_path}/{write_dir}"]


def test_commit_from_stale_version_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    stale_commit = table.completion()
    table.replace(numbers(spark, 1))
    with pytest.raises(FileExistsError):
        table.complete(stale_commit, numbers(spark).schema, {}, None)
    assert collect_tuples(table.read()) == [(1,)]


def test_cleanup_deletes_only_orphan_files_from_current_run(
    spark, tmp_path, start_new_run
):
    (tmp_path / "notes").mkdir()
    table = Table(spark, str(tmp_path))
    table.replace(numbers(spark, 1))
    (previous_write_dir,) = tmp_path.glob("write_id=*")

    start_new_run()
    for value in (2, 3):
        table.replace(numbers(spark, value))
    table.discard_leftovers()
    assert table.unused_folders() == [str(previous_write_dir)]
    assert (tmp_path / "notes").exists()
    assert collect_tuples(table.read()) == [(3,)]


def test_read_uses_stored_partitioning_and_put_rejects_mismatch(spark, tmp_path):
    df = create_literal_df(spark, [(1, "")], "n int, code string")
    Table(spark, str(tmp_path), partition_by=("code",)).put(df, "a")
    unpartitioned = Table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="partitioned by"):
        unpartitioned.put(df, "b")
    assert collect_tuples(unpartitioned.read()) == [(1, "")]


def test_overwritten_partition_of_active_write_is_reported_unused(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=("n",))
    table.put_partitions(numbers(spark, 1, 2).withColumn("value", lit("old")), [], {})
    (overwritten_dir,) = tmp_path.glob("*/n=2")
    table.put_partitions(numbers(spark, 2).withColumn("value", lit("new")), ["1"], {})
    assert sorted(collect_tuples(table.read())) == [(1, "old"), (2, "new")]
    assert table.unused_folders() == [str(overwritten_dir)]


@pytest.mark.parametrize("partition_by", [(), ("n",), ("n", "code"), ("code", "n")])
def test_read_filters_by_integer_value_with_any_partitioning(
    spark, tmp_path, partition_by
):
    rows = [(1, "a", 1), (1, "b", 2), (-1, "a", 3), (None, "a", 4)]
    table = Table(spark, str(tmp_path), partition_by)
    table.replace(create_literal_df(spark, rows, "n int, code string, value int"))
    for number in (1, -1, 7):
        assert sorted(collect_tuples(table.read(n=number))) == [
            row for row in rows if row[0] == number
        ]


def test_filtered_read_does_not_list_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=("n",))
    table.replace(create_literal_df(spark, [(1, 1), (2, 2)], "n int, value int"))
    # Spark's partition discovery fails as soon as it lists a file at the wrong depth.
    (other_partition_dir,) = tmp_path.glob("*/n=2")
    (other_partition_dir / "deeper=1").mkdir()
    (other_partition_dir / "deeper=1" / "stray.parquet").write_text("stray")
    assert collect_tuples(table.read(n=1)) == [(1, 1)]
    with pytest.raises(Exception, match="CONFLICTING_PARTITION"):
        table.read()


@pytest.mark.parametrize(
    ("partition_by", "expected"),
    [
        ((), [-1, 2, 3]),
        (("code", "n"), [-1, 2, 3]),
        (("n",), [-1, 3]),
        (("n", "code"), [-1, 3]),
    ],
)
def test_read_named_by_prunes_on_leading_partition_columns(
    spark, tmp_path, partition_by, expected
):
    table = Table(spark, str(tmp_path), partition_by)
    table.replace(
        numbers(spark, -1, 2, 3).withColumns({"code": lit("a/b"), "other": lit(0)})
    )
    keys_df = numbers(spark, -1, 3, 3, 9, None).withColumn("code", lit("a/b"))
    assert sorted(collect_tuples(table.read_named_by(keys_df))) == [
        (n, "a/b", 0) for n in expected
    ]


def test_no_matching_partitions_returns_empty_df_with_full_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("n",))
    table.replace(numbers(spark, 1).withColumn("other", lit(0)))
    actual_df = table.read_named_by(numbers(spark, 2))
    assert actual_df.columns == ["n", "other"] and actual_df.isEmpty()


def test_read_fails_on_corrupt_parquet_page(spark, tmp_path):
    table = Table(spark, str(tmp_path), compression="uncompressed")
    table.replace(create_literal_df(spark, [("intact",)], "text string"))
    # Deliberately corrupt the page for this test.
    (path,) = tmp_path.rglob("*.parquet")
    path.write_bytes(path.read_bytes().replace(b"intact", b"broken", 1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_placeholder_partition_value_does_not_prevent_pruning(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=("code",))
    table.replace(
        create_literal_df(
            spark, enumerate(["01", "02", "x" * 300]), "n int, code string"
        )
    )
    # Corrupt the file so that the test fails if it is scanned.
    (path,) = tmp_path.glob("*/code=02/*.parquet")
    path.write_bytes(b"not parquet")
    for number, code in [(0, "01"), (2, "x" * 300)]:
        assert collect_tuples(table.read().where(col("code") == code)) == [
            (number, code)
        ]
