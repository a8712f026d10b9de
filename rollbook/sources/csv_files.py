"""Write CSV that preserves values: no trimming, embedded quotes doubled, a header in each file.

Spark's CSV writer rewrites line breaks inside values, so records are built with Column expressions
and written as text. The output files are then renamed to `part-00000.csv` and so on.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollbook.core import files
from rollbook.core.joins import join_null_safe
from rollbook.core.ordering import add_row_numbers, range_partition_and_sort, task_count
from rollbook.core.rows import create_literal_df
from rollbook.core.scratch import materialize
from rollbook.functions.columns import quotient
from rollbook.functions.delimited import csv_field, csv_line
from rollbook.functions.paths import safe_partition_value

CRLF = "\r\n"
LF = "\n"

# Larger outputs are split across files, so no task has to write a file of unbounded size.
ROWS_PER_FILE = 1_000_000

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_IDS_PER_TASK = 1 << 33

_MAX_CONCURRENT_MOVES = 8

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    folders: Mapping[str, str] | None = None,
    order: Sequence[str] = (),
    line_end: str = CRLF,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write `df` as CSV to the new directory `path`. Nulls and empty strings become empty fields.

    `folders` maps the name of each partition level to its source column; those columns are also
    kept in the files. Each directory gets one file unless it exceeds `rows_per_file`. With `order`,
    rows are sorted within and across files. With neither option, there is no shuffle; with either,
    the input is scanned more than once, so materialize it if it is expensive to compute.
    """
    # Column names may be duplicated, so refer to fields by position.
    column_names = df.columns
    fields = [f"_field_{index}" for index in range(len(column_names))]
    field_by_name = dict(zip(column_names, fields, strict=True))
    order = [field_by_name[name] for name in order]
    partitions = {
        level: safe_partition_value(col(field_by_name[name]).cast("string"))
        for level, name in (folders or {}).items()
    }
    line_col = csv_line(array(*map(csv_field, fields))).alias("csv_line")
    lines = (
        df.toDF(*fields).withColumns(partitions).select(*partitions, *order, line_col)
    )
    names_df = create_literal_df(
        df.sparkSession, [(column_names,)], "names array<string>"
    )
    (header,) = names_df.select(csv_line(transform("names", csv_field))).first()

    if partitions:
        headers = (
            lines.select(*partitions).distinct().withColumn("csv_line", lit(header))
        )
        write_csv_lines(
            lines, headers, path, list(partitions), order, line_end, rows_per_file
        )
        return
    if order:
        lines = range_partition_and_sort(lines, [], order)
    # `explode` stops Spark from assigning IDs to literal rows before distributing them to tasks.
    lines = lines.select(explode(array("csv_line")).alias("csv_line"))
    is_first_in_file = (
        monotonically_increasing_id() % _IDS_PER_TASK % rows_per_file == 0
    )
    records = lines.select(
        concat_ws(line_end, when(is_first_in_file, header), "csv_line")
    )
    writer = records.write.options(lineSep=line_end, maxRecordsPerFile=rows_per_file)
    _publish(df.sparkSession, writer, path, levels=0, if_empty=header + line_end)


def write_csv_lines(
    lines: DataFrame,
    headers: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order: Sequence[str] = (),
    line_end: str = CRLF,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write preformatted `csv_line` records to one directory per partition, with its own header.

    `headers` has one row per partition. A partition with no lines gets a header-only file.
    """
    num_files = ceil(count("*") / rows_per_file).alias("parts")
    file_counts = materialize(lines.groupBy(*partition_cols).agg(num_files))
    if order:
        file_index = quotient(col("position") - 1, rows_per_file)
        data_rows = add_row_numbers(lines, partition_cols, order).withColumn(
            "part", file_index
        )
    else:
        # Salt the hash with the partition ID so that even identical lines spread across files.
        hashed_df = lines.withColumn("lot", xxhash64("csv_line", spark_partition_id()))
        file_cols = {"part": pmod("lot", "parts"), "position": lit(1)}
        data_rows = join_null_safe(hashed_df, file_counts, partition_cols).withColumns(
            file_cols
        )

    file_indexes = explode(sequence(lit(0), zeroifnull(col("parts") - 1)))
    header_rows = join_null_safe(headers, file_counts, partition_cols, "left").select(
        *partition_cols,
        file_indexes.alias("part"),
        lit(0).alias("position"),
        "csv_line",
    )
    writer = (
        header_rows.unionByName(data_rows.select(header_rows.columns))
        .repartition(task_count(lines.sparkSession), *partition_cols, "part")
        .sortWithinPartitions(*partition_cols, "part", "position")
        .drop("position")
        .write.partitionBy(*partition_cols, "part")
        .option("lineSep", line_end)
    )
    _publish(lines.sparkSession, writer, path, levels=len(partition_cols))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str = CRLF,
) -> DataFrame:
    """Read all `write_csv` output under `path`, as strings unless a `schema` is given.

    Empty fields are read as null.
    """
    options = {"multiLine": True, "recursiveFileLookup": True, "mode": "FAILFAST"}
    return spark.read.csv(path, schema, lineSep=line_end, **_CSV_OPTIONS, **options)


def _publish(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    levels: int,
    if_empty: str = "",
) -> None:
    """Write to a temp directory and move files into place, keeping the top `levels` directories.

    As with Spark's own commit protocol, this takes one rename per file.
    """
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    temp_dir = files.new_folder(path, "_draft-")
    writer.options(**files.no_checksum_options(spark)).text(temp_dir)

    temp_files = [
        name.split("/")
        for name, size in files.list_file_sizes(spark, temp_dir).items()
        if size
    ]
    temp_files.sort(
        key=lambda segments: [(len(segment), segment) for segment in segments]
    )
    renames = {
        "/".join([temp_dir, *segments]): "/".join(
            [path, *partition, f"part-{index:05}.csv"]
        )
        for partition, partition_files in groupby(
            temp_files, key=lambda segments: segments[:levels]
        )
        for index, segments in enumerate(partition_files)
    }
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(partial(files.move, spark), renames, renames.values()))
    if if_empty and not temp_files:
        files.create_text_file(spark, f"{path}/part-00000.csv", if_empty)
    files.remove_if_owned(spark, temp_dir)
    files.create_text_file(spark, f"{path}/_SUCCESS", "")
