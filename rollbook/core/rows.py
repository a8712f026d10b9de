"""Small relational helpers."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.columns import all_of, column

_COPIES_PER_STEP = 4096


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and runs no Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def where_equal(rows: DataFrame, /, **values: object) -> DataFrame:
    """Keep rows whose columns equal the given values. Filters set to None are ignored."""
    filters = {name: value for name, value in values.items() if value is not None}
    return rows.where(
        all_of(column(name) == lit(value) for name, value in filters.items())
    )


def repeat_rows(rows: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times (at least 1), exploding in two steps to limit array size."""
    batch_size = lit(_COPIES_PER_STEP)
    copies_in_batch = least(count - col("_done"), batch_size).cast("int")
    return (
        rows.withColumn("_done", explode(sequence(lit(0), count - 1, batch_size)))
        .withColumn("_copy", explode(array_repeat(lit(0), copies_in_batch)))
        .drop("_done", "_copy")
    )
