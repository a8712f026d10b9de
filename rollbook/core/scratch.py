"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.core import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Small row groups let many tasks read a single task's output in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the current `scratch_scope` or the app exits."""
    folder = files.make_temporary_folder(
        spark, _get_shared_folder(spark), f"rollbook-{label}-"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the scratch folders created in a block on exit, so they do not accumulate.

    DataFrames that read from them must not be used after the block. With `keep_last`, the most
    recently created folder is treated as the block's result and passed to the enclosing scope.
    """
    created_folders: list[str] = []
    outer_folders = _scoped_folders.get([])
    token = _scoped_folders.set(created_folders)
    try:
        yield
        if keep_last and created_folders:
            outer_folders.append(created_folders.pop())
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_if_owned(spark, folder)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, schema: StructType | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back in `spark` or its own session.

    This truncates the lineage like a checkpoint. It also enables column pruning, join planning
    based on the table's actual size, and skew join optimization in downstream steps.
    The table is read with the schema of `df` unless `schema` is given.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder(spark)


@lru_cache(maxsize=8)
def _get_local_temp_folder(spark: SparkSession) -> str:
    """Return a private temp folder, shared by all tasks in local mode and deleted on app exit."""
    parent = f"file:{tempfile.gettempdir()}"
    folder = files.make_temporary_folder(spark, parent, "rollbook-")
    os.chmod(folder.removeprefix("file:"), 0o700)
    return folder
