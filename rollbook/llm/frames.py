"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from rollbook.core.scratch import materialize, scratch_scope
from rollbook.functions.columns import all_of, column

DOCUMENT_KEY = ("doc", "version")

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str = "_computed") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_bytes(text_col: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(column(text_col).cast("binary"), lit(b""))


def valid_text(text_col: str) -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit("")))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns, which identify and order documents.

    Documents sort by integer id, nulls last. Rows with the same id but different text are distinct
    documents, ordered by text hash. Rows with the same id and text are the same document.
    """
    doc_id = column(id_col).cast("long")
    version = xxhash64(doc_id.isNull(), text_bytes(text_col))
    return [coalesce(doc_id, lit(_MAX_ID)).alias("doc"), version.alias("version")]


def join_by_document_key(
    docs: DataFrame, id_col: str, text_col: str, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `annotations` to `docs` on `DOCUMENT_KEY`, as the struct column `output_col`."""
    key_exprs = dict(zip(DOCUMENT_KEY, document_key(id_col, text_col), strict=True))
    join_condition = all_of(
        expr == col(output_col)[key] for key, expr in key_exprs.items()
    )
    return docs.join(
        annotations.select(struct("*").alias(output_col)), join_condition, "left"
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its shuffle files.

    Spark would otherwise keep them until its next garbage collection, so a multi-step job would
    need disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY, None)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stored_alone(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and delete its intermediate data."""

    @wraps(job)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        with scratch_scope(df.sparkSession, keep_last=True):
            return materialize_and_clean_shuffle(job(df, *args))

    return wrapper
