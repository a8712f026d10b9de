"""Incrementally merge a snapshot into a stored roll by voter id, using merge-on-read.

The table's `base` part holds a full roll. Each merge appends a numbered revision containing all
rows of inserted or updated voters and a tombstone for each deleted voter, so unchanged voters are
not rewritten. Reads use each voter's latest revision.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit

from rollbook.core.joins import join_null_safe
from rollbook.core.scratch import materialize
from rollbook.functions.columns import first_matching_label, row_digest
from rollbook.sources.tables import Table

# After this many revisions, the next merge compacts the table with a full rewrite for fast reads.
MOST_REVISIONS = 8

_BASE_PART = "base"
_REVISION_COLUMNS = ("_revision", "_is_gone")


def read_roll(
    table: Table, project: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Read the roll as of its latest merge, applying `project` before any shuffle."""
    project = project or (lambda rows: rows)
    base = project(table.read([_BASE_PART])).drop(*_REVISION_COLUMNS)
    if not (revision_parts := table.completion().parts.keys() - {_BASE_PART}):
        return base
    revisions = project(table.read(revision_parts))
    latest = materialize(
        revisions.groupBy("ncid").agg(F.max("_revision").alias("_revision"))
    )
    revised = join_null_safe(revisions, latest, ["ncid", "_revision"], "left_semi")
    unchanged = join_null_safe(base, latest, ["ncid"], "left_anti")
    return unchanged.unionByName(
        revised.where(~col("_is_gone")).drop(*_REVISION_COLUMNS)
    )


def _compute_row_digests(rows: DataFrame) -> DataFrame:
    """Return each row's voter id and digest, plus any revision metadata columns."""
    digest = row_digest(name for name in rows.columns if name not in _REVISION_COLUMNS)
    revision_columns = (name for name in _REVISION_COLUMNS if name in rows.columns)
    return rows.withColumns(digest).select("ncid", *digest, *revision_columns)


def _compute_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Determine each voter's merge action by comparing the row digests of two rolls.

    Duplicate rows are counted before the shuffle.
    """
    digest_counts = (
        stored.withColumn("is_incoming", lit(False))
        .unionByName(incoming.withColumn("is_incoming", lit(True)))
        .groupBy("ncid", "digest_0", "digest_1")
        .agg(
            count_if(~col("is_incoming")).alias("before"),
            count_if("is_incoming").alias("after"),
        )
    )
    action = first_matching_label(
        {
            "insert": F.sum("before") == 0,
            "delete": F.sum("after") == 0,
            "keep": every(col("before") == col("after")),
        },
        otherwise="update",
    )
    return digest_counts.groupBy("ncid").agg(
        action.alias("action"),
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
    )


def overwrite_roll(table: Table, roll: DataFrame) -> None:
    """Overwrite the entire table with a full roll."""
    table.replace(roll, _BASE_PART)
    table.discard_leftovers()


def merge_roll(table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert and delete voters so that `read_roll` returns `incoming`.

    Returns `action`, `rows_before` and `rows_after` for each `ncid` on either side. A voter is
    unchanged if both sides have the same rows with the same duplicate counts. Rows with a null id
    are treated as one voter. If no voter changed, as when a snapshot is merged again, nothing is
    written.
    """
    parts = table.completion().parts
    incoming_digests = _compute_row_digests(incoming)
    stored_digests = (
        read_roll(table, _compute_row_digests) if parts else incoming_digests.limit(0)
    )
    actions = materialize(_compute_merge_actions(stored_digests, incoming_digests))
    changed = materialize(actions.where(col("action") != "keep"))
    if parts and changed.isEmpty():
        return actions
    if not parts or len(parts) > MOST_REVISIONS:
        overwrite_roll(table, incoming)
        return actions

    tombstones = changed.where(col("action") == "delete").select(
        "ncid", lit(True).alias("_is_gone")
    )
    revision = (
        join_null_safe(incoming, changed, ["ncid"], "left_semi")
        .withColumn("_is_gone", lit(False))
        .unionByName(tombstones, allowMissingColumns=True)
        .withColumn("_revision", lit(len(parts)))
    )
    table.put(revision, f"revision-{len(parts)}")
    return actions
