"""A change data feed of every insert, delete and update between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    explode,
    posexplode,
    when,
    xxhash64,
)

from rollbook.core.joins import materialize_sparse_join
from rollbook.core.scratch import materialize
from rollbook.functions.columns import column, first_matching_label, row_digest
from rollbook.operators.calendar import Calendar
from rollbook.operators.changes import PAIR_KEY
from rollbook.operators.snapshots import get_content_columns
from rollbook.operators.timelines import Timelines, is_listed, was_listed

_FEED_KEY = (*PAIR_KEY, "action")


def build_change_feed(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the `action` per `delta_date` and changed `ncid`, with `changed_columns` for updates.

    A column has changed if its set of values across the voter's rows differs. Few voters change
    between dates, so row digests identify candidates and only their rows are compared by column.
    """
    keyed_rows = history.where(col("ncid").isNotNull())
    columns = [name for name in get_content_columns(history) if name != "ncid"]
    candidates = materialize(_find_changed_voters(keyed_rows, calendar, columns))

    is_update = col("action") == "update"
    compared_dates = array("delta_date", calendar.previous("delta_date"))
    update_keys = candidates.where(is_update).withColumn(
        "snapshot_date", explode(compared_dates)
    )
    fields = {f"field_{index}": column(name) for index, name in enumerate(columns)}
    df = keyed_rows.withColumns(fields).select("snapshot_date", "ncid", *fields)
    df = materialize_sparse_join(df, update_keys, ["snapshot_date", "ncid"])

    is_single_version = col("versions") == 2
    diffs = _diff_single_versions(
        df.where(is_single_version), list(fields)
    ).unionByName(_diff_value_sets(df.where(~is_single_version), list(fields)))
    changed_cols = (
        when(col(field), name) for field, name in zip(fields, columns, strict=True)
    )
    updates = diffs.select(
        *_FEED_KEY, concat_ws(",", *changed_cols).alias("changed_columns")
    )
    non_updates = candidates.where(~is_update).select(*_FEED_KEY)
    return non_updates.unionByName(
        updates.where("changed_columns != ''"), allowMissingColumns=True
    )


def _find_changed_voters(
    df: DataFrame, calendar: Calendar, columns: Sequence[str]
) -> DataFrame:
    """Find voters whose distinct rows changed, with `action` and total `versions` on both dates."""
    digest = row_digest(columns)
    versions = Timelines.of(df.withColumns(digest), calendar, ["ncid", *digest])
    changed_keys = (
        versions.steps().where(was_listed() != is_listed()).select(*PAIR_KEY).distinct()
    )

    # Nearly every voter has one version per date, so join only the exceptions and default to 1.
    n_old = col("old_rows")
    n_new = col("new_rows")
    atypical_counts = (
        versions.headcounts(["ncid"]).steps().where((n_old != 1) | (n_new != 1))
    )
    action = first_matching_label(
        {"insert": n_old == 0, "delete": n_new == 0}, otherwise="update"
    )
    return (
        changed_keys.join(atypical_counts, list(PAIR_KEY), "left")
        .fillna(1)
        .select(*PAIR_KEY, action.alias("action"), (n_old + n_new).alias("versions"))
    )


def _diff_single_versions(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flag the changed fields for voters with exactly one version on each date."""
    return df.groupBy(*_FEED_KEY).agg(
        *(
            (F.min(xxhash64(field)) != F.max(xxhash64(field))).alias(field)
            for field in fields
        )
    )


def _diff_value_sets(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flag fields with a value present on only one date. Swaps between rows are not changes."""
    values = array(*(col(field).cast("string") for field in fields))
    return (
        df.select(
            *_FEED_KEY, "snapshot_date", posexplode(values).alias("index", "value")
        )
        .groupBy(*_FEED_KEY, "index", "value")
        .agg((F.min("snapshot_date") == F.max("snapshot_date")).alias("is_one_sided"))
        .where("is_one_sided")
        .groupBy(*_FEED_KEY)
        .agg(
            *(bool_or(col("index") == i).alias(field) for i, field in enumerate(fields))
        )
    )
