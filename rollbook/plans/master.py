"""The voter master table: the latest known record for every voter who was ever on the roll."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    least,
    lit,
    struct,
    unix_date,
)

from rollbook.core.ordering import task_count
from rollbook.functions import bitsets
from rollbook.operators.snapshots import compute_fingerprints
from rollbook.sources.buckets import read_buckets, write_buckets
from rollbook.sources.tables import Table

# Stored attributes. They also break ties between a voter's rows on one date, in ascending order.
MASTER_COLUMNS = (
    "status_cd",
    "county_id",
    "precinct_abbrv",
    "party_cd",
    "res_street_address",
)

_SEEN_COLUMNS = ("first_seen", "last_seen", "dates_seen")


def upsert_master(table: Table, snapshots_df: DataFrame) -> bool:
    """Upsert one or more snapshots by `ncid`, and return whether anything was written.

    Each record tracks the set of dates on which the voter was seen and takes its values from the
    latest one, so the upsert is idempotent and order-independent. Previously applied snapshots are
    detected by fingerprint and skipped.

    The master is bucketed by ID, so only incoming records are shuffled. Its single part is named
    after the bucket count, which is set from the session's shuffle partitions on the first write.
    """
    source_df = snapshots_df.select("snapshot_date", "ncid", *MASTER_COLUMNS)
    commit = table.completion()
    pending = {
        date: fingerprint
        for date, _, fingerprint in compute_fingerprints(source_df).collect()
        if fingerprint not in commit.notes.get(str(date), [])
    }
    if commit.version > 0 and not pending:
        return False

    # The notes keep dates in arrival order, so late-arriving snapshots do not shift bitset indexes.
    applied = dict(commit.notes)
    for date, fingerprint in sorted(pending.items()):
        applied[str(date)] = [*applied.get(str(date), []), fingerprint]

    records_df = _to_master_records(
        source_df.where(col("snapshot_date").isin(*pending)), list(applied)
    )
    num_buckets = next(map(int, commit.parts), task_count(table.spark))
    records_df = records_df.repartition(num_buckets, "ncid")
    for folder in commit.parts.values():
        existing_df = read_buckets(
            table.spark, f"{table.root}/{folder}", commit.schema, "ncid", num_buckets
        )
        records_df = merge_records(existing_df, records_df)

    folder = table.new_folder()
    write_buckets(records_df, f"{table.root}/{folder}", "ncid", num_buckets)
    table.complete(commit, records_df.schema, {str(num_buckets): folder}, applied)
    table.discard_leftovers()
    return True


def merge_records(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge two DataFrames into one record per voter. Each input must be unique on `ncid`."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "ncid",
            struct(*_SEEN_COLUMNS, _record_sort_key().alias("values")).alias(name),
        )

    old, new = col("old"), col("new")
    latest_values = least(old["values"], new["values"])
    joined_df = pack_as_struct(existing_df, "old").join(
        pack_as_struct(updates_df, "new"), "ncid", "full"
    )
    return joined_df.select(
        "ncid",
        least(old.first_seen, new.first_seen).alias("first_seen"),
        greatest(old.last_seen, new.last_seen).alias("last_seen"),
        bitsets.either(old.dates_seen, new.dates_seen).alias("dates_seen"),
        *(latest_values[name].alias(name) for name in MASTER_COLUMNS),
    )


def read_master(table: Table) -> DataFrame:
    """Read the master, with when each voter was seen and whether they are in the latest snapshot."""
    latest_date = lit(max(table.completion().notes, default=None)).cast("date")
    return table.read().select(
        "ncid",
        "first_seen",
        "last_seen",
        bitsets.cardinality(col("dates_seen")).alias("snapshots_seen"),
        (col("last_seen") == latest_date).alias("on_roll"),
        *MASTER_COLUMNS,
    )


def _to_master_records(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Aggregate to one record per voter. `dates_seen` is a bitset of indexes into `dates`."""
    date = col("snapshot_date")
    date_index = (array_position(lit(list(dates)).cast("array<date>"), date) - 1).cast(
        "int"
    )
    date_bitset = bitsets.singleton(date_index, len(dates))
    return (
        df.where(col("ncid").isNotNull())
        .withColumns({"first_seen": date, "last_seen": date, "dates_seen": date_bitset})
        .groupBy("ncid", *MASTER_COLUMNS)
        .agg(*_seen_aggregates(len(dates)))
        .groupBy("ncid")
        .agg(*_seen_aggregates(len(dates)), F.min(_record_sort_key()).alias("winner"))
        .select("ncid", *_SEEN_COLUMNS, *(f"winner.{name}" for name in MASTER_COLUMNS))
    )


def _seen_aggregates(date_count: int) -> list[Column]:
    """Build the aggregate expressions for `first_seen`, `last_seen` and `dates_seen`."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bitsets.union(col("dates_seen"), date_count).alias("dates_seen"),
    ]


def _record_sort_key() -> Column:
    """Build a struct that sorts by `last_seen` descending, then by values ascending, nulls last."""
    sort_fields = [(-unix_date("last_seen")).alias("age")]
    for name in MASTER_COLUMNS:
        sort_fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*sort_fields)
