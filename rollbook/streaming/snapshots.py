"""Streaming jobs over snapshot rows, which may arrive out of order and in arbitrary batches."""

import datetime
from collections import Counter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rollbook.core.scratch import materialize
from rollbook.functions.voters import is_eligible
from rollbook.operators.calendar import (
    get_latest_snapshot_date,
    filter_by_snapshot_date,
    count_rows_by_snapshot,
)
from rollbook.operators.snapshots import to_current_roll, eligible
from rollbook.plans.refresh import Amendment, refresh_changes
from rollbook.sources.tables import Table
from rollbook.streaming.batches import for_each_batch, put_batch

# Materializing a row costs several scans of it, so it only pays off below this fraction of a batch.
_SMALL_SHARE_THRESHOLD = 0.25


def maintain_changes(
    stream_df: DataFrame, history: Table, changes: Table
) -> DataStreamWriter:
    """Store the rows in `history`, partitioned by date, and keep `changes` equal to a full rebuild.

    A late row can disprove its voter's changes of its own date and of the next. So on those dates
    the batch's voters are compared again, and all voters only if the date or its predecessor is
    new, or if the batch names most voters: picking those would cost more than it saves.

    The history only grows, so its row counts serve as versions; they are kept in its record.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        added_counts, voter_count = _store_batch(history, batch_df, batch_name)
        row_counts = _get_recorded_row_counts(history)
        covers_most_voters = 2 * voter_count > max(row_counts.values(), default=0)
        amendment = None
        if not covers_most_voters:
            voter_ids = materialize(
                eligible(history.read([batch_name])).select("ncid").distinct()
            )
            amendment = Amendment(row_counts - added_counts, voter_ids)
        refresh_changes(history.read(), changes, row_counts, amendment=amendment)

    return for_each_batch(stream_df, history.root, process_batch)


def _store_batch(
    history: Table, batch_df: DataFrame, batch_name: str
) -> tuple[Counter, int]:
    """Store a batch unless it is a replay. Return its row counts by date and estimated voter count.

    Spark cannot prune a micro-batch, so every action rescans its whole source. The write is
    therefore the only action. The estimate only selects a refresh strategy; results are the same.
    """
    voter_count = approx_count_distinct(when(is_eligible(), col("ncid"))).alias(
        "voters"
    )
    if batch_folder := history.completion().parts.get(batch_name):
        return (
            _read_footer_row_counts(history, batch_folder),
            history.read([batch_name]).agg(voter_count).first()[0],
        )

    previous_counts = _get_recorded_row_counts(history)
    observation = Observation()

    def build_commit_metadata(folder: str) -> dict[str, int]:
        row_counts = previous_counts + _read_footer_row_counts(history, folder)
        return {str(date): count for date, count in row_counts.items()}

    put_batch(
        history,
        batch_df.observe(observation, voter_count),
        batch_name,
        build_commit_metadata,
    )
    return (
        _get_recorded_row_counts(history) - previous_counts,
        observation.get["voters"],
    )


def _get_recorded_row_counts(history: Table) -> Counter:
    metadata = history.completion().notes
    return Counter(
        {datetime.date.fromisoformat(date): count for date, count in metadata.items()}
    )


def _read_footer_row_counts(history: Table, folder: str) -> Counter:
    """Read the row counts by date for one write from its Parquet footers.

    Only Spark's V2 Parquet source supports aggregate pushdown, so a separate session enables it.
    """
    session = history.spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    dates_df = session.read.schema("snapshot_date date").parquet(
        f"{history.root}/{folder}"
    )
    return Counter(count_rows_by_snapshot(dates_df))


def maintain_current(stream_df: DataFrame, current: Table) -> DataStreamWriter:
    """Keep `current` at the latest snapshot. A newer date overwrites it; older rows are ignored.

    The table's date never decreases, so rows older than its date at startup are filtered from the
    stream. Unlike a filter on a micro-batch, this one is pushed down, so the source can skip them.
    """

    def get_committed_date() -> str:
        return current.completion().notes.get("snapshot_date", "")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        date, is_small_share = _probe_latest_date(batch_df)
        committed_date = get_committed_date()
        batch_date = "" if date is None else str(date)
        if batch_date < committed_date:
            return
        latest_df = to_current_roll(filter_by_snapshot_date(batch_df, date))
        metadata = {"snapshot_date": batch_date}
        if is_small_share:
            # Sorting scans its input twice, so materialize to avoid rescanning all the older rows.
            latest_df = materialize(latest_df)
        if batch_date == committed_date:
            put_batch(current, latest_df, batch_name, metadata)
        else:
            current.replace(latest_df, batch_name, metadata)
            current.discard_leftovers()

    if start_date := get_committed_date():
        stream_df = stream_df.where(col("snapshot_date") >= start_date)
    return for_each_batch(stream_df, current.root, process_batch)


def _probe_latest_date(batch_df: DataFrame) -> tuple[datetime.date | None, bool]:
    """Return a batch's latest date and whether it has a small share of the rows, in one scan.

    The share is approximate, but it only selects a write strategy and does not affect the result.
    """
    observation = Observation()
    percentile_date = percentile_approx(
        "snapshot_date", 1 - _SMALL_SHARE_THRESHOLD, accuracy=100
    )
    date = get_latest_snapshot_date(
        batch_df.observe(observation, percentile_date.alias("most_until"))
    )
    return date, date is not None and observation.get["most_until"] < date


def maintain_first_seen(
    stream_df: DataFrame, first_seen: Table, counts: Table
) -> DataStreamWriter:
    """Maintain in `counts` the number of `voters` first seen in each county on each date.

    The `first_seen` table holds per-voter state. A row is appended only when a voter is new to a
    county or an earlier date arrives, which moves the voter from one date's count to the other's.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name not in first_seen.completion().parts:
            existing_df = first_seen.read() if first_seen.exists() else None
            put_batch(
                first_seen, find_first_seen_updates(batch_df, existing_df), batch_name
            )
        if batch_name in counts.completion().parts:
            return
        deltas = array(
            struct(col("first_seen"), lit(1).cast("long").alias("voters")),
            struct(
                col("replaces").alias("first_seen"),
                lit(-1).cast("long").alias("voters"),
            ),
        )
        deltas_df = (
            first_seen.read([batch_name]).select("county_id", inline(deltas)).dropna()
        )
        if counts.exists():
            deltas_df = deltas_df.unionByName(counts.read())
        totals_df = deltas_df.groupBy("county_id", "first_seen").agg(
            F.sum("voters").alias("voters")
        )
        counts.replace(totals_df.where(col("voters") > 0), batch_name)
        counts.discard_leftovers()

    return for_each_batch(stream_df, first_seen.root, process_batch)


def find_first_seen_updates(
    batch_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return new or earlier first-seen dates per county and voter, with any old date in `replaces`.

    The batch's voters are materialized first; if they are few, Spark filters `existing_df` at the
    scan. Dates are compared after a separate shuffle, so no task holds both the join inputs and the
    aggregation state. A voter has at most one existing row per date, so groups stay small.
    """
    key_cols = ["county_id", "ncid"]
    valid_df = eligible(batch_df).dropna(subset=key_cols)
    incoming_df = valid_df.groupBy(*key_cols).agg(
        F.min("snapshot_date").alias("first_seen")
    )
    if existing_df is None:
        return incoming_df.withColumn("replaces", lit(None).cast("date"))
    incoming_df = materialize(incoming_df, existing_df.sparkSession)
    previous_df = existing_df.select(*key_cols, col("first_seen").alias("replaces"))
    matched_df = previous_df.join(incoming_df.select(*key_cols), key_cols, "left_semi")
    is_earlier = col("replaces").isNull() | (col("first_seen") < col("replaces"))
    return (
        incoming_df.unionByName(matched_df, allowMissingColumns=True)
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(
            *(
                F.min(date_col).alias(date_col)
                for date_col in ("first_seen", "replaces")
            )
        )
        .where(is_earlier)
    )
