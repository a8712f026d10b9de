"""Who is new or has moved between two snapshots.

The rule is one-sided and follows SQL's nulls. A newer row gives one change row if no older row has
its key, and otherwise one for each older row of that key in another place. A null key matches
nothing, a null place differs from nothing, and voters who left give no row.

Two snapshots are compared by one left join. A whole history is compared by `change_tallies`, which
reads the narrow columns alone and forms no pairs; whole rows are then fetched only for its changes.
"""

import datetime
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.core.joins import materialize_sparse_join
from rollbook.core.rows import repeat_rows
from rollbook.functions.columns import any_of, column, is_true
from rollbook.functions.text import street_name
from rollbook.functions.voters import is_active
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import eligible
from rollbook.operators.timelines import Timelines, is_listed, voter_date_window
from rollbook.schema import CHANGE_FLAGS, LOCATION_KEY, MOVE_FLAGS

PAIR_KEY = ("delta_date", "ncid")

_LOCATION_KEY = (*PAIR_KEY, *LOCATION_KEY)


def changed_rows(
    new_df: DataFrame,
    old_df: DataFrame,
    join_keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return rows of `new_df` that have no match in `old_df` or differ in `tracked_cols`.

    The `_before` struct holds the old values and is null for unmatched rows. `old_df` is
    pre-aggregated to one narrow row per key and tracked values, which minimizes join fan-out and
    lets Spark split a skewed key in `new_df` across tasks.
    """
    old_counts = (
        old_df.dropna(subset=list(join_keys))
        .groupBy(*join_keys, *tracked_cols)
        .agg(count("*").alias("_copies"))
        .select(*join_keys, struct(*tracked_cols).alias("_before"), "_copies")
    )
    before = col("_before")
    has_changed = any_of(before[name] != column(name) for name in tracked_cols)
    changed_df = new_df.join(old_counts, list(join_keys), "left").where(
        before.isNull() | has_changed
    )
    expanded_df = repeat_rows(changed_df, coalesce("_copies", lit(1)))
    return expanded_df.select(*map(column, new_df.columns), "_before")


def classify_changes(
    changed_df: DataFrame, move_flags: Mapping[str, str] = MOVE_FLAGS
) -> DataFrame:
    """Replace the `_before` struct from `changed_rows` with mutually exclusive change flags.

    `move_flags` maps each tracked column to a flag, ordered from coarse to fine. A flag is set if
    its column differs and all coarser columns are equal, so a null county sets no move flag.
    """
    before = col("_before")
    flags = {"new_registration": before.isNull()}
    coarser_cols_equal = lit(True)
    for name, flag in move_flags.items():
        flags[flag] = is_true(coarser_cols_equal & (before[name] != column(name)))
        coarser_cols_equal &= before[name] == column(name)
    return changed_df.withColumns(flags).drop("_before")


def compute_snapshot_delta(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Change rows between two snapshots: the newer row, its flags and its `street_name`.

    Only eligible rows are compared, so a voter who was inactive or incomplete counts as new.
    """
    changed_df = changed_rows(
        eligible(new_df), eligible(old_df), ["ncid"], LOCATION_KEY
    )
    return (
        classify_changes(changed_df)
        .withColumnRenamed("snapshot_date", "delta_date")
        .withColumn("street_name", street_name())
    )


def delta_history(
    history: DataFrame,
    calendar: Calendar,
    dates: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Return the `compute_snapshot_delta` rows for each snapshot against its predecessor.

    If `dates` is given, only those deltas are computed, reading just those snapshots and their
    predecessors. Changed rows are computed eagerly and materialized in a scratch table.
    """
    date_pairs = [
        pair for pair in pairwise(calendar.dates) if dates is None or pair[1] in dates
    ]
    if not date_pairs:
        return compute_snapshot_delta(history.limit(0), history.limit(0))
    pruned_calendar = Calendar.from_dates(date for pair in date_pairs for date in pair)
    changed_df = compute_weighted_changes(
        history, pruned_calendar, [new_date for _, new_date in date_pairs]
    )
    expanded_df = repeat_rows(changed_df, col("_copies")).drop("_copies")
    return expanded_df.fillna(False, list(CHANGE_FLAGS)).withColumn(
        "street_name", street_name()
    )


def compute_change_flags(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the date, id, location and flags of each `delta_history` row, skipping its join."""
    return repeat_rows(compute_change_counts(history, calendar), col("freq")).drop(
        "per_row", "freq"
    )


def compute_change_counts(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the rows of `delta_history` without generating them.

    Returns one row per `delta_date`, `ncid`, location and flag combination. `per_row` is the number
    of change rows produced by each new row in the group, and `freq` is the group total.
    """
    steps = Timelines.of(
        eligible(history), calendar, ["ncid", *LOCATION_KEY]
    ).unsettled(["ncid"])
    count_exprs = _change_count_exprs()
    return (
        steps.where(col("new_total") > 0)
        .withColumns(count_exprs)
        .where(is_listed())
        .unpivot([*_LOCATION_KEY, "new_rows"], list(count_exprs), "kind", "per_row")
        .where(col("per_row") > 0)
        .select(
            *_LOCATION_KEY,
            *((col("kind") == flag).alias(flag) for flag in CHANGE_FLAGS),
            "per_row",
            (col("per_row") * col("new_rows")).alias("freq"),
        )
    )


def _change_count_exprs() -> dict[str, Column]:
    """Build expressions counting the change rows of each kind per new row at a step's location.

    Old rows in other locations are counted by subtracting same-location rows from the voter's
    total, which avoids generating pairs however many locations an id has.
    """

    def window_sum(row_count: Column, *partition_cols: str) -> Column:
        return F.sum(row_count).over(voter_date_window(*partition_cols))

    def sum_other_precincts(row_count: Column) -> Column:
        return window_sum(row_count) - window_sum(row_count, "precinct_abbrv")

    old_count = when(col("ncid").isNotNull(), col("old_rows")).otherwise(0)
    has_county = col("county_id").isNotNull()
    null_county_count = when(has_county, 0).otherwise(old_count)
    county_total = window_sum(old_count, "county_id")
    # If either county is null, a different precinct counts as a change but sets no flag.
    unflagged_count = when(has_county, sum_other_precincts(null_county_count))
    return {
        "new_registration": (window_sum(old_count) == 0).cast("long"),
        "moved_counties": when(
            has_county, window_sum(old_count - null_county_count) - county_total
        ),
        "moved_precincts": when(has_county, county_total - old_count),
        "unflagged": unflagged_count.otherwise(sum_other_precincts(old_count)),
    }


def compute_weighted_changes(
    history: DataFrame,
    calendar: Calendar,
    dates: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Return new or changed rows with their flags and their change row count as `_copies`."""
    date_filter = col("delta_date").isin(
        list(calendar.dates[1:] if dates is None else dates)
    )
    change_counts = compute_change_counts(history, calendar)
    weights = change_counts.select(
        *_LOCATION_KEY, *CHANGE_FLAGS, col("per_row").alias("_copies")
    )
    new_df = eligible(history).withColumnRenamed("snapshot_date", "delta_date")
    return materialize_sparse_join(
        new_df.where(date_filter), weights.where(date_filter), _LOCATION_KEY
    )


def precinct_diff(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return active rows of `new_df` that are absent from `old_df` or have changed precinct.

    Unlike `compute_snapshot_delta`, this standalone comparison matches old rows of any status,
    ignores the county and does not require a precinct or race. It adds no columns.
    """
    return changed_rows(
        new_df.where(is_active()), old_df, ["ncid"], ["precinct_abbrv"]
    ).drop("_before")


def compute_precinct_diff_history(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the `precinct_diff` of each snapshot against its predecessor, by `delta_date`."""
    has_precinct = col("precinct_abbrv").isNotNull()
    old_total_with_precinct = F.sum(when(has_precinct, col("old_rows"))).over(
        voter_date_window()
    )
    is_unmatched = col("ncid").isNull() | (col("old_total") == 0)
    num_copies = when(is_unmatched, 1).when(
        has_precinct, old_total_with_precinct - col("old_rows")
    )
    join_keys = [*PAIR_KEY, "precinct_abbrv"]
    weights = (
        Timelines.of(history, calendar, ["ncid", "precinct_abbrv"])
        .unsettled(["ncid"])
        .withColumn("_copies", num_copies)
        .where(is_listed() & (col("_copies") > 0))
        .select(*join_keys, "_copies")
    )
    new_df = history.where(is_active()).withColumnRenamed("snapshot_date", "delta_date")
    return repeat_rows(
        materialize_sparse_join(new_df, weights, join_keys), col("_copies")
    ).drop("_copies")


def compute_precinct_diff_counts(
    df: DataFrame, is_old: Column, is_new: Column
) -> DataFrame:
    """Return one row with the old, new and `precinct_diff` row counts, using a single scan.

    `is_old` and `is_new` select the two sides of the comparison; a row may belong to both.
    """
    precinct_counts = df.groupBy("ncid", "precinct_abbrv").agg(
        count_if(is_old).alias("old"),
        count_if(is_new).alias("new"),
        count_if(is_new & is_active()).alias("active"),
    )

    def sum_with_precinct(value: Column) -> Column:
        return F.sum(when(col("precinct_abbrv").isNotNull(), value).otherwise(0))

    old_count = col("old")
    active_count = col("active")
    is_matched = col("ncid").isNotNull() & (F.sum(old_count) > 0)
    old_count_with_id = when(col("ncid").isNotNull(), old_count).otherwise(0)
    move_count = sum_with_precinct(active_count) * sum_with_precinct(
        old_count
    ) - sum_with_precinct(active_count * old_count_with_id)
    counts_by_voter = precinct_counts.groupBy("ncid").agg(
        F.sum(old_count).alias("old_t_cnt"),
        F.sum("new").alias("new_t_cnt"),
        when(is_matched, move_count).otherwise(F.sum(active_count)).alias("delta_cnt"),
    )
    count_cols = ("old_t_cnt", "new_t_cnt", "delta_cnt")
    return counts_by_voter.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
