"""Aggregation of a history into per-date count arrays, used to compare consecutive snapshots.

Most rows are unchanged between snapshots, so rows are grouped without their date into timelines,
each holding one row count per date::

    ncid  precinct_abbrv  counts
    V1    01              [1, 1, 0, 0]
    V1    02              [0, 0, 1, 2]

This is the only shuffle of the full dataset. Downstream stages process about one row per voter
instead of one per voter and date, and a heavily duplicated ID contributes only one row per
distinct state, which limits skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from rollbook.core.ordering import task_count
from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of, any_of, is_true, quotient
from rollbook.operators.calendar import Calendar

# Maximum comparisons per period. Longer histories are split into periods to keep rows narrow.
MAX_STEPS = 16

# The join of a key's old and new values is salted into tiles of about this many new-side rows.
STEPS_PER_TILE = 256

# Salt column for null keys. They never match, so their timelines need not share a partition.
UNKEYED = "_unkeyed"

_BUCKETS_PER_TASK = 64


@dataclass(frozen=True)
class Timelines:
    """Per-date row `counts`, with one row per distinct combination of `columns` and `period`.

    A period covers `span` comparisons, so its first date is the previous period's last date.
    """

    folded: DataFrame
    columns: Sequence[str]
    calendar: Calendar
    span: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        calendar: Calendar,
        columns: Sequence[str],
        most_steps: int = MAX_STEPS,
    ) -> "Timelines":
        """Aggregate the rows for the calendar's dates into timelines. Other dates are not read.

        Each scan task sees few dates, so map-side aggregation would buffer a timeline for nearly
        every row. Identical rows are therefore co-located first. Rebalancing on a hash bucket
        rather than on the columns themselves lets Spark split skewed partitions across tasks.
        """
        num_steps = max(len(calendar.dates) - 1, 1)
        span = min(num_steps, most_steps)
        position = col("_position")
        previous_position = greatest(position - 1, lit(0))
        periods = sequence(quotient(previous_position, span), quotient(position, span))
        period = lit(0) if span == num_steps else explode(periods.cast("array<int>"))
        counts = array(*(count_if(col("_slot") == slot) for slot in range(span + 1)))
        num_buckets = _BUCKETS_PER_TASK * task_count(df.sparkSession)
        timelines_df = (
            df.where(col("snapshot_date").isin(*calendar.dates))
            .select(*columns, calendar.position().alias("_position"))
            .withColumn("_bucket", pmod(xxhash64(lit(0), *columns), lit(num_buckets)))
            .hint("rebalance", "_bucket")
            .withColumn("period", period)
            .withColumn("_slot", position - col("period") * span)
            .groupBy(*columns, "period")
            .agg(counts.alias("counts"))
        )
        return cls(timelines_df, columns, calendar, span)

    def materialized(self) -> "Timelines":
        """Return a materialized copy that can be reused without recomputation."""
        return replace(self, folded=materialize(self.folded))

    def headcounts(self, columns: Sequence[str]) -> "Timelines":
        """Roll up to `columns`, counting the timelines that have rows on each date."""
        counts = self._per_date(lambda row_count: count_if(row_count > 0))
        timelines_df = self.folded.groupBy(*columns, "period").agg(
            counts.alias("counts")
        )
        return replace(self, folded=timelines_df, columns=columns)

    def by_value(self) -> "Timelines":
        """Unpivot to one timeline per column `index` and `value`. The columns must share a type."""
        values = posexplode(array(*self.columns)).alias("index", "value")
        timelines_df = (
            self.folded.select(values, "period", "counts")
            .groupBy("index", "value", "period")
            .agg(self._per_date(F.sum).alias("counts"))
        )
        return replace(self, folded=timelines_df, columns=["index", "value"])

    def frequencies(self) -> DataFrame:
        """Explode each timeline to one row per `snapshot_date` it appears on, with its `count`."""
        slot = col("_slot")
        position = col("period") * self.span + slot
        counts = posexplode("counts").alias("_slot", "count")
        return (
            self.folded.select(*self.columns, "period", counts)
            .where((col("count") > 0) & ((slot > 0) | (position == 0)))
            .select(
                self.calendar.date_at(position).alias("snapshot_date"),
                *self.columns,
                "count",
            )
        )

    def annotated(self, lookup_df: DataFrame, join_key: Sequence[str]) -> "Timelines":
        """Left join `lookup_df`, which must have at most one row per join key."""
        columns = [
            *self.columns,
            *(name for name in lookup_df.columns if name not in join_key),
        ]
        return replace(
            self,
            folded=self.folded.join(lookup_df, list(join_key), "left"),
            columns=columns,
        )

    def dates(self, key: Sequence[str]) -> DataFrame:
        """Explode each timeline to one row per `snapshot_date` it appears on.

        `position` is the date's calendar index, and `total` is the key's row count on that date.
        """
        slot = col("_slot")
        position = col("period") * self.span + slot
        return (
            self._with_totals(key)
            .withColumn("_slot", explode(lit(list(range(self.span + 1)))))
            .where((get("counts", slot) > 0) & ((slot > 0) | (position == 0)))
            .select(
                self.calendar.date_at(position).alias("snapshot_date"),
                position.alias("position"),
                *self.columns,
                get("totals", slot).alias("total"),
            )
        )

    def steps(self, key: Sequence[str] = ()) -> DataFrame:
        """Explode each timeline to one row (a step) per snapshot comparison it appears in.

        A comparison is identified by its newer date, `delta_date`, and `old_rows` and `new_rows`
        are the row counts on each side. If `key` is given, `old_total` and `new_total` are the
        totals per key; a null-key timeline counts only its own rows and gets an `UNKEYED` salt.
        """
        slot = col("_slot")
        count_cols = {
            "old_rows": get("counts", slot - 1),
            "new_rows": get("counts", slot),
        }
        if key:
            count_cols |= {
                "old_total": get("totals", slot - 1),
                "new_total": get("totals", slot),
            }
        delta_date = self.calendar.date_at(col("period") * self.span + slot)
        return (
            (self._with_totals(key) if key else self.folded)
            .withColumn("_slot", explode(lit(list(range(1, self.span + 1)))))
            .withColumns({"delta_date": delta_date, **count_cols})
            .where(col("delta_date").isNotNull() & (was_listed() | is_listed()))
            .select(
                "delta_date", *self.columns, *count_cols, *([UNKEYED] if key else [])
            )
        )

    def unsettled(self, key: Sequence[str]) -> DataFrame:
        """Return `steps`, excluding those where the key has the same single state on both dates.

        Typically only a few percent of rows remain. Steps with a null key are always kept.
        """
        is_unchanged = all_of(col(name).isNotNull() for name in key)
        for side in ("old", "new"):
            row_count = col(f"{side}_rows")
            is_unchanged &= (row_count > 0) & (row_count == col(f"{side}_total"))
        return self.steps(key).where(~is_unchanged)

    def transitions(self, key: Sequence[str], value: Column) -> DataFrame:
        """Return each key's changes from an `old` to a different `new` value, by `delta_date`.

        The other columns come from the newer timeline. Null keys and null values are excluded.
        """
        new_step_count = count_if(is_listed()).over(
            Window.partitionBy(*key, UNKEYED, "delta_date")
        )
        steps_df = (
            self.unsettled(key).dropna(subset=list(key)).where(key_is_on_both_dates())
        )
        steps_df = materialize(
            steps_df.withColumn("_tiles", ceil(new_step_count / STEPS_PER_TILE))
        )
        join_key = ["delta_date", *key, "_tile"]
        old_df = (
            steps_df.where(was_listed())
            .select("delta_date", *key, "_tiles", value.alias("old"))
            .distinct()
            .withColumn("_tile", explode(sequence(lit(0), col("_tiles") - 1)))
        )
        salt = pmod(xxhash64(*self.columns), "_tiles").alias("_tile")
        return (
            steps_df.where(is_listed())
            .select("delta_date", *self.columns, value.alias("new"), salt)
            # The join can fan out heavily, so Spark must not coalesce partitions by input size.
            .repartition(task_count(steps_df.sparkSession), *join_key)
            .join(old_df.hint("merge"), join_key)
            .where(col("old") != col("new"))
            .drop("_tile", "_tiles")
        )

    def _with_totals(self, key: Sequence[str]) -> DataFrame:
        """Add per-key `totals`. One task processes all of a key's timelines, so they must be few.

        Partitioning by the key alone lets later windows and aggregations on it avoid a shuffle.
        """
        null_key_salt = when(
            any_of(col(name).isNull() for name in key), xxhash64(*self.columns)
        )
        key_window = Window.partitionBy(*key, UNKEYED, "period")
        totals = self._per_date(lambda row_count: F.sum(row_count).over(key_window))
        salted_df = self.folded.withColumn(UNKEYED, null_key_salt)
        return salted_df.repartition(*key, UNKEYED).withColumn("totals", totals)

    def _per_date(self, agg_func: Callable[[Column], Column]) -> Column:
        return array(*(agg_func(col("counts")[slot]) for slot in range(self.span + 1)))


def was_listed() -> Column:
    """Return whether a step has rows on the older date."""
    return col("old_rows") > 0


def is_listed() -> Column:
    """Return whether a step has rows on the newer date."""
    return col("new_rows") > 0


def voter_window(*partition_cols: str) -> WindowSpec:
    """Return a window over a voter's steps. The ID comes first because it is the best sort key."""
    return Window.partitionBy("ncid", UNKEYED, *partition_cols)


def voter_date_window(*partition_cols: str) -> WindowSpec:
    """Return a window over a voter's steps for one `delta_date`."""
    return voter_window("delta_date", *partition_cols)


def key_is_on_both_dates() -> Column:
    """Return whether a step's key has rows, in any state, on both the older and the newer date."""
    return (col("old_total") > 0) & (col("new_total") > 0)


def any_pair_differs(columns: Sequence[str], is_new: Column, is_old: Column) -> Column:
    """Build an aggregate testing whether any `is_new` and `is_old` steps differ in `columns`.

    All pairs are equal only if both sides hold the same single value, so comparing the min and max
    of each side is sufficient.
    """

    def column_differs(name: str) -> Column:
        new = when(is_new, col(name))
        old = when(is_old, col(name))
        return (F.min(new) != F.max(old)) | (F.max(new) != F.min(old))

    return is_true(any_of(map(column_differs, columns)))
