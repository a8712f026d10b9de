"""Demographics, destinations and retention of new and moved voters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rollbook.core.scratch import materialize
from rollbook.functions import bitsets
from rollbook.functions.columns import first_matching_label
from rollbook.functions.dates import us_date
from rollbook.functions.text import folded, street_name
from rollbook.functions.voters import generation
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.changes import compute_change_counts, compute_weighted_changes
from rollbook.operators.movement import build_location_intervals, stays
from rollbook.operators.snapshots import (
    to_current_roll,
    eligible,
    with_eligibility_flags,
)
from rollbook.operators.timelines import (
    Timelines,
    is_listed,
    voter_window,
    voter_date_window,
    was_listed,
)
from rollbook.schema import LOCATION_KEY


def count_registrations_by_kind(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Classify and count the change table's new registrations.

    `kind` is 'no_key' if the id is null, 'completed' if the voter was active but incomplete in the
    previous snapshot, 'reactivated' if otherwise listed in it, 'returned' if listed only in earlier
    snapshots, and 'first_time' in all other cases.
    """

    def had_flag(flag_col: str) -> Column:
        return bool_or(was_listed() & col(flag_col)).over(voter_date_window())

    # A returning voter must have left earlier, and `unsettled` includes that departure step.
    first_step_date = F.min("delta_date").over(voter_window())
    kind = first_matching_label(
        {
            "no_key": col("ncid").isNull(),
            "not_new": had_flag("eligible"),
            "completed": had_flag("active"),
            "reactivated": col("old_total") > 0,
            "returned": first_step_date < col("delta_date"),
        },
        otherwise="first_time",
    )
    return (
        Timelines.of(
            with_eligibility_flags(history),
            calendar,
            ["ncid", "county_id", "active", "eligible"],
        )
        .unsettled(["ncid"])
        .withColumn("kind", kind)
        .where(is_listed() & col("eligible") & (col("kind") != "not_new"))
        .groupBy("delta_date", "county_id", "kind")
        .agg(F.sum("new_rows").alias("freq"))
    )


def compute_cohort_retention(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute retention in each snapshot for cohorts defined by voters' first eligible date.

    `retained` counts voters eligible in that snapshot, even after a gap, and `same_precinct` those
    eligible in one of their initial locations. Voters in the first snapshot do not form a cohort.
    """
    cohort = col("cohort")
    position = col("position")
    is_present = bitsets.contains(col("seen"), position)
    voters = (
        stays(history, calendar)
        .withColumn("cohort", F.min("since").over(Window.partitionBy("ncid")))
        .where(cohort > 0)
        .withColumn("position", explode(sequence(cohort, lit(len(calendar.dates) - 1))))
        .groupBy("ncid", cohort, position)
        .agg(
            bool_or(is_present).alias("anywhere"),
            bool_or(is_present & (col("since") == cohort)).alias("where_started"),
        )
    )
    return voters.groupBy(
        calendar.date_at(cohort).alias("cohort_date"),
        calendar.date_at(position).alias("snapshot_date"),
    ).agg(
        count("*").alias("cohort_size"),
        count_if("anywhere").alias("retained"),
        count_if("where_started").alias("same_precinct"),
    )


def count_reverted_arrivals(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count precinct arrivals, and those reverted by the next snapshot, per date and county.

    Few people move twice in two snapshots, so a high `undone_share` suggests a bad delivery.
    """
    return (
        build_location_intervals(history, calendar)
        .where(col("valid_from").isin(*calendar.dates[1:-1]))
        .groupBy(col("valid_from").alias("delta_date"), "county_id")
        .agg(
            count("*").alias("arrivals"),
            count_if(col("snapshots") == 1).alias("undone"),
        )
        .withColumn("undone_share", col("undone") / col("arrivals"))
    )


def _get_first_registrations(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each id's first-seen county and `registr_dt` pairs, excluding first-snapshot ids."""
    records = materialize(
        history.where(col("ncid").isNotNull())
        .groupBy("ncid", "county_id", "registr_dt")
        .agg(F.min("snapshot_date").alias("snapshot_date"))
    )
    first_seen = records.groupBy("ncid").agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    later_records = records.where(col("snapshot_date") > lit(calendar.first))
    return later_records.join(first_seen, ["ncid", "snapshot_date"])


def registration_lag(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize the days from `registr_dt` to a voter's first appearance on the roll, per county.

    Quantiles are exact and computed from a histogram of days, which avoids sorting voter rows.
    """
    days = datediff("snapshot_date", us_date("registr_dt")).cast("long").alias("days")
    histogram = (
        _get_first_registrations(history, calendar).groupBy("county_id", days).count()
    )
    county_window = Window.partitionBy("county_id")
    dated_count = when(col("days").isNotNull(), col("count")).otherwise(0)

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("up_to_here") >= percent * col("dated"), col("days"))
        )

    return (
        histogram.withColumn(
            "up_to_here", F.sum(dated_count).over(county_window.orderBy("days"))
        )
        .withColumn("dated", F.sum(dated_count).over(county_window))
        .groupBy("county_id")
        .agg(
            F.sum("count").alias("registrations"),
            F.sum(col("count") - dated_count).alias("undated"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def find_recent_arrivals(
    history: DataFrame, calendar: Calendar, days: int = 30
) -> DataFrame:
    """Find current voters who entered their precinct less than `days` before the latest snapshot.

    Reads only the snapshots in the lookback period and the one preceding it.
    """
    recent_count = sum((calendar.newest - date).days < days for date in calendar.dates)
    lookback_calendar = Calendar(calendar.dates[-recent_count - 1 :])
    arrivals = (
        compute_change_counts(history, lookback_calendar)
        .groupBy("ncid", *LOCATION_KEY)
        .agg(F.max("delta_date").alias("arrived_on"))
    )
    contact_cols = ("ncid", "last_name", "first_name", "full_phone_number")
    return (
        to_current_roll(filter_by_snapshot_date(history, calendar.newest))
        .join(arrivals, ["ncid", *LOCATION_KEY])
        .select(
            *LOCATION_KEY,
            "street_name",
            "res_street_address",
            *contact_cols,
            "arrived_on"
        )
        .distinct()
    )


def get_top_streets(
    history: DataFrame, calendar: Calendar, top_n: int = 10
) -> DataFrame:
    """Return each county's `top_n` streets by change row count, breaking ties alphabetically.

    Spark applies the rank limit in each task before the shuffle, so county partitions stay small.
    """
    rank_window = Window.partitionBy("county_id").orderBy(desc("freq"), "street")
    return (
        compute_weighted_changes(history, calendar)
        .groupBy("county_id", folded(street_name()).alias("street"))
        .agg(F.sum("_copies").alias("freq"))
        .where(col("county_id").isNotNull() & (col("street") != ""))
        .withColumn("street_rank", row_number().over(rank_window))
        .where(col("street_rank") <= top_n)
        .select("county_id", col("street_rank").cast("long"), "street", "freq")
    )


def compare_arrivals_to_residents(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare change rows across all dates with current rows, by county, generation and party."""
    group_cols = [
        "county_id",
        generation().alias("generation"),
        col("party_cd").alias("party"),
    ]
    changes = compute_weighted_changes(history, calendar)
    arrivals = changes.select(*group_cols, col("_copies").alias("arrivals"))
    current = eligible(filter_by_snapshot_date(history, calendar.newest))
    residents = current.select(*group_cols, lit(1).alias("residents"))

    def share(name: str) -> Column:
        return try_divide(name, F.sum(name).over(Window.partitionBy("county_id")))

    return (
        arrivals.unionByName(residents, allowMissingColumns=True)
        .groupBy("county_id", "generation", "party")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("arrivals", "residents"))
        )
        .withColumns(
            {"arrival_share": share("arrivals"), "resident_share": share("residents")}
        )
    )
