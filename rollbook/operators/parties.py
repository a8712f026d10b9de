"""Party registration over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    last_day,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import eligible
from rollbook.operators.timelines import Timelines


def party_switches(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count `voters` per party transition, grouped by the newer row's date and county."""
    return (
        Timelines.of(eligible(history), calendar, ["ncid", "county_id", "party_cd"])
        .transitions(["ncid"], col("party_cd"))
        .withColumnsRenamed({"old": "from_party", "new": "to_party"})
        .groupBy("delta_date", "county_id", "from_party", "to_party")
        .agg(count("*").alias("voters"))
    )


def compute_month_end_shares(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute month-end party shares per county from the latest snapshot to date (`as_of`).

    Months without a snapshot are forward-filled. Only each month's last snapshot is read.
    """
    voters = col("voters")
    county_voters = F.sum(voters).over(Window.partitionBy("county_id", "month_end"))
    window = Window.partitionBy("county_id", "party_cd").orderBy("month_end")
    has_prior_month = lag("month_end").over(window) == last_day(
        add_months("month_end", -1)
    )
    prior = when(has_prior_month, lag(voters).over(window)).otherwise(0)
    is_first_month = col("month_end") == last_day(lit(calendar.first))
    return _compute_month_end_counts(history, calendar).withColumns(
        {
            "share": voters / county_voters,
            "voters_change": when(~is_first_month, voters - prior),
        }
    )


def _compute_month_end_counts(history: DataFrame, calendar: Calendar) -> DataFrame:
    last_date_by_month = {(date.year, date.month): date for date in calendar.dates}
    monthly = Calendar.from_dates(last_date_by_month.values())
    as_of_month = trunc("as_of", "month")
    gap = months_between(trunc(monthly.following("as_of"), "month"), as_of_month).cast(
        "int"
    )
    month_end = last_day(add_months(as_of_month, col("months_later")))
    return (
        eligible(history.where(col("snapshot_date").isin(*monthly.dates)))
        .groupBy(col("snapshot_date").alias("as_of"), "county_id", "party_cd")
        .agg(count("*").alias("voters"))
        .withColumn("months_later", explode(sequence(lit(0), zeroifnull(gap - 1))))
        .select(
            month_end.alias("month_end"), "as_of", "county_id", "party_cd", "voters"
        )
    )
