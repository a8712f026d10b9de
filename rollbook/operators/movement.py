"""Voter movement not covered by the change table: departures, origins and residence intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from rollbook.functions import bitsets
from rollbook.functions.columns import first_matching_label
from rollbook.functions.text import door_address, is_blank
from rollbook.graphs.communities import communities
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import eligible, with_eligibility_flags
from rollbook.operators.timelines import (
    Timelines,
    is_listed,
    voter_date_window,
    any_pair_differs,
    was_listed,
)
from rollbook.schema import LOCATION_KEY


def _filter_eligible_with_keys(history: DataFrame) -> DataFrame:
    """Return eligible rows with a non-null voter id and county."""
    return eligible(history).where(
        col("ncid").isNotNull() & col("county_id").isNotNull()
    )


def _get_changed_steps(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return timeline steps, except those where a voter keeps a single location and status."""
    df = with_eligibility_flags(history.where(col("ncid").isNotNull()))
    timelines = Timelines.of(
        df, calendar, ["ncid", *LOCATION_KEY, "active", "eligible"]
    )
    return timelines.unsettled(["ncid"])


def find_departures(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Find voters who stopped being eligible, with each previous location and the `reason`."""

    def none_match(condition: Column) -> Column:
        return ~bool_or(condition).over(voter_date_window())

    reason = first_matching_label(
        {
            "absent": none_match(is_listed()),
            "not_active": none_match(is_listed() & col("active")),
            "incomplete": none_match(is_listed() & col("eligible")),
        }
    )
    return (
        _get_changed_steps(history, calendar)
        .withColumn("reason", reason)
        .where(was_listed() & col("eligible") & col("reason").isNotNull())
        .select("delta_date", "ncid", *LOCATION_KEY, "reason")
    )


def count_status_changes(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count `voters` per status transition, grouped by the newer row's date and county."""
    return (
        Timelines.of(history, calendar, ["ncid", "county_id", "status_cd"])
        .transitions(["ncid"], col("status_cd"))
        .withColumnsRenamed({"old": "from_status", "new": "to_status"})
        .groupBy("delta_date", "county_id", "from_status", "to_status")
        .agg(count("*").alias("voters"))
    )


def find_moves_within_precincts(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Find voters with a new `address` in the same precinct as in the previous snapshot.

    Considers only eligible rows with an address. Address comparison ignores case and spacing.
    """
    key = ["ncid", *LOCATION_KEY]
    addressed = _filter_eligible_with_keys(history).where(
        ~is_blank("res_street_address")
    )
    df = addressed.withColumn("address", door_address())
    timelines = Timelines.of(df, calendar, [*key, "address"])
    new_at_address = (
        timelines.steps().where(~was_listed()).select("delta_date", *key, "address")
    )
    new_in_precinct = timelines.headcounts(key).steps().where(~was_listed())
    return new_at_address.join(new_in_precinct, ["delta_date", *key], "left_anti")


def compute_county_flows(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute `moves`, distinct `voters` and `net_moves` per origin and destination county."""
    flows = (
        Timelines.of(
            _filter_eligible_with_keys(history), calendar, ["ncid", "county_id"]
        )
        .transitions(["ncid"], col("county_id"))
        .groupBy(col("old").alias("from_county"), col("new").alias("to_county"))
        .agg(count("*").alias("moves"), count_distinct("ncid").alias("voters"))
    )
    pair = ("from_county", "to_county")
    gross_moves = F.sum("moves").over(Window.partitionBy(least(*pair), greatest(*pair)))
    return flows.withColumn("net_moves", 2 * col("moves") - gross_moves)


def compute_county_balances(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Reconcile each county's distinct voter count between consecutive snapshots.

    `closing = opening + joined + moved_in - moved_out - departed`.
    """
    was_in_any_county = col("old_total") > 0
    is_in_any_county = col("new_total") > 0
    return (
        Timelines.of(
            _filter_eligible_with_keys(history), calendar, ["ncid", "county_id"]
        )
        .steps(["ncid"])
        .groupBy("delta_date", "county_id")
        .agg(
            count_if(was_listed()).alias("opening"),
            count_if(~was_in_any_county).alias("joined"),
            count_if(was_in_any_county & ~was_listed()).alias("moved_in"),
            count_if(is_in_any_county & ~is_listed()).alias("moved_out"),
            count_if(~is_in_any_county).alias("departed"),
            count_if(is_listed()).alias("closing"),
        )
    )


def build_migration_graph(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build undirected precinct edges (`a`, `b`), with the distinct movers as `weight`."""
    return (
        Timelines.of(
            _filter_eligible_with_keys(history), calendar, ["ncid", *LOCATION_KEY]
        )
        .transitions(["ncid"], struct(*LOCATION_KEY))
        .groupBy(least("old", "new").alias("a"), greatest("old", "new").alias("b"))
        .agg(count_distinct("ncid").alias("weight"))
    )


def detect_migration_regions(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the `strength` (weighted degree) and `region_id` of each precinct with moves.

    Regions are communities chosen to maximize modularity: moves within a region beyond chance.
    """
    regions = communities(build_migration_graph(history, calendar))
    return regions.select("name.*", "strength", col("region").alias("region_id"))


def stays(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each voter and location with `seen`, a bitset of its calendar positions.

    `since` and `until` are the first and last of those positions. Considers only eligible rows.
    """
    position = col("position")
    size = len(calendar.dates)
    return (
        eligible(history)
        .where(col("ncid").isNotNull())
        .withColumn("position", calendar.position())
        .groupBy("ncid", *LOCATION_KEY)
        .agg(
            bitsets.union(bitsets.singleton(position, size), size).alias("seen"),
            F.min(position).alias("since"),
            F.max(position).alias("until"),
        )
    )


def build_location_intervals(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build an interval per run of consecutive snapshots with a voter eligible in one location.

    `valid_to` is exclusive: the first snapshot date after the run, or null for an open interval.
    """
    seen = col("seen")
    start = col("start")
    end = col("end")
    end_candidates = sequence(start, col("until") + 1)
    return (
        stays(history, calendar)
        .withColumn("start", explode(sequence("since", "until")))
        .where(bitsets.contains(seen, start) & ~bitsets.contains(seen, start - 1))
        .withColumn(
            "end", F.filter(end_candidates, lambda pos: ~bitsets.contains(seen, pos))[0]
        )
        .select(
            "ncid",
            *LOCATION_KEY,
            calendar.date_at(start).alias("valid_from"),
            calendar.date_at(end).alias("valid_to"),
            (end - start).cast("long").alias("snapshots"),
        )
    )


def find_diff_rule_mismatches(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Find voters reported on a date by the change table or the stand-alone diff, but not both."""

    def is_reported(
        in_new: Column, in_old: Column, tracked_cols: Sequence[str]
    ) -> Column:
        is_unmatched = bool_or(in_new) & ~bool_or(in_old)
        return is_unmatched | any_pair_differs(tracked_cols, in_new, in_old)

    in_table = is_reported(
        is_listed() & col("eligible"), was_listed() & col("eligible"), LOCATION_KEY
    )
    in_diff = is_reported(is_listed() & col("active"), was_listed(), ["precinct_abbrv"])
    reported_by = first_matching_label(
        {"change_table": in_table & ~in_diff, "stand_alone": in_diff & ~in_table}
    )
    return (
        _get_changed_steps(history, calendar)
        .groupBy("delta_date", "ncid")
        .agg(reported_by.alias("reported_by"))
        .dropna(subset="reported_by")
    )


def change_spikes(
    daily_counts: DataFrame, calendar: Calendar, factor: float = 3
) -> DataFrame:
    """Flag dates in `count_daily_county_changes` that exceed `factor` times the county's median.

    Dates without changes count as zero.
    """
    freq_by_date = map_from_entries(collect_list(struct("delta_day", "freq")))
    return (
        daily_counts.groupBy("county_id")
        .agg(freq_by_date.alias("by_date"))
        .withColumn("delta_date", explode(Calendar(calendar.dates[1:]).as_array()))
        .withColumn("freq", zeroifnull(try_element_at("by_date", "delta_date")))
        .withColumn("median_freq", median("freq").over(Window.partitionBy("county_id")))
        .withColumn("is_spike", col("freq") > factor * col("median_freq"))
        .drop("by_date")
    )
