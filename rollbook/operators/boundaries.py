"""Distinguish precinct boundary changes from voter moves.

A voter is recoded if their precinct changed between consecutive snapshots while their county and
address stayed exactly the same.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from rollbook.functions.text import is_blank
from rollbook.graphs.components import label_components
from rollbook.operators.calendar import Calendar
from rollbook.operators.timelines import Timelines, key_is_on_both_dates
from rollbook.schema import LOCATION_KEY

_RESIDENCE_KEY = ("ncid", "county_id", "res_street_address")


def _filter_complete_residences(history: DataFrame) -> DataFrame:
    """Keep rows that have an id, county, precinct and address, regardless of status."""
    has_precinct_and_address = ~is_blank("precinct_abbrv") & ~is_blank(
        "res_street_address"
    )
    return history.dropna(subset=["ncid", "county_id"]).where(has_precinct_and_address)


def _residence_timelines(history: DataFrame, calendar: Calendar) -> Timelines:
    return Timelines.of(
        _filter_complete_residences(history),
        calendar,
        [*_RESIDENCE_KEY, "precinct_abbrv"],
    )


def precinct_recodes(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count `voters` recoded from one precinct to another, with their `share` of the old precinct."""
    residences = _residence_timelines(history, calendar).materialized()
    old_precinct_key = ["delta_date", "county_id", "old_precinct"]
    recodes = (
        residences.transitions(_RESIDENCE_KEY, col("precinct_abbrv"))
        .withColumnsRenamed({"old": "old_precinct", "new": "new_precinct"})
        .groupBy(*old_precinct_key, "new_precinct")
        .agg(count_distinct("ncid").alias("voters"))
    )
    precinct_sizes = (
        residences.headcounts(["ncid", *LOCATION_KEY]).headcounts(LOCATION_KEY).steps()
    )
    joined_df = recodes.join(
        precinct_sizes.withColumnRenamed("precinct_abbrv", "old_precinct"),
        old_precinct_key,
    )
    return joined_df.select(
        *recodes.columns, (col("voters") / col("old_rows")).alias("share")
    )


def find_stable_areas(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Group precincts into areas: the connected components of the recode graph over all dates.

    An area is identified by its minimum precinct code. All precincts that a residence has on two
    consecutive dates belong to one component, so each is linked to their minimum instead of
    generating pairwise edges.
    """
    precinct = struct(*LOCATION_KEY)
    min_precinct = F.min(precinct).over(
        Window.partitionBy(*_RESIDENCE_KEY, "delta_date")
    )
    edges = (
        _residence_timelines(history, calendar)
        .unsettled(_RESIDENCE_KEY)
        .where(key_is_on_both_dates())
        .select(precinct.alias("a"), min_precinct.alias("b"))
    )
    precincts = _filter_complete_residences(history).select(*LOCATION_KEY).distinct()
    return label_components(precincts, precinct, edges).select(
        *LOCATION_KEY,
        col("least.precinct_abbrv").alias("area_code"),
        col("size").alias("area_precincts"),
    )
