"""Mailing, canvassing and call lists built from the current roll."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.core.ordering import add_row_numbers
from rollbook.core.scratch import materialize
from rollbook.functions.columns import is_true, quotient
from rollbook.functions.text import (
    door_address,
    folded,
    is_blank,
    null_if_empty,
    street_name,
)
from rollbook.functions.voters import generation, has_phone, is_active
from rollbook.schema import LOCATION_KEY

_HOUSEHOLD_KEY = (*LOCATION_KEY, "address")


def _get_addressed_voters(current: DataFrame) -> DataFrame:
    addressed = current.where(
        col("county_id").isNotNull() & ~is_blank("res_street_address")
    )
    return addressed.withColumn("address", door_address())


def aggregate_households(current: DataFrame) -> DataFrame:
    """Return each household's distinct `voters` and `phone_voters` counts and its `parties`."""
    residents = (
        _get_addressed_voters(current)
        .dropna(subset="ncid")
        .groupBy(*_HOUSEHOLD_KEY, "ncid")
        .agg(
            bool_or(has_phone()).alias("has_phone"),
            collect_set("party_cd").alias("parties"),
        )
    )
    parties = sort_array(array_distinct(flatten(collect_set(sort_array("parties")))))
    return residents.groupBy(*_HOUSEHOLD_KEY).agg(
        count("*").alias("voters"),
        count_if("has_phone").alias("phone_voters"),
        array_join(parties, ",").alias("parties"),
    )


def assign_turfs(current: DataFrame, max_doors: int = 50) -> DataFrame:
    """Split each precinct's doors, in street order, into the fewest turfs of at most `max_doors`.

    Turf sizes differ by at most one, and the larger turfs come first.
    """
    street = coalesce(F.min(null_if_empty(folded("street_name"))), lit(""))
    doors = (
        _get_addressed_voters(current)
        .groupBy(*_HOUSEHOLD_KEY)
        .agg(street.alias("street"))
    )

    door_index = col("position") - 1
    door_count = col("group_size")
    turf_count = quotient(door_count + max_doors - 1, max_doors)
    base_size = quotient(door_count, turf_count)
    remainder = door_count % turf_count
    # The first term assumes all turfs are large; the second assumes the base size, offset by the
    # remainder. Each is exact for turfs of its own size and a lower bound elsewhere.
    turf_index = greatest(
        quotient(door_index, base_size + 1),
        quotient(door_index - remainder, base_size),
    )
    numbered = add_row_numbers(doors, LOCATION_KEY, ["street", "address"])
    return numbered.select(*_HOUSEHOLD_KEY, "street", (turf_index + 1).alias("turf"))


def sample_call_list(
    current: DataFrame, interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in `interval` voters with a phone, rounded up, stratified by county and party.

    Voters are selected in order of a hash of their id, so each is equally likely and the sample is
    deterministic for a given roll and `seed`. `weight` is the number of voters each one represents.
    """
    stratum_key = ("county_id", "party_cd")
    population = (
        current.dropna(subset=["ncid", "county_id", "full_phone_number"])
        .select(*stratum_key, "ncid")
        .distinct()
        .withColumn("lot", xxhash64(lit(seed), *stratum_key, "ncid"))
    )
    size = col("group_size")
    quota = quotient(size + interval - 1, interval)
    return (
        add_row_numbers(population, stratum_key, ["lot", "ncid"])
        .where(col("position") <= quota)
        .select(
            *stratum_key,
            "ncid",
            size.alias("stratum_size"),
            (size / quota).alias("weight")
        )
    )


def compute_raked_phone_weights(current: DataFrame, iterations: int = 20) -> DataFrame:
    """Weight voters with a phone to match their county's generation, party and race margins.

    Uses iterative proportional fitting (raking). Voters who share all three values have the same
    weight, so Spark pre-aggregates them into cells and each county is fitted in one task. The size
    of that table depends on the cardinality of the codes, not on the number of voters.
    """
    margins = ("generation", "party_cd", "race_code")
    cells = (
        current.dropna(subset="county_id")
        .withColumn("generation", generation())
        .groupBy("county_id", *margins)
        .agg(count("*").alias("rows"), count_if(has_phone()).alias("phone_rows"))
    )

    def fit_weights(county: pa.Table) -> pa.Table:
        row_counts = county["rows"].to_numpy()
        phone_counts = county["phone_rows"].to_numpy()
        margin_codes = [
            pd.factorize(county[name].to_pandas(), use_na_sentinel=False)[0]
            for name in margins
        ]
        has_phones = phone_counts > 0
        weights = np.ones(len(row_counts))
        for codes in margin_codes * iterations:
            target_totals = np.bincount(codes, row_counts)[codes]
            weighted_totals = np.bincount(codes, weights * phone_counts)[codes]
            weights[has_phones] *= (
                target_totals[has_phones] / weighted_totals[has_phones]
            )
        return county.append_column("weight", pa.array(weights)).filter(has_phones)

    output_schema = cells.withColumn("weight", lit(1.0)).schema.toNullable()
    return (
        cells.groupBy("county_id").applyInArrow(fit_weights, output_schema).drop("rows")
    )


def suggest_precincts(snapshot: DataFrame) -> DataFrame:
    """Return a `suggested_precinct` for each active voter and street with a null or blank precinct.

    The suggestion is the most common precinct among voters with the same county, ZIP code and
    street, with ties going to the lowest value. `support` is that precinct's voter count, out of
    the `street_voters` who have a precinct. If there are none, the suggestion is null and both
    counts are zero.
    """
    street_key = ["county_id", "zip_code", "street"]
    df = snapshot.where(is_active() & col("ncid").isNotNull())
    df = df.withColumn("street", null_if_empty(folded(street_name())))
    has_precinct = is_true(~is_blank("precinct_abbrv"))
    unassigned = materialize(
        df.where(~has_precinct).select("ncid", *street_key).distinct()
    )

    is_total = col("precinct_abbrv").isNull()
    sort_key = struct((-col("voters")).alias("fewer"), "precinct_abbrv")
    top_precinct = F.min(when(~is_total, sort_key))
    suggestions = (
        df.where(has_precinct)
        .join(unassigned, street_key, "left_semi")
        .groupingSets(
            [street_key, [*street_key, "precinct_abbrv"]], *street_key, "precinct_abbrv"
        )
        .agg(count_distinct("ncid").alias("voters"))
        .groupBy(*street_key)
        .agg(
            top_precinct["precinct_abbrv"].alias("suggested_precinct"),
            (-top_precinct["fewer"]).alias("support"),
            F.max("voters").alias("street_voters"),
        )
    )
    counts = ["support", "street_voters"]
    joined = unassigned.join(materialize(suggestions), street_key, "left").fillna(
        0, subset=counts
    )
    return joined.select("ncid", *street_key, "suggested_precinct", *counts)
