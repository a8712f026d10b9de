"""Approximate aggregates using fixed-size sketches. Each scans once and shuffles only sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    split,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from rollbook.core.scratch import materialize
from rollbook.functions.dates import us_date
from rollbook.functions.text import door_address, is_blank
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import eligible
from rollbook.schema import LOCATION_KEY

# With 2^14 entries, the standard error is 0.8% for distinct counts and 0.004 for the Jaccard index.
_LG_NOMINAL_ENTRIES = 14

# Number of intermediate groups in the two-stage merge of frequent-items sketches.
_MERGE_GROUPS = 256


def build_voter_sketches(history_df: DataFrame) -> DataFrame:
    """Build a persistable HyperLogLog `sketch` of eligible voter IDs per date and county."""
    return (
        eligible(history_df)
        .dropna(subset=["ncid", "county_id"])
        .groupBy("snapshot_date", "county_id")
        .agg(hll_sketch_agg("ncid", _LG_NOMINAL_ENTRIES).alias("sketch"))
    )


def estimate_distinct_voters(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct `voters` by county and month from the output of `build_voter_sketches`.

    A null grouping key marks a total.
    """
    return (
        sketches_df.withColumn("month_start", trunc("snapshot_date", "month"))
        .cube("county_id", "month_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("voters"))
    )


def estimate_snapshot_overlaps(history_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard index of the (voter, location) sets for every pair of snapshots.

    The index is measured within one theta sample of the union, so identical snapshots score
    exactly 1.
    """
    sketches_df = materialize(
        eligible(history_df)
        .dropna(subset=["ncid", "county_id"])
        .groupBy("snapshot_date")
        .agg(
            theta_sketch_agg(
                xxhash64("ncid", *LOCATION_KEY), _LG_NOMINAL_ENTRIES
            ).alias("sketch")
        )
    )
    intersection = theta_intersection(theta_intersection("old", "new"), "either")
    return (
        sketches_df.toDF("old_date", "old")
        .withColumn("new_date", explode(Calendar.of(sketches_df).as_array()))
        .where(col("old_date") < col("new_date"))
        .join(sketches_df.toDF("new_date", "new"), "new_date")
        .withColumn("either", theta_union("old", "new", _LG_NOMINAL_ENTRIES))
        .select(
            "old_date",
            "new_date",
            (
                theta_sketch_estimate(intersection) / theta_sketch_estimate("either")
            ).alias("overlap"),
        )
    )


def estimate_tenure_quantiles(
    history_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 of days since registration, per date and county."""
    percentiles = (10, 50, 90)
    tenure = datediff("snapshot_date", us_date("registr_dt")).cast("long")
    accuracy = math.ceil(1 / rank_error)
    quantiles = percentile_approx("tenure", [p / 100 for p in percentiles], accuracy)
    return (
        eligible(history_df)
        .withColumn("tenure", tenure)
        .groupBy("snapshot_date", "county_id")
        .agg(
            count("tenure").alias("row_count"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(percentiles)
            ),
        )
        .where(col("row_count") > 0)
    )


def find_frequent_addresses(
    history_df: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find addresses in at least a `min_support` fraction of eligible rows, with a `row_estimate`.

    Addresses below half that fraction are never returned. A frequent-items sketch with k counters
    has an error of at most 3.5/k of the rows, so k is chosen to keep the error under a quarter of
    `min_support`, and the threshold is set midway between the two bounds.
    """
    num_counters = math.ceil(14 / min_support)
    max_addresses = math.ceil(2 / min_support)
    sketches_df = materialize(
        eligible(history_df)
        .where(col("county_id").isNotNull() & ~is_blank("res_street_address"))
        .select(
            concat_ws(" ", col("county_id").cast("string"), door_address()).alias(
                "door"
            ),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(door, {num_counters})").alias("summary"),
            count("*").alias("rows"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {max_addresses})"
    address_parts = split("item", " ", limit=2)
    return (
        # Use a single group: unlike a global aggregate, this skips the merge for an empty history.
        sketches_df.groupBy(col("merge_group") >= 0)
        .agg(expr(top_k_sql).alias("doors"), F.sum("rows").alias("rows"))
        .select("rows", inline("doors"))
        .where(col("count") >= 0.75 * min_support * col("rows"))
        .select(
            address_parts[0].cast("long").alias("county_id"),
            address_parts[1].alias("address"),
            col("count").alias("row_estimate"),
        )
    )
