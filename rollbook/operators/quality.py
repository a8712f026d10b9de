"""Data quality checks that detect invalid data and schema drift in deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from rollbook.core.joins import materialize_sparse_join
from rollbook.core.rows import create_literal_df
from rollbook.functions.columns import column, first_matching_label, is_true, row_digest
from rollbook.functions.text import is_blank
from rollbook.functions.voters import ETHNICITIES, RACES, is_active, is_eligible
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import get_content_columns
from rollbook.operators.timelines import Timelines, is_listed, was_listed
from rollbook.schema import CODED_COLUMNS, LOCATION_KEY


def validation_outcome() -> Column:
    """Return a row's first validation failure, or 'ok'. The first three make it ineligible."""
    return first_matching_label(
        {
            "not_active": ~is_true(is_active()),
            "no_precinct": col("precinct_abbrv").isNull(),
            "no_race": col("race_code").isNull(),
            "no_key": col("ncid").isNull(),
            "no_county": col("county_id").isNull(),
            "blank_precinct": is_blank("precinct_abbrv"),
            "bad_race": ~col("race_code").isin(*RACES),
            "bad_ethnicity": ~col("ethnic_code").isin(*ETHNICITIES),
        },
        otherwise="ok",
    )


def count_validation_outcomes(history: DataFrame) -> DataFrame:
    """Count rows by date, county, validation `outcome` and `eligible` flag."""
    return history.groupBy(
        "snapshot_date",
        "county_id",
        validation_outcome().alias("outcome"),
        is_true(is_eligible()).alias("eligible"),
    ).agg(count("*").alias("freq"))


def find_invalid_rows(history: DataFrame) -> DataFrame:
    """Return active rows that fail validation, with their `outcome`. Inactivity is not an error."""
    validated = history.withColumn("outcome", validation_outcome())
    return validated.where(~col("outcome").isin("ok", "not_active"))


def profile_columns(history: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length, per date and column.

    Coded columns have low cardinality, so they are aggregated map-side and only counts are
    shuffled. Other columns may have one value per voter, so they are shuffled and collapsed into
    timelines, which store each value once rather than once per date. Each column is read once.
    """
    coded_cols = [
        name for name in get_content_columns(history) if name in CODED_COLUMNS
    ]
    other_cols = [
        name for name in get_content_columns(history) if name not in coded_cols
    ]
    if not coded_cols:
        return _profile_with_timelines(history, Calendar.of(history), other_cols)
    profile = _profile_with_group_by(history, coded_cols)
    if not other_cols:
        return profile
    # Collect the few profile rows per date so the calendar can be derived without another scan.
    profile = create_literal_df(history.sparkSession, profile.collect(), profile.schema)
    return profile.unionByName(
        _profile_with_timelines(history, Calendar.of(profile), other_cols)
    )


def _profile_with_group_by(history: DataFrame, columns: list[str]) -> DataFrame:
    string_values = array(*(column(name).cast("string") for name in columns))
    df = history.select(
        "snapshot_date", posexplode(string_values).alias("index", "value")
    )
    return _summarize_frequencies(
        df.groupBy("snapshot_date", "index", "value").count(), columns
    )


def _profile_with_timelines(
    history: DataFrame, calendar: Calendar, columns: list[str]
) -> DataFrame:
    fields = [f"field_{index}" for index in range(len(columns))]
    string_cols = (column(name).cast("string") for name in columns)
    df = history.select("snapshot_date", *string_cols).toDF("snapshot_date", *fields)
    return _summarize_frequencies(
        Timelines.of(df, calendar, fields).by_value().frequencies(), columns
    )


def _summarize_frequencies(frequencies: DataFrame, columns: list[str]) -> DataFrame:
    """Aggregate value counts into metrics per date and column. `index` refers to `columns`."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = {
        "row_count": F.sum("count"),
        "null_count": count_where(col("value").isNull()),
        "blank_count": count_where(is_blank("value")),
        "distinct_count": count("value"),
        "max_length": F.max(length("value")).cast("long"),
    }
    return (
        frequencies.groupBy("snapshot_date", "index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "snapshot_date", get(lit(columns), "index").alias("column_name"), *metrics
        )
    )


def find_duplicate_ids(history: DataFrame) -> DataFrame:
    """Find ids duplicated within a snapshot, with their row, distinct version and location counts.

    Duplicates are rare, so they are found from the key columns before any full rows are read.
    """
    key = ["snapshot_date", "ncid"]
    keyed_rows = history.where(col("ncid").isNotNull())
    duplicate_keys = (
        keyed_rows.groupBy(*key).count().where(col("count") > 1).select(*key)
    )
    digest = row_digest(get_content_columns(history))
    return (
        materialize_sparse_join(keyed_rows, duplicate_keys, key)
        .withColumns(digest)
        .groupBy(*key, *LOCATION_KEY, *digest)
        .agg(
            count("*").alias("copies"), count_if(is_eligible()).alias("eligible_copies")
        )
        .groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            count_distinct(struct(*LOCATION_KEY)).alias("locations"),
            F.sum("eligible_copies").alias("eligible_rows"),
        )
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Classify the drift of each column in `RollFiles.headers` since the previous snapshot."""
    old = col("old_position")
    new = col("new_position")
    drift = first_matching_label(
        {"added": old.isNull(), "dropped": new.isNull(), "moved": old != new},
        otherwise="same",
    )
    return (
        Timelines.of(headers, Calendar.of(headers), ["column_name", "position"])
        .steps()
        .groupBy(col("delta_date").alias("snapshot_date"), "column_name")
        .agg(
            F.min(when(was_listed(), col("position"))).alias("old_position"),
            F.min(when(is_listed(), col("position"))).alias("new_position"),
        )
        .withColumn("drift", drift)
    )
