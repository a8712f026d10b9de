"""Queries that compare snapshots and count their changes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import changes, movement, reports
from rollbook.operators.calendar import filter_by_snapshot_date
from rollbook.operators.feed import build_change_feed
from rollbook.queries.definitions import (
    CHANGE_CTES,
    FLAG_VALUES,
    IS_CHANGE,
    SNAPSHOT_CTES,
    STREET_NAME,
)
from rollbook.queries.inputs import load_history_with_calendar
from rollbook.schema import CHANGE_FLAGS, REQUIRED_COLUMNS, STANDARD_COLUMNS


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voters who are new or have moved, comparing only the first and latest snapshots."""
    history, calendar = load_history_with_calendar(spark, data_dir)
    new = filter_by_snapshot_date(history, calendar.newest)
    old = filter_by_snapshot_date(history, calendar.first)
    delta = changes.compute_snapshot_delta(new, old)
    return delta.select("delta_date", *REQUIRED_COLUMNS, *CHANGE_FLAGS, "street_name")


SNAPSHOT_DELTA_SQL = f"""
    WITH {SNAPSHOT_CTES}
    SELECT snapshot_date AS delta_date, {", ".join((*REQUIRED_COLUMNS, *CHANGE_FLAGS))},
           {STREET_NAME} AS street_name
    FROM (
        SELECT n.*, {FLAG_VALUES}
        FROM (FROM eligible WHERE snapshot_date = (SELECT max(snapshot_date) FROM dates)) n
        LEFT JOIN (FROM eligible WHERE snapshot_date = (SELECT min(snapshot_date) FROM dates)) o
            ON o.ncid = n.ncid
        WHERE {IS_CHANGE}
    )
"""


def delta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change rows for every pair of consecutive snapshots."""
    return changes.delta_history(*load_history_with_calendar(spark, data_dir))


DELTA_HISTORY_SQL = f"WITH {CHANGE_CTES} SELECT * FROM changes"


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change as a new registration, a county move or a precinct move."""
    return changes.compute_change_flags(*load_history_with_calendar(spark, data_dir))


CLASSIFY_CHANGES_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT delta_date, ncid, county_id, precinct_abbrv, {", ".join(CHANGE_FLAGS)} FROM changes
"""


def precinct_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standalone diff rule to every pair of consecutive snapshots."""
    return changes.compute_precinct_diff_history(
        *load_history_with_calendar(spark, data_dir)
    )


_STANDALONE_DIFF = """
    SELECT n.snapshot_date AS delta_date, n.* EXCLUDE (snapshot_date)
    FROM voter_snapshots n
    JOIN pairs p ON p.snapshot_date = n.snapshot_date
    LEFT JOIN voter_snapshots o ON o.snapshot_date = p.previous_date AND o.ncid = n.ncid
    WHERE n.status_cd = 'A' AND (o.ncid IS NULL OR o.precinct_abbrv <> n.precinct_abbrv)
"""

PRECINCT_DIFF_SQL = f"WITH {SNAPSHOT_CTES} {_STANDALONE_DIFF}"


def compare_diff_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voters reported by either the change table or the standalone diff, but not both."""
    return movement.find_diff_rule_mismatches(
        *load_history_with_calendar(spark, data_dir)
    )


COMPARE_DIFF_RULES_SQL = f"""
    WITH {CHANGE_CTES},
    reported AS (
        SELECT delta_date, ncid, 'change_table' AS rule FROM changes
        UNION SELECT delta_date, ncid, 'stand_alone' FROM ({_STANDALONE_DIFF})
    )
    SELECT delta_date, ncid, min(rule) AS reported_by
    FROM reported WHERE ncid IS NOT NULL GROUP BY ALL HAVING count(*) = 1
"""


def county_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations and moves by county and date."""
    change_counts = changes.compute_change_counts(
        *load_history_with_calendar(spark, data_dir)
    )
    return reports.count_daily_county_changes(change_counts, weight="freq")


COUNTY_CHANGE_DAYS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT county_id, delta_date AS delta_day, count(*) AS freq
    FROM changes WHERE county_id IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def precinct_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations and inbound moves by precinct and date."""
    change_counts = changes.compute_change_counts(
        *load_history_with_calendar(spark, data_dir)
    )
    return reports.count_daily_precinct_changes(change_counts, weight="freq")


PRECINCT_CHANGE_DAYS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT county_id, precinct_abbrv AS precinct_id, delta_date AS delta_day, count(*) AS freq
    FROM changes WHERE county_id IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by date, county and change type."""
    change_counts = changes.compute_change_counts(
        *load_history_with_calendar(spark, data_dir)
    )
    return reports.change_summary(change_counts, weight="freq")


CHANGE_SUMMARY_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT delta_date, county_id, {", ".join(CHANGE_FLAGS)}, count(*) AS freq
    FROM changes GROUP BY ALL ORDER BY ALL
"""


def change_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by county and date, flagging counts above three times the county's median."""
    history, calendar = load_history_with_calendar(spark, data_dir)
    daily_counts = reports.count_daily_county_changes(
        changes.compute_change_counts(history, calendar), weight="freq"
    )
    return movement.change_spikes(daily_counts, calendar)


CHANGE_SPIKES_SQL = f"""
    WITH {CHANGE_CTES},
    days AS (
        SELECT county_id, p.snapshot_date AS delta_date,
               count(*) FILTER (c.delta_date = p.snapshot_date) AS freq
        FROM changes c, pairs p WHERE county_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, median(freq) OVER (PARTITION BY county_id) AS median_freq,
           freq > 3 * median_freq AS is_spike
    FROM days
"""


def full_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inserts, deletes and updates between consecutive snapshots, with changed columns."""
    return build_change_feed(*load_history_with_calendar(spark, data_dir))


_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {n})) AS {n}" for n in STANDARD_COLUMNS[1:]
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{n} IS DISTINCT FROM n.{n}, '{n}', NULL)" for n in STANDARD_COLUMNS[1:]
)

FULL_CHANGE_FEED_SQL = f"""
    WITH {SNAPSHOT_CTES},
    value_sets AS (
        SELECT snapshot_date, ncid, {_VALUE_SETS}
        FROM voter_snapshots WHERE ncid IS NOT NULL GROUP BY snapshot_date, ncid
    ),
    newer AS (
        SELECT snapshot_date AS delta_date, * FROM value_sets JOIN pairs USING (snapshot_date)
    ),
    older AS (
        SELECT next_date AS delta_date, * FROM value_sets JOIN dates USING (snapshot_date)
        WHERE next_date IS NOT NULL
    )
    SELECT delta_date, ncid,
           CASE WHEN o.ncid IS NULL THEN 'insert' WHEN n.ncid IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           if(action = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM newer n FULL JOIN older o USING (delta_date, ncid)
    WHERE changed_columns IS DISTINCT FROM ''
"""
