"""Queries on new and moved voters."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.operators import newcomers
from rollbook.plans.exports import export_walk_lists
from rollbook.queries.definitions import CHANGE_CTES, GENERATION, SNAPSHOT_CTES
from rollbook.queries.inputs import load_history_with_calendar


def new_registration_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations by kind: first-time, returned, reactivated, completed or no key."""
    return newcomers.count_registrations_by_kind(
        *load_history_with_calendar(spark, data_dir)
    )


NEW_REGISTRATION_KINDS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    kinds AS (
        SELECT snapshot_date AS delta_date, county_id, if(ncid IS NULL, 'no_key', (
            SELECT CASE
                WHEN bool_or(o.snapshot_date = previous_date AND o.status_cd = 'A') THEN 'completed'
                WHEN bool_or(o.snapshot_date = previous_date) THEN 'reactivated'
                WHEN count(*) > 0 THEN 'returned' ELSE 'first_time' END
            FROM voter_snapshots o WHERE o.ncid = n.ncid AND o.snapshot_date <= previous_date
        )) AS kind
        FROM eligible n JOIN pairs USING (snapshot_date)
        WHERE NOT EXISTS (FROM eligible o WHERE o.ncid = n.ncid AND o.snapshot_date = previous_date)
    )
    SELECT *, count(*) AS freq FROM kinds GROUP BY ALL
"""


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and same-precinct retention for each cohort of newly eligible voters."""
    return newcomers.compute_cohort_retention(
        *load_history_with_calendar(spark, data_dir)
    )


NEWCOMER_RETENTION_SQL = f"""
    WITH {SNAPSHOT_CTES},
    starts AS (
        SELECT * FROM eligible WHERE ncid IS NOT NULL
        QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY ncid)
    )
    SELECT s.snapshot_date AS cohort_date, d.snapshot_date,
           count(DISTINCT s.ncid) AS cohort_size, count(DISTINCT e.ncid) AS retained,
           count(DISTINCT e.ncid) FILTER (e.county_id IS NOT DISTINCT FROM s.county_id
                                          AND e.precinct_abbrv = s.precinct_abbrv) AS same_precinct
    FROM starts s
    JOIN dates d ON d.snapshot_date >= s.snapshot_date
    LEFT JOIN eligible e ON e.snapshot_date = d.snapshot_date AND e.ncid = s.ncid
    WHERE s.snapshot_date IN (SELECT snapshot_date FROM pairs)
    GROUP BY ALL
"""


def undone_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals that were reverted in the next snapshot, by date and county."""
    return newcomers.count_reverted_arrivals(
        *load_history_with_calendar(spark, data_dir)
    )


UNDONE_ARRIVALS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    stays AS (
        SELECT county_id, list(snapshot_date) AS seen FROM eligible
        WHERE ncid IS NOT NULL GROUP BY ncid, county_id, precinct_abbrv
    )
    SELECT snapshot_date AS delta_date, county_id, count(*) AS arrivals,
           count(*) FILTER (next_date NOT IN seen) AS undone, undone / arrivals AS undone_share
    FROM stays JOIN dates ON snapshot_date IN seen AND previous_date NOT IN seen
    WHERE previous_date IS NOT NULL AND next_date IS NOT NULL GROUP BY snapshot_date, county_id
"""


def registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from registration to first appearance on the roll, by county."""
    return newcomers.registration_lag(*load_history_with_calendar(spark, data_dir))


REGISTRATION_LAG_SQL = """
    WITH registrations AS (
        SELECT DISTINCT ncid, county_id, registr_dt, snapshot_date,
               CAST(try_strptime(registr_dt, '%m/%d/%Y') AS DATE) AS registered
        FROM voter_snapshots WHERE ncid IS NOT NULL
        QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY ncid)
            AND snapshot_date > (SELECT min(snapshot_date) FROM voter_snapshots)
    ),
    lags AS (
        SELECT county_id, if(strftime(registered, '%m/%d/%Y') = registr_dt AND year(registered) > 0,
                             snapshot_date - registered, NULL) AS lag_days
        FROM registrations
    )
    SELECT county_id, count(*) AS registrations, count(*) - count(lag_days) AS undated,
           list_sort(list(lag_days))[(count(lag_days) + 1) // 2] AS median_days,
           list_sort(list(lag_days))[(9 * count(lag_days) + 9) // 10] AS p90_days,
           max(lag_days) AS max_days
    FROM lags GROUP BY county_id
"""


def newcomer_walk_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each precinct's walk list of the last 30 days' arrivals and return the rows."""
    arrivals_df = newcomers.find_recent_arrivals(
        *load_history_with_calendar(spark, data_dir)
    )
    return export_walk_lists(arrivals_df, f"{scratch_folder(spark, 'walks')}/lists")


NEWCOMER_WALK_LISTS_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT county_id, precinct_abbrv, r.street_name, r.res_street_address, ncid, r.last_name,
           r.first_name, r.full_phone_number, max(delta_date) AS arrived_on
    FROM roll r JOIN changes USING (ncid, county_id, precinct_abbrv)
    WHERE snapshot_date - delta_date < 30 GROUP BY ALL
"""


def top_newcomer_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's top ten streets by number of new and moved voters."""
    return newcomers.get_top_streets(*load_history_with_calendar(spark, data_dir))


TOP_NEWCOMER_STREETS_SQL = f"""
    WITH {CHANGE_CTES},
    streets AS (
        SELECT county_id, upper(trim(street_name, ' ')) AS street, count(*) AS freq
        FROM changes WHERE county_id IS NOT NULL AND street <> '' GROUP BY ALL
    )
    SELECT county_id,
           row_number() OVER (PARTITION BY county_id ORDER BY freq DESC, street) AS street_rank,
           street, freq
    FROM streets QUALIFY street_rank <= 10
"""


def newcomer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals with the current roll, by county, generation and party."""
    return newcomers.compare_arrivals_to_residents(
        *load_history_with_calendar(spark, data_dir)
    )


NEWCOMER_DEMOGRAPHICS_SQL = f"""
    WITH {CHANGE_CTES},
    counts AS (
        SELECT county_id, {GENERATION} AS generation, party_cd AS party,
               count(delta_date) AS arrivals, count(snapshot_date) AS residents
        FROM (FROM changes UNION ALL BY NAME FROM roll) GROUP BY ALL
    )
    SELECT *, arrivals / nullif(sum(arrivals) OVER county, 0) AS arrival_share,
           residents / nullif(sum(residents) OVER county, 0) AS resident_share
    FROM counts WINDOW county AS (PARTITION BY county_id)
"""
