"""Queries on voter movement, precinct boundary changes and party registration."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import boundaries, movement, parties
from rollbook.queries.definitions import DOOR_ADDRESS, SNAPSHOT_CTES
from rollbook.queries.inputs import load_history_with_calendar

_PREVIOUS_SNAPSHOT_JOIN = """
    JOIN pairs p ON p.snapshot_date = n.snapshot_date
    JOIN eligible o ON o.snapshot_date = p.previous_date AND o.ncid = n.ncid
"""


def departed_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voters who stopped being eligible, with their last location and the reason."""
    return movement.find_departures(*load_history_with_calendar(spark, data_dir))


DEPARTED_VOTERS_SQL = f"""
    WITH {SNAPSHOT_CTES}
    SELECT DISTINCT next_date AS delta_date, ncid, county_id, precinct_abbrv, (
        SELECT CASE WHEN count(*) = 0 THEN 'absent'
                    WHEN bool_or(n.status_cd = 'A') THEN 'incomplete' ELSE 'not_active' END
        FROM voter_snapshots n WHERE n.snapshot_date = next_date AND n.ncid = o.ncid
    ) AS reason
    FROM eligible o JOIN dates USING (snapshot_date)
    WHERE ncid IS NOT NULL AND next_date IS NOT NULL
      AND NOT EXISTS (FROM eligible n WHERE n.snapshot_date = next_date AND n.ncid = o.ncid)
"""


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters by status transition, which shows when the rolls are purged."""
    return movement.count_status_changes(*load_history_with_calendar(spark, data_dir))


STATUS_CHANGES_SQL = f"""
    WITH {SNAPSHOT_CTES}
    SELECT n.snapshot_date AS delta_date, n.county_id, o.status_cd AS from_status,
           n.status_cd AS to_status, count(DISTINCT n.ncid) AS voters
    FROM voter_snapshots n
    JOIN pairs p ON p.snapshot_date = n.snapshot_date
    JOIN voter_snapshots o ON o.snapshot_date = p.previous_date AND o.ncid = n.ncid
    WHERE o.status_cd <> n.status_cd GROUP BY ALL
"""


def moves_within_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address changes within a precinct, which the change table does not capture."""
    return movement.find_moves_within_precincts(
        *load_history_with_calendar(spark, data_dir)
    )


MOVES_WITHIN_PRECINCTS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    doors AS (SELECT *, {DOOR_ADDRESS} AS address FROM eligible WHERE address <> '')
    SELECT n.snapshot_date AS delta_date, ncid, county_id, precinct_abbrv, n.address
    FROM doors n
    JOIN doors o USING (ncid, county_id, precinct_abbrv)
    JOIN pairs p ON p.snapshot_date = n.snapshot_date AND p.previous_date = o.snapshot_date
    GROUP BY ALL HAVING bool_and(o.address <> n.address)
"""


def county_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count county-to-county moves over the full history, with each pair's net flow."""
    return movement.compute_county_flows(*load_history_with_calendar(spark, data_dir))


COUNTY_MIGRATION_FLOWS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    flows AS (
        SELECT o.county_id AS from_county, n.county_id AS to_county,
               count(DISTINCT row(n.snapshot_date, n.ncid)) AS moves,
               count(DISTINCT n.ncid) AS voters
        FROM eligible n {_PREVIOUS_SNAPSHOT_JOIN} WHERE o.county_id <> n.county_id GROUP BY ALL
    )
    SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
    FROM flows f
    LEFT JOIN flows back ON back.from_county = f.to_county AND back.to_county = f.from_county
"""


def reconcile_roll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's opening count, gains, losses and closing count between snapshots."""
    return movement.compute_county_balances(
        *load_history_with_calendar(spark, data_dir)
    )


RECONCILE_ROLL_COUNTS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    homes AS (
        SELECT p.snapshot_date AS delta_date, ncid,
               coalesce(list(county_id) FILTER (e.snapshot_date = p.previous_date), []) AS older,
               coalesce(list(county_id) FILTER (e.snapshot_date = p.snapshot_date), []) AS newer
        FROM eligible e JOIN pairs p ON e.snapshot_date IN (p.snapshot_date, p.previous_date)
        WHERE ncid IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL
    )
    SELECT delta_date, county_id,
           count(*) FILTER (county_id IN older) AS opening,
           count(*) FILTER (older = []) AS joined,
           count(*) FILTER (county_id NOT IN older AND older <> []) AS moved_in,
           count(*) FILTER (county_id NOT IN newer AND newer <> []) AS moved_out,
           count(*) FILTER (newer = []) AS departed,
           count(*) FILTER (county_id IN newer) AS closing
    FROM (SELECT *, unnest(list_distinct(older || newer)) AS county_id FROM homes) GROUP BY ALL
"""


def voter_location_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date intervals during which each voter was eligible at each location."""
    return movement.build_location_intervals(
        *load_history_with_calendar(spark, data_dir)
    )


VOTER_LOCATION_SPELLS_SQL = f"""
    WITH {SNAPSHOT_CTES},
    stays AS (
        SELECT DISTINCT ncid, county_id, precinct_abbrv, snapshot_date, next_date,
               age + dense_rank() OVER (PARTITION BY ncid, county_id, precinct_abbrv
                                        ORDER BY snapshot_date) AS spell
        FROM eligible JOIN dates USING (snapshot_date) WHERE ncid IS NOT NULL
    )
    SELECT ncid, county_id, precinct_abbrv, min(snapshot_date) AS valid_from,
           last(next_date ORDER BY snapshot_date) AS valid_to, count(*) AS snapshots
    FROM stays GROUP BY ncid, county_id, precinct_abbrv, spell
"""


def migration_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster precincts into regions so that most voter moves stay within a region."""
    return movement.detect_migration_regions(
        *load_history_with_calendar(spark, data_dir)
    )


def precinct_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters whose precinct changed while their address did not, by old and new precinct."""
    return boundaries.precinct_recodes(*load_history_with_calendar(spark, data_dir))


_RECODE_CTES = f"""
    {SNAPSHOT_CTES},
    placed AS (
        SELECT * FROM voter_snapshots JOIN dates USING (snapshot_date)
        WHERE ncid IS NOT NULL AND county_id IS NOT NULL
          AND trim(precinct_abbrv, ' ') <> '' AND trim(res_street_address, ' ') <> ''
    ),
    recodes AS (
        SELECT n.snapshot_date AS delta_date, county_id, o.precinct_abbrv AS old_precinct,
               n.precinct_abbrv AS new_precinct, count(DISTINCT ncid) AS voters
        FROM placed o JOIN placed n USING (ncid, county_id, res_street_address)
        WHERE n.snapshot_date = o.next_date AND o.precinct_abbrv <> n.precinct_abbrv GROUP BY ALL
    )
"""

PRECINCT_RECODES_SQL = f"""
    WITH {_RECODE_CTES}
    SELECT *, voters / (
        SELECT count(DISTINCT ncid) FROM placed o
        WHERE (o.next_date, o.county_id, o.precinct_abbrv) = (delta_date, r.county_id, old_precinct)
    ) AS share
    FROM recodes r
"""


def precinct_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed, split or merged precincts into stable areas."""
    return boundaries.find_stable_areas(*load_history_with_calendar(spark, data_dir))


PRECINCT_LINEAGE_SQL = f"""
    WITH RECURSIVE {_RECODE_CTES},
    reachable AS (
        SELECT county_id, precinct_abbrv, precinct_abbrv AS other FROM placed
        UNION
        SELECT county_id, precinct_abbrv, if(other = old_precinct, new_precinct, old_precinct)
        FROM reachable JOIN recodes USING (county_id) WHERE other IN (old_precinct, new_precinct)
    )
    SELECT county_id, precinct_abbrv, min(other) AS area_code, count(*) AS area_precincts
    FROM reachable GROUP BY ALL
"""


def party_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters who switched from one party to another, by date and county."""
    return parties.party_switches(*load_history_with_calendar(spark, data_dir))


PARTY_SWITCHES_SQL = f"""
    WITH {SNAPSHOT_CTES}
    SELECT n.snapshot_date AS delta_date, n.county_id, o.party_cd AS from_party,
           n.party_cd AS to_party, count(DISTINCT n.ncid) AS voters
    FROM eligible n {_PREVIOUS_SNAPSHOT_JOIN} WHERE o.party_cd <> n.party_cd GROUP BY ALL
"""


def month_end_party_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end party registration by county, with the month-over-month change."""
    return parties.compute_month_end_shares(
        *load_history_with_calendar(spark, data_dir)
    )


MONTH_END_PARTY_SHARES_SQL = f"""
    WITH {SNAPSHOT_CTES},
    months AS (
        SELECT DISTINCT last_day(unnest(generate_series(low, high, INTERVAL 1 DAY))) AS month_end
        FROM (SELECT min(snapshot_date) AS low, max(snapshot_date) AS high FROM dates)
    ),
    counts AS (
        SELECT month_end, snapshot_date AS as_of, county_id, party_cd, count(*) AS voters
        FROM (FROM months ASOF JOIN dates ON month_end >= snapshot_date)
        JOIN eligible USING (snapshot_date) GROUP BY ALL
    )
    SELECT n.*, n.voters / sum(n.voters) OVER (PARTITION BY n.month_end, n.county_id) AS share,
           if(n.month_end > (SELECT min(month_end) FROM months),
              n.voters - coalesce(o.voters, 0), NULL) AS voters_change
    FROM counts n
    LEFT JOIN counts o ON last_day(o.month_end + 1) = n.month_end
        AND o.county_id IS NOT DISTINCT FROM n.county_id
        AND o.party_cd IS NOT DISTINCT FROM n.party_cd
"""
