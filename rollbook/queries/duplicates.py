"""Entity resolution queries that find people with multiple voter ids."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.models import linkage
from rollbook.operators.duplicates import cluster_duplicates, find_duplicate_pairs
from rollbook.queries.inputs import load_history_with_calendar
from rollbook.queries.snapshots import LATEST_SNAPSHOT_SQL, latest_snapshot

# Two names are within edit distance 1 if their prefixes and suffixes match around one position.
_LINK_CTES = f"""
    people AS (
        SELECT ncid, birth_year, nullif(upper(trim(first_name, ' ')), '') AS given,
               nullif(upper(trim(last_name, ' ')), '') AS surname,
               if(length(digits) = 10 AND digits <> '0000000000', digits, NULL) AS phone
        FROM (SELECT *, regexp_replace(full_phone_number, '[^0-9]', '', 'g') AS digits
              FROM ({LATEST_SNAPSHOT_SQL}))
        WHERE ncid IS NOT NULL
    ),
    candidates AS MATERIALIZED (
        SELECT a.ncid AS ncid_a, b.ncid AS ncid_b, a.given AS x, b.given AS y,
               (a.surname = b.surname) IS TRUE AS surnames_agree,
               (a.phone = b.phone) IS TRUE AS phones_agree
        FROM people a JOIN people b USING (birth_year)
        WHERE a.ncid <> b.ncid AND (a.surname = b.surname OR a.phone = b.phone)
    ),
    links AS (
        SELECT * FROM candidates
        WHERE list_bool_or([left(x, i) = left(y, i) AND list_has_any(
            [substr(x, i + 1), substr(x, i + 2)], [substr(y, i + 1), substr(y, i + 2)]
        ) FOR i IN range(length(x) + 1)])
    )
"""


def probable_duplicate_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of ids in the latest snapshot that probably belong to the same person."""
    return find_duplicate_pairs(latest_snapshot(spark, data_dir))


PROBABLE_DUPLICATE_VOTERS_SQL = f"""
    WITH {_LINK_CTES}
    SELECT ncid_a, ncid_b, bool_or(surnames_agree) AS same_last_name,
           bool_or(phones_agree) AS same_phone, min(CAST(x <> y AS BIGINT)) AS name_distance
    FROM links WHERE ncid_a < ncid_b GROUP BY ALL
"""


def duplicate_voter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id in the latest snapshot to a person using connected components of duplicates."""
    return cluster_duplicates(latest_snapshot(spark, data_dir))


DUPLICATE_VOTER_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_LINK_CTES},
    reachable AS (
        SELECT ncid, ncid AS other FROM people
        UNION SELECT ncid, ncid_b FROM reachable JOIN links ON ncid_a = other
    )
    SELECT ncid, min(other) AS person_id, count(*) AS cluster_size FROM reachable GROUP BY ncid
"""


def link_reregistrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link new ids to the most likely earlier id of the same person, with a match probability."""
    result = linkage.link_reregistrations(*load_history_with_calendar(spark, data_dir))
    result.save(output_dir or scratch_folder(spark, "linkage"))
    return result.matches
