"""Common table expressions shared by the reference SQL queries."""

from rollbook.functions.voters import ETHNICITIES, RACES
from rollbook.schema import LOCATION_KEY, STANDARD_COLUMNS, build_roll_schema

STREET_NAME = "regexp_extract(res_street_address, '[^ ]+ {1,2}(.+) {2}', 1)"

DOOR_ADDRESS = "trim(regexp_replace(upper(res_street_address), ' +', ' ', 'g'), ' ')"

# Maps birth year to generation, using inclusive upper bounds.
GENERATION = """
    CASE WHEN birth_year <= 1927 THEN 'ww2' WHEN birth_year <= 1945 THEN 'postwar'
         WHEN birth_year <= 1954 THEN 'boomer1' WHEN birth_year <= 1964 THEN 'boomer2'
         WHEN birth_year <= 1980 THEN 'genx' WHEN birth_year <= 1996 THEN 'millennial'
         WHEN birth_year <= 2012 THEN 'zoomer' WHEN birth_year IS NOT NULL THEN 'gena' END
"""

RACE_LABELS = f"(MAP {RACES})"
ETHNICITY_LABELS = f"(MAP {ETHNICITIES})"

DEFAULT_COLUMNS = [
    *LOCATION_KEY,
    "street_name",
    *(n for n in STANDARD_COLUMNS if n not in LOCATION_KEY),
]

# Defines `dates`, `pairs` and `eligible`.
SNAPSHOT_CTES = """
    dates AS (
        SELECT snapshot_date,
               lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
               lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
               row_number() OVER (ORDER BY snapshot_date DESC) AS age
        FROM (SELECT DISTINCT snapshot_date FROM voter_snapshots)
    ),
    pairs AS (SELECT snapshot_date, previous_date FROM dates WHERE previous_date IS NOT NULL),
    eligible AS (
        SELECT * FROM voter_snapshots
        WHERE status_cd = 'A' AND precinct_abbrv IS NOT NULL AND race_code IS NOT NULL
    )
"""

# Adds `roll`, the current table, and `voters`, its demographic view.
CURRENT_CTES = f"""
    {SNAPSHOT_CTES},
    roll AS (
        SELECT *, {STREET_NAME} AS street_name FROM eligible
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM voter_snapshots)
    ),
    voters AS (
        SELECT ncid, county_id, precinct_abbrv AS precinct_id, {GENERATION} AS generation,
               party_cd AS party, full_phone_number IS NOT NULL AS has_phone,
               race_code AS race, ethnic_code AS ethnicity
        FROM roll
    )
"""

FLAG_VALUES = """
    o.ncid IS NULL AS new_registration,
    (o.county_id <> n.county_id) IS TRUE AS moved_counties,
    (o.county_id = n.county_id AND o.precinct_abbrv <> n.precinct_abbrv) IS TRUE AS moved_precincts
"""

IS_CHANGE = "o.ncid IS NULL OR o.county_id <> n.county_id OR o.precinct_abbrv <> n.precinct_abbrv"

# Adds `changes`, the change table.
CHANGE_CTES = f"""
    {CURRENT_CTES},
    changes AS (
        SELECT *, {STREET_NAME} AS street_name FROM (
            SELECT n.snapshot_date AS delta_date, n.* EXCLUDE (snapshot_date), {FLAG_VALUES}
            FROM eligible n
            JOIN pairs p ON p.snapshot_date = n.snapshot_date
            LEFT JOIN eligible o ON o.snapshot_date = p.previous_date AND o.ncid = n.ncid
            WHERE {IS_CHANGE}
        )
    )
"""

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^\t"]*)'
_TYPED_FIELDS = ", ".join(
    f"CAST(if(verdict = 'ok', fields[{index}], NULL) AS {f.dataType.simpleString()}) AS {f.name}"
    for index, f in enumerate(build_roll_schema(), start=1)
)

# Defines `parsed`, the parsed lines of `roll_lines` with their validation status.
PARSED_LINE_CTES = rf"""
    decoded AS (SELECT *, try(decode(raw_line)) AS line FROM roll_lines),
    split AS (
        SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(line || chr(9), '({_FIELD_PATTERN})\t', 1)] AS fields
        FROM decoded
    ),
    judged AS (
        SELECT *, CASE
            WHEN line_no = 1 THEN 'header'
            WHEN line IS NULL THEN 'encoding'
            WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN}){{16}}') THEN 'fields'
            WHEN NOT regexp_full_match(fields[2], '-?[0-9]{{1,18}}') THEN 'type'
            WHEN NOT regexp_full_match(fields[8], '-?[0-9]{{1,18}}') THEN 'type'
            ELSE 'ok' END AS verdict
        FROM split
    ),
    parsed AS (SELECT file_id, download_date, line_no, verdict, {_TYPED_FIELDS} FROM judged)
"""

# Adds `old_roll`, `new_roll` and `difference`, the standalone diff between them.
DIFF_CTES = f"""
    {PARSED_LINE_CTES},
    old_roll AS (
        SELECT * FROM parsed
        WHERE verdict = 'ok' AND download_date = (SELECT min(download_date) FROM roll_lines)
    ),
    new_roll AS (
        SELECT * FROM parsed
        WHERE verdict = 'ok' AND download_date = (SELECT max(download_date) FROM roll_lines)
    ),
    difference AS (
        SELECT n.* EXCLUDE (file_id, download_date, line_no, verdict)
        FROM new_roll n LEFT JOIN old_roll o ON o.ncid = n.ncid
        WHERE n.status_cd = 'A' AND (o.ncid IS NULL OR o.precinct_abbrv <> n.precinct_abbrv)
    )
"""
