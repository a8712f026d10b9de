"""Queries that map source values to derived values, for manual review of the derivation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollbook.functions import text, voters
from rollbook.queries.definitions import (
    ETHNICITY_LABELS,
    GENERATION,
    RACE_LABELS,
    STREET_NAME,
)
from rollbook.sources.datasets import load_history


def _count_frequencies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_history(spark, data_dir).groupBy(*columns).agg(count("*").alias("freq"))


def street_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with its frequency and extracted street name."""
    address_counts_df = _count_frequencies(spark, data_dir, "res_street_address")
    return address_counts_df.withColumn("street_name", text.street_name())


STREET_NAME_SQL = f"""
    SELECT res_street_address, count(*) AS freq, {STREET_NAME} AS street_name
    FROM voter_snapshots GROUP BY ALL
"""


def generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth year with its frequency and generation."""
    return _count_frequencies(spark, data_dir, "birth_year").withColumn(
        "generation", voters.generation()
    )


GENERATION_SQL = f"""
    SELECT birth_year, count(*) AS freq, {GENERATION} AS generation
    FROM voter_snapshots GROUP BY ALL
"""


def has_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with and without a phone number, by date and county."""
    group_keys = ("snapshot_date", "county_id", voters.has_phone().alias("has_phone"))
    return (
        load_history(spark, data_dir).groupBy(*group_keys).agg(count("*").alias("freq"))
    )


HAS_PHONE_SQL = """
    SELECT snapshot_date, county_id, full_phone_number IS NOT NULL AS has_phone, count(*) AS freq
    FROM voter_snapshots GROUP BY ALL
"""


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of race and ethnicity codes with its frequency and labels."""
    return _count_frequencies(spark, data_dir, "race_code", "ethnic_code").withColumns(
        {"race_label": voters.race_label(), "ethnicity_label": voters.ethnicity_label()}
    )


CODE_LABELS_SQL = f"""
    SELECT race_code, ethnic_code, count(*) AS freq,
           {RACE_LABELS}[race_code] AS race_label,
           {ETHNICITY_LABELS}[ethnic_code] AS ethnicity_label
    FROM voter_snapshots GROUP BY ALL
"""
