"""Queries that train a model and return its scores. `output_dir` sets where the model is saved."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.core.scratch import scratch_folder
from rollbook.models import classifier
from rollbook.models.party_lean import train_party_lean
from rollbook.models.propensity import train_propensity
from rollbook.models.segments import segment_precincts
from rollbook.queries.inputs import load_history_with_calendar, load_current
from rollbook.queries.snapshots import latest_snapshot


def _save_and_get_scores(
    result: classifier.ScoringResult, output_dir: str | None
) -> DataFrame:
    classifier.save(
        result, output_dir or scratch_folder(result.scores.sparkSession, "model")
    )
    return result.scores


def move_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each voter's probability of moving by the latest snapshot, with the true label."""
    return _save_and_get_scores(
        train_propensity(*load_history_with_calendar(spark, data_dir), "moved"),
        output_dir,
    )


def lapse_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each voter's probability of lapsing by the latest snapshot, with the true label."""
    return _save_and_get_scores(
        train_propensity(*load_history_with_calendar(spark, data_dir), "lapsed"),
        output_dir,
    )


def party_lean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each current voter's lean between the two major parties."""
    return _save_and_get_scores(
        train_party_lean(latest_snapshot(spark, data_dir)), output_dir
    )


def precinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster precincts into four segments by generation, party and phone coverage."""
    return segment_precincts(load_current(spark, data_dir))
