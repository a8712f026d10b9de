"""Propensity models for voters moving or becoming inactive by the next snapshot.

An example is an eligible row whose id is unique within its snapshot. Features come from that
snapshot and earlier ones, and labels from the next. Models are trained on examples before the
second-latest date and evaluated on that date, so the latest snapshot only supplies holdout labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from rollbook.core.scratch import materialize
from rollbook.functions import bitsets
from rollbook.functions.columns import is_true
from rollbook.functions.text import is_blank
from rollbook.functions.voters import INACTIVE
from rollbook.models import classifier
from rollbook.models.features import (
    contact_features,
    generation_features,
    plausible_generation,
)
from rollbook.operators.calendar import Calendar
from rollbook.operators.snapshots import with_eligibility_flags
from rollbook.operators.timelines import (
    Timelines,
    is_listed,
    any_pair_differs,
    was_listed,
)
from rollbook.schema import LOCATION_KEY

LABELS = ("moved", "lapsed")


def build_voter_examples(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build all examples with their `ncid`, `snapshot_date`, labels and features.

    Outcomes are not yet known for the latest snapshot, so its labels are false; score those
    examples with a trained model to get predictions.
    """
    attributes = {
        "inactive": col("status_cd").eqNullSafe(INACTIVE),
        "generation": plausible_generation(),
        **contact_features(),
    }
    records = with_eligibility_flags(
        history.where(col("ncid").isNotNull())
    ).withColumns(attributes)
    timelines = Timelines.of(
        records, calendar, ["ncid", *LOCATION_KEY, "eligible", *attributes]
    ).materialized()

    position = col("position")
    derived_cols = {
        "moved": bitsets.contains(col("moves"), position + 1),
        "lapsed": bitsets.contains(col("lapses"), position + 1),
        "just_moved": bitsets.contains(col("moves"), position),
        "ever_moved": is_true(col("first_move") <= position),
        "ever_inactive": is_true(col("inactive_until") <= position),
        "has_no_precinct": is_blank("precinct_abbrv"),
        **generation_features(),
    }
    return (
        timelines.annotated(_extract_events(timelines), ["ncid"])
        .dates(["ncid"])
        .where((col("total") == 1) & col("eligible"))
        .withColumns(derived_cols)
        .select("ncid", "snapshot_date", *derived_cols, *contact_features())
    )


def _extract_events(timelines: Timelines) -> DataFrame:
    """Return the calendar positions at which each voter's moves and lapses were observed.

    `inactive_until` is the first position that follows the end of an inactive record.
    """
    position = col("position")
    num_dates = len(timelines.calendar.dates)

    def build_event_bitset(event_col: str) -> Column:
        return bitsets.union(
            when(col(event_col), bitsets.singleton(position, num_dates)), num_dates
        )

    return (
        timelines.unsettled(["ncid"])
        .groupBy("ncid", timelines.calendar.position("delta_date").alias("position"))
        .agg(
            any_pair_differs(LOCATION_KEY, is_listed(), was_listed()).alias("moved"),
            bool_or(is_listed() & col("inactive")).alias("lapsed"),
            bool_or(was_listed() & col("inactive")).alias("was_inactive"),
        )
        .groupBy("ncid")
        .agg(
            build_event_bitset("moved").alias("moves"),
            build_event_bitset("lapsed").alias("lapses"),
            F.min(when(col("moved"), position)).alias("first_move"),
            F.min(when(col("was_inactive"), position)).alias("inactive_until"),
        )
    )


def train_propensity(
    history: DataFrame, calendar: Calendar, label: str
) -> classifier.ScoringResult:
    """Train a model for one of `LABELS` and score the examples from the second-latest snapshot."""
    examples = build_voter_examples(history, calendar)
    feature_cols = [
        name
        for name in examples.columns
        if name not in ("ncid", "snapshot_date", *LABELS)
    ]
    holdout_date = lit(calendar.nth_newest(2))
    # Training examples need no id, so aggregate identical ones into a few hundred weighted rows.
    weighted_df = materialize(
        examples.where(col("snapshot_date") <= holdout_date)
        .groupBy(
            when(col("snapshot_date") == holdout_date, col("ncid")).alias("ncid"),
            col(label).alias("label"),
            *feature_cols,
        )
        .agg(count("*").alias("weight"))
    )
    model = classifier.train(
        weighted_df.where(col("ncid").isNull()).hint("rebalance"), feature_cols
    )
    scored_df = classifier.score(model, weighted_df.dropna(subset="ncid"))
    scores = scored_df.select("ncid", col("label").alias(label), "score")
    return classifier.ScoringResult(model, scores, classifier.evaluate(scored_df))
