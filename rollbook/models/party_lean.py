"""Predict each current voter's lean between the two largest parties."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lit,
    right,
    struct,
    when,
    zeroifnull,
)

from rollbook.core.joins import with_group_totals
from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of
from rollbook.functions.text import door_address
from rollbook.functions.voters import UNAFFILIATED, is_eligible
from rollbook.models import classifier
from rollbook.models.features import (
    contact_features,
    generation_features,
    plausible_generation,
)
from rollbook.schema import LOCATION_KEY

# Voters whose ids end in one of these characters are held out from training.
HOLDOUT_ID_SUFFIXES = ("0", "1")

# Grouping keys and smoothing pseudo-count for each target-encoded lean feature. Smoothing shrinks
# the lean of small groups towards zero.
_GEO_LEVELS = {
    "county_lean": (("county_id",), 20),
    "precinct_lean": (LOCATION_KEY, 10),
    "door_lean": ((*LOCATION_KEY, "address"), 4),
}


def train_party_lean(snapshot: DataFrame) -> classifier.ScoringResult:
    """Train a model and score every eligible voter with a unique id, including the unaffiliated.

    `score` is the probability of `target_party`, the largest party, versus the second largest; it
    is null if there are fewer than two parties. The model is trained on those parties' voters,
    excluding the holdout set. Features are the voter's own attributes and the lean of the other
    training voters in the same county, precinct and household.
    """
    features = generation_features() | contact_features()
    examples = materialize(_build_examples(snapshot, features))
    parties = _top_two_parties(examples)
    target_party = lit(parties[0] if parties else None).cast("string")
    label = when(col("party_cd").isin(parties), col("party_cd") == target_party)
    features_df = materialize(_with_lean_features(examples.withColumn("label", label)))

    labelled_df = features_df.dropna(subset="label").withColumn("weight", lit(1))
    model = classifier.train(
        labelled_df.where(~col("held_out")), [*features, *_GEO_LEVELS]
    )
    scores = classifier.score(model, features_df).select(
        "ncid",
        "party_cd",
        target_party.alias("target_party"),
        "held_out",
        when(lit(len(parties) == 2), col("score")).alias("score"),
    )
    metrics = classifier.evaluate(
        classifier.score(model, labelled_df.where("held_out"))
    )
    return classifier.ScoringResult(model, scores, metrics)


def _build_examples(snapshot: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Return eligible rows whose id appears exactly once, with their features and address."""
    record = struct(
        is_eligible().alias("is_eligible"),
        "party_cd",
        *LOCATION_KEY,
        door_address().alias("address"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    return (
        snapshot.dropna(subset="ncid")
        .withColumn("generation", plausible_generation())
        .groupBy("ncid")
        .agg(count("*").alias("listings"), first(record).alias("row"))
        .where((col("listings") == 1) & col("row.is_eligible"))
        .select("ncid", "row.*")
        .withColumn("held_out", right("ncid", lit(1)).isin(*HOLDOUT_ID_SUFFIXES))
    )


def _top_two_parties(examples: DataFrame) -> list[str]:
    party_counts = (
        examples.where(col("party_cd") != UNAFFILIATED).groupBy("party_cd").count()
    )
    return [
        row.party_cd for row in party_counts.orderBy(desc("count"), "party_cd").take(2)
    ]


def _with_lean_features(examples: DataFrame) -> DataFrame:
    """Add a smoothed leave-one-out target encoding, from -1 to 1, for each geographic level."""
    vote = col("vote")
    signed_label = when(~col("held_out"), 2 * col("label").cast("int") - 1)
    examples = examples.withColumn("vote", zeroifnull(signed_label))
    for name, (group_keys, smoothing) in _GEO_LEVELS.items():
        has_group_keys = all_of(col(key).isNotNull() for key in group_keys)
        lean = (col("margin") - vote) / (col("votes") - F.abs(vote) + smoothing)
        examples = (
            with_group_totals(
                examples, group_keys, margin=F.sum(vote), votes=F.sum(F.abs(vote))
            )
            .withColumn(name, when(has_group_keys, lean).otherwise(0))
            .drop("margin", "votes")
        )
    return examples.drop("vote", "address")
