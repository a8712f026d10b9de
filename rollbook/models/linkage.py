"""Probabilistic record linkage to detect voters who re-registered under a new id.

Candidate pairs consist of a new and an earlier id whose first names are at most one edit apart,
which excludes other members of the same household. The pairs are unlabelled, so a `LinkModel` is
fitted to their agreement patterns.

Pairs are counted without being generated. Earlier voters are aggregated by first name and each
subset of the other fields, and each registration is joined to the count of voters that agree on at
least that subset. Inclusion-exclusion then gives the pair count for each exact pattern. A
registration's best match is any earlier voter in the highest-weighted subset that has a candidate.

Pairs with a missing or dissimilar first name are also scored if they agree on birth year and at
least one other field.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.core import files
from rollbook.core.scratch import materialize
from rollbook.functions.columns import all_of
from rollbook.functions.text import door_address
from rollbook.models.link_model import AGREES, FIELDS, NUM_PATTERNS, LinkModel
from rollbook.operators.calendar import Calendar
from rollbook.operators.duplicates import match_similar_names, normalize_identities

_RAW_FIELDS = (
    "first_name",
    "last_name",
    "birth_year",
    "full_phone_number",
    "res_street_address",
)

# First name is the last entry in FIELDS. If its bit is unset, the first names are one edit apart.
_OTHER_FIELDS = FIELDS[:-1]
_SAME_FIRST_NAME_BIT = 1 << len(_OTHER_FIELDS)
_MISSING_FIRST_NAME_BIT = _SAME_FIRST_NAME_BIT << len(FIELDS)

# Birth year plus at least one other field. Birth year is needed to distinguish household members.
_BLOCKING_SUBSETS = [
    subset
    for subset in range(_SAME_FIRST_NAME_BIT)
    if AGREES[subset, FIELDS.index("birth_year")] and subset.bit_count() > 1
]

# Ratio of re-registrations that change first name to those that keep it. This is an assumption,
# because the data cannot distinguish a name change from a twin.
NAME_CHANGE_RATE = 0.05


@dataclass(frozen=True)
class LinkageResult:
    """A fitted linkage model and its scored matches."""

    model: LinkModel
    matches: DataFrame

    def save(self, output_dir: str) -> None:
        """Write the model parameters to `output_dir/model.json`."""
        model_json = json.dumps({"fields": FIELDS, **asdict(self.model)})
        files.create_text_file(
            self.matches.sparkSession, f"{output_dir}/model.json", model_json
        )


def link_reregistrations(history: DataFrame, calendar: Calendar) -> LinkageResult:
    """Match each id first seen after the initial snapshot to its most likely earlier id.

    Compares the first record of each new id with the last record of each earlier id. Returns one
    row per new id that agrees with an earlier id on more than a similar first name: `earlier_ncid`,
    per-field agreement flags, the number of tied `candidates`, and `score`, the probability that
    the selected candidate is the same person.
    """
    voters = materialize(_first_and_last_records(history))
    new_df = _prepare_comparison_fields(
        voters.where(col("registered_on") > lit(calendar.first)), "first"
    )
    earlier_df = _prepare_comparison_fields(voters, "last")
    similar_name_df = materialize(_find_similar_name_candidates(new_df, earlier_df))
    pair_counts = _exact_pair_counts(similar_name_df)
    model = LinkModel.fit(pair_counts)

    any_name_df = materialize(_find_any_name_candidates(new_df, earlier_df))
    any_name_df = _with_odds(
        any_name_df,
        _estimate_any_name_odds(
            model, pair_counts, _cumulative_pair_counts(any_name_df)
        ),
    )
    any_name_df = any_name_df.join(similar_name_df, ["ncid", "subset"], "left_anti")
    return LinkageResult(
        model,
        _select_best_matches(
            _with_odds(similar_name_df, model.odds()).unionByName(any_name_df)
        ),
    )


def _first_and_last_records(history: DataFrame) -> DataFrame:
    """Return each id's earliest date as `registered_on`, and its `first` and `last` raw records."""
    return (
        history.groupBy("ncid", *_RAW_FIELDS)
        .agg(
            F.min("snapshot_date").alias("since"), F.max("snapshot_date").alias("until")
        )
        .groupBy("ncid")
        .agg(
            F.min("since").alias("registered_on"),
            F.min(struct("since", *_RAW_FIELDS)).alias("first"),
            F.max(struct("until", *_RAW_FIELDS)).alias("last"),
        )
    )


def _prepare_comparison_fields(voters: DataFrame, record_col: str) -> DataFrame:
    """Normalize the fields in `record_col` and add a `missing` bitmask of the null fields."""
    # An address without a house number is a placeholder.
    address = when(col("res_street_address").rlike("[0-9]"), door_address())
    field_bits = enumerate(_OTHER_FIELDS, start=len(FIELDS))
    missing_mask = sum(
        col(name).isNull().cast("int") * (1 << bit) for bit, name in field_bits
    )
    return (
        normalize_identities(voters.select("ncid", "registered_on", f"{record_col}.*"))
        .withColumn("address", address)
        .select("ncid", "registered_on", *FIELDS, missing_mask.alias("missing"))
    )


def _find_candidates(
    new_df: DataFrame, earlier_df: DataFrame, extra_keys: list[str], pattern: Column
) -> DataFrame:
    """Count, per new id and `pattern`, the earlier voters that agree on at least its subset."""
    join_keys = ["values", "subset", *extra_keys]
    earlier_counts = (
        earlier_df.withColumnsRenamed(
            {"registered_on": "since", "missing": "earlier_missing"}
        )
        .groupBy(*join_keys, "since", "earlier_missing")
        .agg(F.count("*").alias("voters"), F.min("ncid").alias("earlier_ncid"))
    )
    return (
        # Force a sort-merge join: Spark underestimates the exploded sides and might broadcast one.
        new_df.join(earlier_counts.hint("merge"), join_keys)
        .where(col("since") < col("registered_on"))
        .groupBy("ncid", "registered_on", "subset", pattern.alias("pattern"))
        .agg(
            F.sum("voters").alias("candidates"),
            F.min("earlier_ncid").alias("earlier_ncid"),
        )
    )


def _find_similar_name_candidates(
    new_df: DataFrame, earlier_df: DataFrame
) -> DataFrame:
    """Find candidates whose first names are within edit distance 1."""
    new_df, earlier_df = (df.dropna(subset="first_name") for df in (new_df, earlier_df))
    first_names = (
        new_df.select("first_name").union(earlier_df.select("first_name")).distinct()
    )
    name_pairs = match_similar_names(materialize(first_names)).select(
        "a.first_name", "b.first_name"
    )
    new_df = new_df.join(
        materialize(name_pairs.toDF("first_name", "earlier_name")), "first_name"
    )
    earlier_df = earlier_df.withColumnRenamed("first_name", "earlier_name")

    same_name_bit = (col("first_name") == col("earlier_name")).cast(
        "int"
    ) * _SAME_FIRST_NAME_BIT
    pattern = (
        col("subset") + same_name_bit + col("missing").bitwiseOR(col("earlier_missing"))
    )
    keyed_dfs = (
        df.select("*", _blocking_keys(range(_SAME_FIRST_NAME_BIT)))
        for df in (new_df, earlier_df)
    )
    return _find_candidates(*keyed_dfs, ["earlier_name"], pattern)


def _find_any_name_candidates(new_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
    """Find candidates on `_BLOCKING_SUBSETS`, grouped by whether either first name is null."""
    missing_name_bit = col("first_name").isNull().cast("int") * _MISSING_FIRST_NAME_BIT
    keyed_dfs = (
        df.withColumn("missing", missing_name_bit).select(
            "*", _blocking_keys(_BLOCKING_SUBSETS)
        )
        for df in (new_df, earlier_df)
    )
    pattern = col("subset") + greatest("missing", "earlier_missing")
    return _find_candidates(*keyed_dfs, [], pattern)


def _blocking_keys(subsets: Iterable[int]) -> Column:
    """Explode a record into one `subset` and `values` hash per field subset that has no nulls."""
    key_structs = []
    for subset in subsets:
        field_names = [
            name for bit, name in enumerate(_OTHER_FIELDS) if AGREES[subset, bit]
        ]
        digest = xxhash64(lit(subset), *field_names)
        key_struct = struct(lit(subset).alias("subset"), digest.alias("values"))
        key_structs.append(
            when(all_of(col(name).isNotNull() for name in field_names), key_struct)
        )
    return inline(array_compact(array(*key_structs)))


def _cumulative_pair_counts(candidates: DataFrame) -> np.ndarray:
    """Count the pairs that agree on at least the fields of each pattern."""
    pair_counts = np.zeros(NUM_PATTERNS)
    totals = candidates.groupBy("pattern").agg(F.sum(col("candidates").cast("double")))
    for pattern, count in totals.collect():
        pair_counts[pattern] = count
    return pair_counts


def _exact_pair_counts(candidates: DataFrame) -> np.ndarray:
    pair_counts = _cumulative_pair_counts(candidates)
    for bit in range(len(_OTHER_FIELDS)):
        pair_counts[~AGREES[:, bit]] -= pair_counts[AGREES[:, bit]]
    return pair_counts


def _estimate_any_name_odds(
    model: LinkModel, similar_name_counts: np.ndarray, any_name_counts: np.ndarray
) -> np.ndarray:
    """Estimate match odds for `_find_any_name_candidates` from the expected matches per subset.

    Relatives share several fields at once, so the odds are estimated from counts rather than as a
    product of independent per-field odds.
    """
    expected_matches = similar_name_counts * model.odds() / (1 + model.odds())
    odds = np.zeros(NUM_PATTERNS)
    for subset in _BLOCKING_SUBSETS:
        includes_subset = np.arange(NUM_PATTERNS) & subset == subset
        match_count = expected_matches[includes_subset].sum() + 0.5
        odds[subset | _MISSING_FIRST_NAME_BIT] = match_count / (
            any_name_counts[subset] + 1 - match_count
        )
        odds[subset] = (
            NAME_CHANGE_RATE
            * match_count
            / (any_name_counts[subset] + 1 - similar_name_counts[includes_subset].sum())
        )
    return odds


def _with_odds(candidates: DataFrame, odds: np.ndarray) -> DataFrame:
    odds_by_pattern = from_json(lit(json.dumps(odds.tolist())), "array<double>")
    return candidates.withColumn("odds", get(odds_by_pattern, "pattern"))


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Select each new id's highest-odds pattern, splitting its probability among tied candidates."""
    pattern, odds = col("pattern"), col("odds")
    agreement_flags = {
        f"same_{name}": getbit(pattern, lit(bit)) == 1
        for bit, name in enumerate(FIELDS)
    }
    return (
        candidates.where(col("subset") > 0)
        .groupBy("ncid", "registered_on")
        .agg(F.max(struct(odds, pattern, "candidates", "earlier_ncid")).alias("best"))
        .select("ncid", "registered_on", "best.*")
        .withColumns(
            {**agreement_flags, "score": odds / (1 + col("candidates") * odds)}
        )
        .select(
            "ncid",
            "registered_on",
            "earlier_ncid",
            *agreement_flags,
            "candidates",
            "score",
        )
    )
