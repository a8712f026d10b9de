import json
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from rollbook.models import classifier
from rollbook.models.link_model import FIELDS, LinkModel
from rollbook.models.linkage import link_reregistrations
from rollbook.models.party_lean import train_party_lean
from rollbook.models.propensity import train_propensity, build_voter_examples
from rollbook.models.segments import segment_precincts
from rollbook.operators.calendar import Calendar, filter_by_snapshot_date
from rollbook.operators.reports import build_demographic_view
from rollbook.operators.snapshots import build_current_roll
from rollbook.queries.definitions import SNAPSHOT_CTES
from rollbook.queries.inputs import load_history_with_calendar, load_current
from rollbook.queries.snapshots import latest_snapshot
from tests.support import (
    to_multiset,
    create_history_df,
    run_sql,
    collect_tuples,
    make_voter,
)

CASES_SQL = f"""
    WITH {SNAPSHOT_CTES},
    singles AS (SELECT snapshot_date, ncid FROM voter_snapshots GROUP BY ALL HAVING count(*) = 1)
    SELECT c.ncid, c.snapshot_date,
           bool_or(n.county_id <> c.county_id OR n.precinct_abbrv <> c.precinct_abbrv)
               IS TRUE AS moved,
           bool_or(n.status_cd = 'I') IS TRUE AS lapsed
    FROM (FROM eligible JOIN singles USING (snapshot_date, ncid) JOIN dates USING (snapshot_date)) c
    LEFT JOIN voter_snapshots n ON n.snapshot_date = c.next_date AND n.ncid = c.ncid
    GROUP BY ALL
"""


def area_under_curve(labels, scores):
    labels = np.array(labels, bool)
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_examples_and_labels_match_sql(spark, awkward_dir):
    columns, expected = run_sql(awkward_dir, CASES_SQL)
    assert to_multiset(
        collect_tuples(
            build_voter_examples(*load_history_with_calendar(spark, awkward_dir)),
            *columns,
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(("label", "least_auc"), [("moved", 0.65), ("lapsed", 0.58)])
def test_propensity_predicts_held_out_period(
    spark, large_dir, tmp_path, label, least_auc
):
    history, calendar = load_history_with_calendar(spark, large_dir)
    result = train_propensity(history, calendar, label)
    labels, scores = zip(*collect_tuples(result.scores, label, "score"), strict=True)
    assert area_under_curve(labels, scores) >= least_auc
    assert 0.5 < np.mean(scores) / np.mean(labels) < 2

    classifier.save(result, str(tmp_path))
    report = json.loads((tmp_path / "quality.json").read_text())
    assert report["auc"] == pytest.approx(area_under_curve(labels, scores), abs=0.005)
    inference_df = filter_by_snapshot_date(
        build_voter_examples(history, calendar), calendar.newest
    )
    assert (
        0
        < classifier.score(PipelineModel.load(f"{tmp_path}/model"), inference_df)
        .first()
        .score
        < 1
    )


def test_latest_snapshot_does_not_leak_into_scores(spark, awkward_dir):
    history, calendar = load_history_with_calendar(spark, awkward_dir)
    is_latest = col("snapshot_date") == calendar.newest
    modified_history = history.withColumn(
        "county_id", when(is_latest, 77).otherwise(col("county_id"))
    )
    baseline_scores, modified_scores = (
        train_propensity(df, calendar, "moved").scores
        for df in (history, modified_history)
    )
    assert dict(collect_tuples(baseline_scores, "ncid", "moved")) != dict(
        collect_tuples(modified_scores, "ncid", "moved")
    )
    assert dict(collect_tuples(baseline_scores, "ncid", "score")) == pytest.approx(
        dict(collect_tuples(modified_scores, "ncid", "score")), abs=1e-9
    )


def test_voters_are_scored_without_training_data(spark):
    history = create_history_df(
        spark, [make_voter("V", 1), make_voter("V", 2, status="I")]
    )
    result = train_propensity(history, Calendar.of(history), "lapsed")
    assert collect_tuples(result.scores) == [("V", True, 0.5)]
    assert result.quality.auc is None


@pytest.mark.parametrize(
    ("tables", "least_auc"), [("medium_dir", 0.56), ("large_dir", 0.68)]
)
def test_party_lean_predicts_held_out_voters(spark, request, tables, least_auc):
    snapshot_df = latest_snapshot(spark, request.getfixturevalue(tables))
    rows = train_party_lean(snapshot_df).scores.collect()
    party_counts = Counter(
        row.party_cd for row in rows if row.party_cd not in (None, "UNA")
    )
    top_parties = [party for party, _ in party_counts.most_common(2)]
    assert all(
        row.target_party == top_parties[0] and row.held_out == (row.ncid[-1] in "01")
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.party_cd in top_parties]
    labels = [row.party_cd == top_parties[0] for row in eval_rows]
    assert area_under_curve(labels, [row.score for row in eval_rows]) >= least_auc


def test_held_out_party_labels_do_not_leak_into_scores(spark):
    def compute_scores(held_out_party):
        rows = [
            make_voter(
                f"V{n}",
                precinct=str(n % 3),
                party_cd=held_out_party if n % 10 < 2 else "XXXY"[n % 4],
            )
            for n in range(100)
        ]
        return dict(
            collect_tuples(
                train_party_lean(create_history_df(spark, rows)).scores, "ncid", "score"
            )
        )

    assert compute_scores("X") == pytest.approx(compute_scores("Y"), abs=1e-9)


def test_party_lean_requires_two_parties_and_skips_duplicate_ids(spark):
    rows = [
        make_voter("V2", party_cd="X"),
        make_voter("V1", party_cd="UNA"),
        *[make_voter("twice", party_cd="Y")] * 2,
    ]
    assert sorted(
        collect_tuples(train_party_lean(create_history_df(spark, rows)).scores)
    ) == [
        ("V1", "UNA", "X", True, None),
        ("V2", "X", "X", False, None),
    ]


def compute_k_means_cost(points, rng):
    centroids = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in set(assignments)
            ]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_segmentation_cost_is_comparable_to_reference_k_means(spark, request, tables):
    current_df = load_current(spark, request.getfixturevalue(tables))
    feature_counts = defaultdict(Counter)
    for row in build_demographic_view(current_df).dropna(subset="county_id").collect():
        feature_counts[row.county_id, row.precinct_id].update(
            {
                "voters": 1,
                f"born {row.generation}": 1,
                f"party {row.party}": 1,
                "phone": int(row.has_phone),
            }
        )
    rows = segment_precincts(current_df).collect()
    assert {row[:2]: row.voters for row in rows} == {
        key: features["voters"] for key, features in feature_counts.items()
    }

    counts = pd.DataFrame([feature_counts[row[:2]] for row in rows]).fillna(0)
    points = counts.drop(columns="voters").div(counts["voters"], axis=0).to_numpy()
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = [row.distance for row in rows]
    assert distances == pytest.approx(((points - centroids[segments]) ** 2).sum(axis=1))
    rng = np.random.default_rng(0)
    assert sum(distances) <= 1.1 * np.median(
        [compute_k_means_cost(points, rng) for _ in range(10)]
    )


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, profiles):
    rows = [
        make_voter("V", precinct=str(n), party_cd=str(min(n, profiles - 1)))
        for n in range(40)
    ]
    segments = segment_precincts(
        build_current_roll(create_history_df(spark, rows)), starts=1
    ).collect()
    assert len({row.segment for row in segments}) == profiles
    assert max(row.distance for row in segments) == pytest.approx(0)


def test_segmentation_handles_high_cardinality_party_codes(spark):
    current_df = spark.range(12_000).selectExpr(
        "1 AS county_id",
        "string(id % 8) AS precinct_abbrv",
        "1930 + id % 4 * 20 AS birth_year",
        "string(id) AS party_cd",
        "string(null) AS full_phone_number",
    )
    rows = segment_precincts(current_df).collect()
    assert len({(int(row.precinct_abbrv) % 4, row.segment) for row in rows}) == 4
    assert [row.distance for row in rows] == pytest.approx([1 / 3000] * 8)


def test_missing_field_does_not_affect_match_odds():
    odds = LinkModel(0.5, [0.9] * 5, [0.1] * 5).odds()
    phone_mask = 1 << FIELDS.index("phone")
    others_mask = 0b11111 - phone_mask
    assert odds[
        [others_mask, others_mask | phone_mask << 5, others_mask | phone_mask]
    ] == pytest.approx([9**3, 9**4, 9**5])


def test_linkage_matches_reregistrations_and_excludes_relatives(spark):
    # Names and phone numbers are randomly generated synthetic data.
    rng = random.Random(3)
    names = ["".join(rng.choices("ABCDEFGHIKLMNOPRSTU", k=6)) for _ in range(200)]

    def make_random_person():
        return {
            "first_name": rng.choice(names[:40]),
            "last_name": rng.choice(names),
            "birth_year": rng.randrange(1940, 2005),
            "full_phone_number": rng.choice([None, f"100{rng.randrange(10**7):07}"]),
            "res_street_address": f"{rng.randrange(10**6)} OAK ST  ",
        }

    existing_voters = [make_random_person() for _ in range(1500)]
    rows = [
        make_voter(f"E{n}", 1, **person) for n, person in enumerate(existing_voters)
    ]
    rows += [make_voter(f"S{n}", 2, **make_random_person()) for n in range(500)]
    for n, person in enumerate(existing_voters[:120]):
        address_change = (
            {"res_street_address": make_random_person()["res_street_address"]}
            if n % 3
            else {}
        )
        name_typo = (
            {"first_name": person["first_name"][1:].lower()} if n % 4 == 0 else {}
        )
        rows.append(make_voter(f"R{n}", 2, **person | address_change | name_typo))
        rows.append(
            make_voter(
                f"F{n}", 2, **existing_voters[-n - 1] | {"first_name": "RELATIVE"}
            )
        )
    rows += [
        make_voter(None, 2, **existing_voters[0]),
        make_voter("nameless", 2),
        rows[0],
    ]
    rows.append(
        make_voter("lost name", 2, **existing_voters[200] | {"first_name": None})
    )
    rows.append(
        make_voter("new name", 2, **existing_voters[201] | {"first_name": "RENAMED"})
    )
    history = create_history_df(spark, rows)

    matches = link_reregistrations(history, Calendar.of(history)).matches.collect()
    assert len({row.ncid for row in matches}) == len(matches)
    assert all(0 < row.score * row.candidates <= 1 for row in matches)
    predicted_links = {
        (row.ncid, row.earlier_ncid) for row in matches if row.score > 0.5
    }
    expected_links = {(f"R{n}", f"E{n}") for n in range(120)}
    assert len(predicted_links & expected_links) >= 0.95 * max(
        len(predicted_links), len(expected_links)
    )
    matches_by_ncid = {row.ncid: row for row in matches}
    assert (
        matches_by_ncid["lost name"].earlier_ncid,
        matches_by_ncid["new name"].earlier_ncid,
    ) == ("E200", "E201")
    assert matches_by_ncid["lost name"].score > matches_by_ncid["new name"].score
