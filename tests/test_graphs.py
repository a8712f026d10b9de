import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rollbook.core.rows import create_literal_df
from rollbook.core.scratch import materialize
from rollbook.graphs.communities import communities
from rollbook.graphs.components import connected_components
from rollbook.operators.duplicates import cluster_duplicates, find_duplicate_pairs
from rollbook.queries.definitions import SNAPSHOT_CTES
from rollbook.queries.movement import migration_regions
from tests.support import (
    to_multiset,
    create_history_df,
    get_physical_plan,
    run_sql,
    collect_tuples,
    make_voter,
)

MOVES_SQL = f"""
    WITH {SNAPSHOT_CTES},
    places AS (
        SELECT *, row(county_id, precinct_abbrv) AS place FROM eligible WHERE county_id IS NOT NULL
    )
    SELECT least(o.place, n.place), greatest(o.place, n.place), count(DISTINCT n.ncid)
    FROM places n JOIN pairs p USING (snapshot_date)
    JOIN places o ON o.snapshot_date = p.previous_date AND o.ncid = n.ncid AND o.place <> n.place
    GROUP BY ALL
"""


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_is_local_optimum(edges, strengths, regions):
    node_region_weights = defaultdict(Counter)
    for a, b, weight in edges:
        node_region_weights[a][regions[b]] += weight
        node_region_weights[b][regions[a]] += weight
    assert strengths == {
        node: weights.total() for node, weights in node_region_weights.items()
    }

    components = find_connected_components(
        regions, [(a, b) for a, b, _ in edges if regions[a] == regions[b]]
    )
    assert len(set(map(frozenset, components.values()))) == len(set(regions.values()))

    total = sum(strengths.values())
    volumes = Counter()
    region_weights = defaultdict(Counter)
    for node, region in regions.items():
        volumes[region] += strengths[node]
        region_weights[region] += node_region_weights[node]
    for x, y in combinations(volumes, 2):
        assert (
            2 * (region_weights[x][y] - volumes[x] * volumes[y] / total) / total <= 1e-6
        )
    for node, source in regions.items():
        for target in volumes.keys() - {source}:
            penalty = (
                strengths[node]
                * (volumes[target] - volumes[source] + strengths[node])
                / total
            )
            assert (
                2
                * (
                    node_region_weights[node][target]
                    - node_region_weights[node][source]
                    - penalty
                )
                / total
                <= 1e-6
            )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1999, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_literal_df(spark, [*edges, (5000, 5000), (5001, None)], "a int, b int")
    )
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        collect_tuples(actual_df, "node", "least", "size")
    ) == to_multiset(expected)


def create_same_name_history(spark, count):
    rows = [
        make_voter(
            f"V{n:05}",
            first_name=["ANN", "ANNA", "HANNA"][n % 3],
            last_name="X",
            birth_year=1900,
        )
        for n in range(count)
    ]
    return create_history_df(spark, rows)


def test_finds_all_duplicate_pairs_across_tiles(spark):
    pairs_df = find_duplicate_pairs(create_same_name_history(spark, 60), tile_ids=3)
    assert sorted(collect_tuples(pairs_df.groupBy("name_distance").count())) == [
        (0, 3 * 190),
        (1, 2 * 400),
    ]


def test_clusters_large_same_name_group_without_enumerating_pairs(spark):
    clusters_df = cluster_duplicates(create_same_name_history(spark, 30_000))
    assert collect_tuples(clusters_df.groupBy("person_id", "cluster_size").count()) == [
        ("V00000", 30_000, 30_000)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_migration_regions_have_locally_optimal_modularity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = migration_regions(spark, data_dir).collect()
    strengths = {row[:2]: row.strength for row in rows}
    assert_is_local_optimum(
        run_sql(data_dir, MOVES_SQL)[1],
        strengths,
        {row[:2]: row.region_id for row in rows},
    )


def test_recovers_planted_communities(spark):
    rng = random.Random(2)
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(range(45), 2)
        if rng.random() < (0.6 if a % 3 == b % 3 else 0.03)
    ]
    rows = communities(
        create_literal_df(spark, edges, "a int, b int, weight long")
    ).collect()
    regions = {row.name: row.region for row in rows}
    assert_is_local_optimum(edges, {row.name: row.strength for row in rows}, regions)
    label_pairs = {(node % 3, region) for node, region in regions.items()}
    assert len(label_pairs) == len(set(regions.values())) == 3


def test_community_detection_converges_on_ties_and_stays_distributed(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "rollbook.graphs.communities.materialize", record_plan_and_materialize
    )
    ring = [(n, (n + 1) % 12, 1) for n in range(12)]
    star = [(20, n, 1) for n in range(21, 30)]
    edges = [*ring, *star, (40, 41, 1)]
    rows = communities(
        create_literal_df(spark, edges, "a int, b int, weight long")
    ).collect()
    strengths, regions = (
        {row.name: row[column] for row in rows} for column in ("strength", "region")
    )
    assert_is_local_optimum(edges, strengths, regions)
    search_plans = [plan for plan in plans if "region" in plan]
    assert search_plans and not re.search(
        "SinglePartition|Pandas|Arrow|Limit", "".join(search_plans)
    )
