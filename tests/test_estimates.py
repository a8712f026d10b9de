"""Check that estimates and samples are within their documented error bounds of the exact results."""

import bisect
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import reverse

from rollbook.operators.fieldwork import sample_call_list, assign_turfs
from rollbook.operators.snapshots import build_current_roll
from rollbook.queries import estimates
from rollbook.queries.definitions import CURRENT_CTES, DOOR_ADDRESS, SNAPSHOT_CTES
from rollbook.queries.inputs import load_current
from tests.support import create_history_df, run_sql, collect_tuples, make_voter


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql, ctes=SNAPSHOT_CTES):
    """Run a query and return a dict of its last column, keyed by a tuple of the other columns."""
    return {row[:-1]: row[-1] for row in run_sql(data_dir, f"WITH {ctes} {sql}")[1]}


def test_approx_distinct_voters_within_tolerance(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """
        SELECT county_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
               count(DISTINCT ncid)
        FROM eligible WHERE ncid IS NOT NULL AND county_id IS NOT NULL
        GROUP BY CUBE (county_id, month)
        """,
    )
    actual = {
        row[:2]: row.voters
        for row in estimates.approx_distinct_voters(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_approx_snapshot_overlap_within_tolerance(spark, data_dir):
    snapshot_keys = query_exact_values(
        data_dir,
        """
        SELECT snapshot_date, list(row(ncid, county_id, precinct_abbrv))
        FROM eligible WHERE ncid IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL
        """,
    )
    key_sets = {date: set(rows) for (date,), rows in snapshot_keys.items()}
    expected = {
        (a, b): len(key_sets[a] & key_sets[b]) / len(key_sets[a] | key_sets[b])
        for a, b in combinations(sorted(key_sets), 2)
    }
    actual = {
        row[:2]: row.overlap
        for row in estimates.approx_snapshot_overlap(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=0.02)
    assert {actual[pair] for pair, overlap in expected.items() if overlap == 1} == {1}
    assert all(0 <= overlap <= 1 for overlap in actual.values())


def test_approx_tenure_quantiles_within_tolerance(spark, data_dir):
    sorted_tenures = query_exact_values(
        data_dir,
        """
        SELECT snapshot_date, county_id, list_sort(list(snapshot_date - registered))
        FROM (SELECT *, CAST(try_strptime(registr_dt, '%m/%d/%Y') AS DATE) AS registered
              FROM eligible)
        WHERE strftime(registered, '%m/%d/%Y') = registr_dt GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_tenure_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == sorted_tenures.keys()
    for key, (size, *quantiles) in actual.items():
        assert size == len(sorted_tenures[key])
        for probability, days in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect.bisect_left(sorted_tenures[key], days),
                bisect.bisect_right(sorted_tenures[key], days),
            )
            assert any(
                abs(rank + 1 - probability * size) <= 0.01 * size + 1 for rank in ranks
            )


def test_approx_crowded_addresses_within_tolerance(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""
        SELECT county_id, {DOOR_ADDRESS} AS address, count(*)
        FROM eligible WHERE county_id IS NOT NULL AND address <> '' GROUP BY ALL
        """,
    )
    total = sum(exact_counts.values())
    estimated_counts = {
        row[:2]: row.row_estimate
        for row in estimates.approx_crowded_addresses(spark, data_dir).collect()
    }
    heavy_hitters = {
        address for address, count in exact_counts.items() if count >= 0.001 * total
    }
    assert heavy_hitters and heavy_hitters <= estimated_counts.keys()
    for address, estimate in estimated_counts.items():
        assert exact_counts[address] >= 0.0005 * total
        assert abs(estimate - exact_counts[address]) <= 0.00025 * total


def test_call_sample_has_exact_size_and_is_unbiased_and_deterministic(spark, data_dir):
    millennial_flags = query_exact_values(
        data_dir,
        """
        SELECT county_id, party, ncid, bool_or(generation = 'millennial') IS TRUE FROM voters
        WHERE has_phone AND ncid IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL
        """,
        CURRENT_CTES,
    )
    stratum_sizes = Counter(voter_key[:2] for voter_key in millennial_flags)
    current_df = load_current(spark, data_dir)
    sample = sample_call_list(current_df).collect()

    sample_sizes = Counter(row[:2] for row in set(sample))
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert all(
        (row.stratum_size, row.weight)
        == (stratum_sizes[row[:2]], stratum_sizes[row[:2]] / sample_sizes[row[:2]])
        for row in sample
    )
    median_id = sorted(ncid for *_, ncid in millennial_flags)[
        len(millennial_flags) // 2
    ]
    for predicate in (millennial_flags.get, lambda voter_key: voter_key[2] < median_id):
        weighted_count = sum(row.weight for row in sample if predicate(row[:3]))
        assert abs(weighted_count - sum(map(predicate, millennial_flags))) / len(
            millennial_flags
        ) <= 2.5 / math.sqrt(len(sample))
    assert set(
        sample_call_list(current_df.repartition(3, reverse("ncid"))).collect()
    ) == set(sample)


def test_turf_sizes_are_balanced_with_largest_first(spark):
    sizes_by_precinct = {
        "a": [1],
        "b": [50],
        "c": [26, 25],
        "d": [35, 34, 34],
        "e": [39, 39, 39, 38],
    }
    rows = [
        make_voter("V", precinct=code, res_street_address=f"{house_number} OAK ST  ")
        for code, turf_sizes in sizes_by_precinct.items()
        for house_number in range(sum(turf_sizes))
    ]
    actual_df = (
        assign_turfs(build_current_roll(create_history_df(spark, rows)))
        .groupBy("precinct_abbrv", "turf")
        .count()
    )
    expected = [
        (code, turf, size)
        for code in sizes_by_precinct
        for turf, size in enumerate(sizes_by_precinct[code], start=1)
    ]
    assert sorted(collect_tuples(actual_df)) == expected
