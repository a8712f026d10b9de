"""Tests that categorical and non-categorical columns are profiled consistently in any combination."""

import pytest

from rollbook.core.rows import create_literal_df
from rollbook.operators.quality import profile_columns
from tests.support import to_multiset, day, create_history_df


@pytest.mark.parametrize(
    "names", [["party_cd"], ["ncid"], ["ncid", "party_cd", "ward.no", "zip_code"]]
)
def test_nulls_blanks_and_duplicates_are_profiled_consistently(spark, names):
    values = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (1, "É’ "),
        (1, "  "),
        (1, None),
        (2, None),
        (2, None),
    ]
    rows = [(day(date), *[value] * len(names)) for date, value in values]
    schema = ", ".join(["snapshot_date date", *(f"`{name}` string" for name in names)])
    metrics_by_date = {day(1): (6, 1, 1, 4, 3), day(2): (2, 2, 0, 0, None)}
    expected = [
        (date, name, *metrics_by_date[date])
        for date in metrics_by_date
        for name in names
    ]
    assert to_multiset(
        profile_columns(create_literal_df(spark, rows, schema)).collect()
    ) == to_multiset(expected)


def test_empty_history_has_no_profiles(spark):
    assert profile_columns(create_history_df(spark, [])).collect() == []
