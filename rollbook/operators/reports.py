"""Lookups, daily change counts and demographic cross-tabs over the current and change tables.

Reports are statewide unless filtered by county or precinct. Both are partition columns, so these
filters benefit from partition pruning on a published table.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    get,
    grouping,
    lit,
    when,
)

from rollbook.core.rows import where_equal
from rollbook.functions.voters import (
    CODE_LISTS,
    DIMENSIONS,
    dimension_columns,
    ethnicity_label,
    race_label,
)
from rollbook.schema import CHANGE_FLAGS

PRECINCT_KEY = ("county_id", "precinct_id")


def _sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    return df.orderBy(*(asc_nulls_last(name) for name in columns))


def _filter_by_area(
    df: DataFrame, county_id: int | None, precinct_id: str | None = None
) -> DataFrame:
    """Rename `precinct_abbrv` to `precinct_id`, drop null counties and apply any area filters."""
    located_df = df.withColumnRenamed("precinct_abbrv", "precinct_id").dropna(
        subset="county_id"
    )
    return where_equal(located_df, county_id=county_id, precinct_id=precinct_id)


def _freq(weight: str | None) -> Column:
    return (count("*") if weight is None else F.sum(weight)).alias("freq")


def counties(current_df: DataFrame) -> DataFrame:
    """Return the distinct `county_id` and `county_name` pairs, sorted by name."""
    counties_df = current_df.select(
        "county_id", col("county_desc").alias("county_name")
    )
    return _sort_nulls_last(counties_df.distinct(), "county_name", "county_id")


def precincts(current_df: DataFrame, county_id: int | None = None) -> DataFrame:
    """Return the distinct precinct codes and descriptions, sorted."""
    columns = (*PRECINCT_KEY, "precinct_desc")
    return _sort_nulls_last(
        _filter_by_area(current_df, county_id).select(*columns).distinct(), *columns
    )


def parties(current_df: DataFrame) -> DataFrame:
    """Return the distinct party codes, sorted."""
    return _sort_nulls_last(current_df.select("party_cd").distinct(), "party_cd")


def _count_changes_by_day(
    changes_df: DataFrame, area_cols: Sequence[str], weight: str | None
) -> DataFrame:
    daily_df = changes_df.groupBy(*area_cols, col("delta_date").alias("delta_day")).agg(
        _freq(weight)
    )
    return _sort_nulls_last(daily_df, *area_cols, "delta_day")


def count_daily_county_changes(
    changes_df: DataFrame, county_id: int | None = None, *, weight: str | None = None
) -> DataFrame:
    """Count change rows per county and date, oldest first. Dates with no changes are omitted.

    For pre-aggregated input, `weight` names the column holding each row's number of changes.
    """
    return _count_changes_by_day(
        _filter_by_area(changes_df, county_id), ["county_id"], weight
    )


def count_daily_precinct_changes(
    changes_df: DataFrame,
    county_id: int | None = None,
    precinct_id: str | None = None,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Count change rows per precinct and date. See `count_daily_county_changes`."""
    return _count_changes_by_day(
        _filter_by_area(changes_df, county_id, precinct_id), PRECINCT_KEY, weight
    )


def change_summary(changes_df: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Count change rows per date, county and change type, sorted by those keys."""
    keys = ("delta_date", "county_id", *CHANGE_FLAGS)
    return _sort_nulls_last(changes_df.groupBy(*keys).agg(_freq(weight)), *keys)


def build_demographic_view(current_df: DataFrame) -> DataFrame:
    """Select the voter ID, precinct key and five dimensions, plus race and ethnicity labels."""
    return current_df.select(
        "ncid",
        "county_id",
        col("precinct_abbrv").alias("precinct_id"),
        *dimension_columns(),
        race_label().alias("race_label"),
        ethnicity_label().alias("ethnicity_label"),
    )


def _validate_dimensions(names: Sequence[str]) -> None:
    unknown = [name for name in names if name not in DIMENSIONS]
    if unknown:
        raise ValueError(
            f"Unknown dimensions {unknown}; choose from {list(DIMENSIONS)}"
        )


def filter_demographics(view_df: DataFrame, **filters: str | bool | None) -> DataFrame:
    """Apply equality filters to the dimensions of a `build_demographic_view` result.

    Only None disables a filter, so `has_phone=False` selects voters without a phone. A value
    outside a fixed code list raises ValueError; an unknown party simply matches no rows.
    """
    _validate_dimensions(list(filters))
    for name, codes in CODE_LISTS.items():
        if filters.get(name) not in (None, *codes):
            raise ValueError(
                f"Unknown {name} {filters[name]!r}; choose from {list(codes)}"
            )
    return where_equal(view_df, **filters)


def build_cross_tab(
    current_df: DataFrame,
    county_id: int | None = None,
    precinct_id: str | None = None,
    by: Sequence[str] | None = None,
    **filters: str | bool | None,
) -> DataFrame:
    """Count voters matching the filters, grouped and sorted by precinct and the `by` dimensions.

    `by` defaults to all five dimensions. Nulls form their own group.
    """
    by = list(dict.fromkeys(by or DIMENSIONS))
    _validate_dimensions(by)
    view_df = _filter_by_area(
        build_demographic_view(current_df), county_id, precinct_id
    )
    counts_df = (
        filter_demographics(view_df, **filters)
        .groupBy(*PRECINCT_KEY, *by)
        .agg(_freq(None))
    )
    return _sort_nulls_last(
        counts_df.select(*PRECINCT_KEY, "freq", *by), *PRECINCT_KEY, *by
    )


def aggregate_demographic_cells(current_df: DataFrame) -> DataFrame:
    """Count rows by precinct and all five dimensions. Any cross-tab can be rolled up from these."""
    return (
        build_demographic_view(current_df)
        .groupBy(*PRECINCT_KEY, *DIMENSIONS)
        .agg(_freq(None))
    )


def demographic_cube(current_df: DataFrame) -> DataFrame:
    """Count rows by every subset of the dimensions at precinct, county and state level.

    `area_level` and `grouped_by` identify each row's grouping set, which distinguishes a null in
    the data from a rolled-up column. Only the pre-aggregated cells are expanded per grouping set,
    never the voter rows.
    """
    area_groupings = (PRECINCT_KEY, PRECINCT_KEY[:1], ())
    rollup_depth = grouping("county_id") + grouping("precinct_id")
    area_level = get(lit(["precinct", "county", "state"]), rollup_depth)
    cells_df = (
        aggregate_demographic_cells(current_df)
        .groupingSets(
            [[*cols, *DIMENSIONS] for cols in area_groupings],
            *PRECINCT_KEY,
            *DIMENSIONS,
        )
        .agg(area_level.alias("area_level"), _freq("freq"))
    )
    area_cols = ("area_level", *PRECINCT_KEY)
    subsets = (
        subset
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    )
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in DIMENSIONS)
    )
    return (
        cells_df.groupingSets(
            [[*area_cols, *subset] for subset in subsets], *area_cols, *DIMENSIONS
        )
        .agg(grouped_by.alias("grouped_by"), _freq("freq"))
        .select("area_level", "grouped_by", *PRECINCT_KEY, *DIMENSIONS, "freq")
    )
