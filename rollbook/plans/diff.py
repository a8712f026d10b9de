"""Standalone diff of two raw voter rolls. Requires no staging or tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rollbook.core.scratch import materialize, scratch_scope
from rollbook.operators.changes import precinct_diff
from rollbook.sources.csv_files import LF, write_csv
from rollbook.sources.lenient import read_lenient
from rollbook.sources.strict import read_by_header

_COMPARISON_COLUMNS = ("ncid", "precinct_abbrv")


@dataclass(frozen=True)
class DiffCounts:
    """Control totals: the number of well-formed rows in each roll and of rows written."""

    old_rows: int
    new_rows: int
    changed_rows: int


def diff_files(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    out_path: str,
    by_header: bool = False,
) -> DiffCounts:
    """Write a CSV of the active voters in the new roll who were added or changed precinct.

    Each roll is a TSV file with a header, or a directory of them. With `by_header`, it is a
    directory of zstd files, each with its own schema. Only the ID and precinct columns are
    required, plus status in the new roll. Malformed lines are skipped. Each roll is parsed once,
    and the old roll is pruned to the two comparison columns.
    """
    read_roll = read_by_header if by_header else read_lenient
    with scratch_scope(spark):
        old_df = materialize(
            read_roll(spark, old_path, _COMPARISON_COLUMNS).select(*_COMPARISON_COLUMNS)
        )
        new_df = materialize(
            read_roll(spark, new_path, (*_COMPARISON_COLUMNS, "status_cd"))
        )
        # Rebalance so that a small result is written as a single file.
        changed_df = materialize(precinct_diff(new_df, old_df).hint("rebalance"))
        write_csv(changed_df, out_path, line_end=LF)
        return DiffCounts(old_df.count(), new_df.count(), changed_df.count())
