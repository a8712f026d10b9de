"""Refresh voter roll tables and generate extracts and reports."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from rollbook.core import files
from rollbook.functions.voters import CODE_LISTS, DIMENSIONS
from rollbook.operators import extracts, reports
from rollbook.plans.compaction import compact_changes
from rollbook.plans.diff import diff_files
from rollbook.plans.exports import export_county_rolls
from rollbook.plans.packed_history import pack_history, restore_snapshot
from rollbook.plans.refresh import WorkFolder, refresh, refresh_restaged
from rollbook.queries.directory import discover_queries
from rollbook.session import build_session
from rollbook.sources.csv_files import write_csv
from rollbook.sources.tables import Table
from rollbook.sources.unpack import ZIPPED, ArchiveFormat

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Reports are printed as one JSON object per line."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        spark = build_session(arguments.master, dict(arguments.conf))
        if "out" in arguments and files.exists(spark, arguments.out):
            raise FileExistsError(f"{arguments.out} exists already")
        arguments.run(spark, arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Stage new downloads and refresh the change and current tables."""
    archive_format = ArchiveFormat(arguments.encoding, arguments.member)
    _print_record(
        refresh(
            spark,
            arguments.work_dir,
            archive_format,
            arguments.compact,
            arguments.typed,
        )
    )


def _run_refresh_restaged(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh the change and current tables from dated folders of zstd rolls, inferring types."""
    _print_record(refresh_restaged(spark, arguments.work_dir, arguments.compact))


def _run_pack(spark: SparkSession, arguments: Arguments) -> None:
    """Store the published snapshots losslessly as row-level deltas."""
    pack_history(WorkFolder(spark, arguments.work_dir).history(), arguments.out)


def _run_restore(spark: SparkSession, arguments: Arguments) -> None:
    """Restore the full snapshot for a date from a packed history and write it as Parquet."""
    restore_snapshot(Table(spark, arguments.packed), arguments.date).write.parquet(
        arguments.out
    )


def _list_rejected_archives(spark: SparkSession, arguments: Arguments) -> None:
    """List the archives that could not be staged, with their rejection reasons."""
    ledger_df = WorkFolder(spark, arguments.work_dir).staging.ledger()
    _print_rows(
        ledger_df.where("outcome = 'rejected'")
        .select("source", "reason")
        .orderBy("source")
    )


def _list_unused_folders(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders left by superseded or aborted writes, for a retention job."""
    work_folder = WorkFolder(spark, arguments.work_dir)
    for table in (
        work_folder.staging.rows,
        work_folder.staging.entries,
        work_folder.changes,
        work_folder.current,
    ):
        for folder in table.unused_folders():
            print(folder)


def _run_diff(spark: SparkSession, arguments: Arguments) -> None:
    """Compare two raw rolls, and write the new and moved voters as CSV."""
    paths = (arguments.old, arguments.new, arguments.out)
    _print_record(diff_files(spark, *paths, by_header=arguments.by_header))


def _run_extract(spark: SparkSession, arguments: Arguments) -> None:
    """Write an area's current voters as CSV or, with --date, its changes for that date."""
    work_folder = WorkFolder(spark, arguments.work_dir)
    if arguments.date:
        source_df = work_folder.changes.read(
            [str(arguments.date)], county_id=arguments.county
        )
    else:
        source_df = work_folder.current.read(county_id=arguments.county)
    extract_df = extracts.extract(
        source_df,
        arguments.county,
        arguments.precinct,
        arguments.columns,
        arguments.date,
    )
    # Rebalance so that a small extract is written as a single file.
    write_csv(extract_df.hint("rebalance"), arguments.out)


def _run_export(spark: SparkSession, arguments: Arguments) -> None:
    """Export the full current roll as CSV, with one folder per county."""
    export_county_rolls(_read_current_table(spark, arguments), arguments.out)


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the change table into a few files per date. Later refreshes keep this layout."""
    changes = WorkFolder(spark, arguments.work_dir).changes
    _print_rows(compact_changes(changes, changes.root).orderBy("delta_date"))


def _list_counties(spark: SparkSession, arguments: Arguments) -> None:
    """List the counties."""
    _print_rows(reports.counties(_read_current_table(spark, arguments)))


def _list_precincts(spark: SparkSession, arguments: Arguments) -> None:
    """List a county's precincts."""
    _print_rows(
        reports.precincts(_read_current_table(spark, arguments), arguments.county)
    )


def _list_parties(spark: SparkSession, arguments: Arguments) -> None:
    """List the party codes."""
    _print_rows(reports.parties(_read_current_table(spark, arguments)))


def _show_change_counts(spark: SparkSession, arguments: Arguments) -> None:
    """Count a county's or a precinct's changes by date."""
    changes_df = WorkFolder(spark, arguments.work_dir).changes.read(
        county_id=arguments.county
    )
    if arguments.precinct:
        _print_rows(
            reports.count_daily_precinct_changes(
                changes_df, arguments.county, arguments.precinct
            )
        )
    else:
        _print_rows(reports.count_daily_county_changes(changes_df, arguments.county))


def _show_stats(spark: SparkSession, arguments: Arguments) -> None:
    """Count a precinct's voters by demographic dimensions."""
    filters = {name: getattr(arguments, name) for name in DIMENSIONS}
    area = (arguments.county, arguments.precinct)
    _print_rows(
        reports.build_cross_tab(
            _read_current_table(spark, arguments), *area, arguments.by, **filters
        )
    )


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query over a folder of input tables, and write its result as Parquet."""
    queries = discover_queries()
    if arguments.name not in queries:
        raise ValueError(
            f"Unknown query {arguments.name!r}; choose from {sorted(queries)}"
        )
    query = queries[arguments.name]
    options = {"keep_in": arguments.keep_in} if arguments.keep_in else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(f"{arguments.name} has nothing to keep besides its result")
    query(spark, arguments.data_dir, **options).write.parquet(arguments.out)


def _read_current_table(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the current table, filtered by county if the command specifies one."""
    table = WorkFolder(spark, arguments.work_dir).current
    return (
        table.read(county_id=arguments.county)
        if "county" in arguments
        else table.read()
    )


def _print_record(record: object) -> None:
    print(json.dumps(dataclasses.asdict(record), default=str))


def _print_rows(df: DataFrame) -> None:
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, "work_dir")
    restaged_parser = add_command("refresh-restaged", _run_refresh_restaged, "work_dir")
    add_command("rejected", _list_rejected_archives, "work_dir")
    add_command("unused", _list_unused_folders, "work_dir")
    add_command("pack", _run_pack, "work_dir", "out")
    restore_parser = add_command("restore", _run_restore, "packed", "out")
    diff_parser = add_command("diff", _run_diff, "old", "new", "out")
    extract_parser = add_command("extract", _run_extract, "work_dir", "out")
    add_command("export", _run_export, "work_dir", "out")
    add_command("compact", _run_compact, "work_dir")
    add_command("counties", _list_counties, "work_dir")
    precincts_parser = add_command("precincts", _list_precincts, "work_dir")
    add_command("parties", _list_parties, "work_dir")
    change_days_parser = add_command("change-days", _show_change_counts, "work_dir")
    stats_parser = add_command("stats", _show_stats, "work_dir")
    query_parser = add_command("query", _run_query, "name", "data_dir", "out")

    refresh_parser.add_argument(
        "--member", default=ZIPPED.member, help="the roll's name in each ZIP"
    )
    refresh_parser.add_argument(
        "--encoding", default=ZIPPED.encoding, help="the roll's encoding"
    )
    refresh_parser.add_argument(
        "--typed", action="store_true", help="infer further columns' types"
    )
    for subparser in (refresh_parser, restaged_parser):
        subparser.add_argument(
            "--compact", action="store_true", help="no folder for each precinct"
        )
    diff_parser.add_argument(
        "--by-header", action="store_true", help="zstd files of any layouts"
    )
    query_parser.add_argument(
        "--keep-in", metavar="DIR", help="a folder for its model or quarantine"
    )
    for subparser in (
        extract_parser,
        precincts_parser,
        change_days_parser,
        stats_parser,
    ):
        subparser.add_argument("--county", type=int, required=True)
    for subparser in (extract_parser, change_days_parser, stats_parser):
        subparser.add_argument("--precinct", required=subparser is stats_parser)
    for subparser in (extract_parser, restore_parser):
        subparser.add_argument(
            "--date",
            type=datetime.date.fromisoformat,
            metavar="YYYY-MM-DD",
            required=subparser is restore_parser,
        )
    extract_parser.add_argument("--columns", nargs="+")
    stats_parser.add_argument("--by", nargs="+", choices=DIMENSIONS)
    stats_parser.add_argument("--party")
    stats_parser.add_argument("--has-phone", action=argparse.BooleanOptionalAction)
    for name, codes in CODE_LISTS.items():
        stats_parser.add_argument(f"--{name}", choices=codes)
    return parser
