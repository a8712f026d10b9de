"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place is not atomic: an interrupted job leaves a table that looks complete.
Each write therefore goes to its own directory, and a small commit file, created last, lists the
directories that now make up the table::

    ROOT/write_id=.../county_id=1/precinct_abbrv=01/part-....parquet
    ROOT/_completed/00000001.json

Only directories in the latest commit belong to the table. `discard_leftovers` cleans up the current
run. Orphans from earlier runs are never deleted; `unused_folders` lists them for a retention job.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.core import files
from rollbook.core.ordering import range_partition_and_sort
from rollbook.core.rows import create_literal_df, where_equal
from rollbook.functions.columns import any_of, column, is_true
from rollbook.functions.paths import (
    SURROGATE_PREFIX,
    safe_partition_value,
    needs_surrogate,
)

# The "w" prevents Spark from inferring a numeric type for the write ID.
_WRITE_PREFIX = "write_id=w"

# Metadata for a commit, or a function that computes it from the newly written directory.
CommitMetadata = Mapping | Callable[[str], Mapping]


@dataclass(frozen=True)
class Commit:
    """The commit record of a completed write.

    `parts` maps the name of each part of the table, such as a date or a batch, to its directory.
    `notes` holds job metadata about the table's inputs. `fields` is the serialized schema.
    """

    version: int = 0
    fields: list[dict[str, Any]] = field(default_factory=list)
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson({"fields": self.fields})


@dataclass(frozen=True)
class Table:
    """A table under `root` that supports one writer at a time and any number of readers.

    With `sort_by`, the rows of each partition are stored in that order, nulls last. A large
    partition is written by several tasks, and its file names follow the sort order.
    """

    spark: SparkSession
    root: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compression: str = "snappy"

    def completion(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been committed."""
        latest_path = files.last_glob_match(
            self.spark, f"{self.root}/_completed/*.json"
        )
        if latest_path is None:
            return Commit()
        return Commit(**json.loads(files.read_text(self.spark, latest_path)))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.completion().version > 0

    def read(self, parts: Iterable[str] | None = None, **filters: int) -> DataFrame:
        """Read the table, optionally restricted to `parts` and by integer equality `filters`.

        Spark lists all directories before pruning partitions. Filtering here avoids that listing
        when the filter is on the parts or on the partition column directly below them.
        """
        commit = self._published()
        committed_table = Table(self.spark, self.root, tuple(commit.partition_by))
        names = (
            commit.parts.keys() if parts is None else commit.parts.keys() & set(parts)
        )
        folders = (
            committed_table._narrowed(commit.parts[name], filters)
            for name in sorted(names)
        )
        df = committed_table.scan(filter(None, folders), commit.schema)
        return where_equal(df, **filters)

    def read_named_by(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that match a row of `keys_df`, without listing files in the others.

        Matches on the leading partition columns, stopping at a string column or one `keys_df` lacks.
        Keys are joined to existing directories level by level, so only matches are collected.
        """
        commit = self._published()
        committed_table = Table(self.spark, self.root, tuple(commit.partition_by))
        key_cols = set(keys_df.columns) - set(
            committed_table._text_partitions(commit.schema)
        )
        folders, segments = sorted(commit.parts.values()), []
        for level, name in enumerate(
            takewhile(key_cols.__contains__, commit.partition_by)
        ):
            segments.append(concat(lit(f"{name}="), column(name).cast("string")))
            paths = [
                (path, path.partition("/")[2])
                for folder in folders
                for path in (
                    [folder] if folder.count("/") > level else self._below(folder, name)
                )
            ]
            paths_df = create_literal_df(
                self.spark, paths, "folder string, path string"
            )
            matches = keys_df.select(concat_ws("/", *segments).alias("path")).join(
                paths_df, "path"
            )
            folders = sorted(
                folder for (folder,) in matches.select("folder").distinct().collect()
            )
        return committed_table.scan(folders, commit.schema)

    def replace(
        self, df: DataFrame, part: str = "all", notes: Mapping | None = None
    ) -> None:
        """Overwrite the whole table with `df`."""
        commit = self.completion()
        self.complete(commit, df.schema, {part: self.write(df)}, notes)

    def put(
        self, df: DataFrame, part: str, notes: CommitMetadata | None = None
    ) -> None:
        """Add `df` as a part, replacing any part with that name so that the write is idempotent."""
        commit = self.completion()
        folder = self.write(df)
        notes = notes(folder) if callable(notes) else notes
        self.complete(commit, df.schema, {**commit.parts, part: folder}, notes)

    def put_partitions(
        self, df: DataFrame, keep_parts: Iterable[str], notes: Mapping
    ) -> None:
        """Commit one part per top-level partition of `df`, dropping others not in `keep_parts`."""
        commit = self.completion()
        retained = {
            name: commit.parts[name] for name in keep_parts if name in commit.parts
        }
        self.complete(
            commit, df.schema, retained | self.partitions_of(self.write(df)), notes
        )

    def write(self, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted directory and return its name."""
        for name in self._text_partitions(df.schema):
            original_value = when(needs_surrogate(name), column(name))
            df = df.withColumns(
                {f"_exact_{name}": original_value, name: safe_partition_value(name)}
            )
        if self.sort_by:
            df = range_partition_and_sort(df, self.partition_by, self.sort_by)
        folder = self.new_folder()
        # Parquet pages have their own checksums, which `scan` verifies.
        writer = df.write.options(**files.no_checksum_options(self.spark))
        writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{folder}", compression=self.compression)
        return folder

    def new_folder(self) -> str:
        """Return the name of a new write directory owned by this run."""
        return files.new_folder(self.root, _WRITE_PREFIX).removeprefix(f"{self.root}/")

    def partitions_of(self, folder: str) -> dict[str, str]:
        """Return the top-level partition directories of a write, keyed by partition value."""
        partitions = self._below(folder, self.partition_by[0])
        return {partition.rpartition("=")[2]: partition for partition in partitions}

    def scan(
        self, folders: Iterable[str], schema: StructType, *extra_cols: str
    ) -> DataFrame:
        """Read table directories with an explicit schema, so '01' and '1' stay distinct.

        Partitions with surrogate names are scanned separately, restoring the original values from
        their files, so filters on a partition column can still prune all other partitions.
        """
        string_cols = self._text_partitions(schema)
        read_schema = StructType(
            [*schema, *(StructField(f"_exact_{n}", StringType()) for n in string_cols)]
        )
        options = {
            "basePath": self.root,
            "parquet.page.verify-checksum.enabled": "true",
        }
        paths = [f"{self.root}/{folder}" for folder in folders]
        df = self.spark.read.schema(read_schema).options(**options).parquet(*paths)
        output_cols = [*map(column, schema.names), *extra_cols]
        if not string_cols:
            return df.select(*output_cols)
        has_surrogate = is_true(
            any_of(column(name).startswith(SURROGATE_PREFIX) for name in string_cols)
        )
        original_values = {
            name: coalesce(f"_exact_{name}", name) for name in string_cols
        }
        restored_df = df.where(has_surrogate).withColumns(original_values)
        return (
            df.where(~has_surrogate)
            .select(*output_cols)
            .union(restored_df.select(*output_cols))
        )

    def read_with_files(self) -> DataFrame:
        """Read the whole table with Spark's `_metadata` column for each row's file and position."""
        commit = self.completion()
        return self.scan(commit.parts.values(), commit.schema, "_metadata")

    def complete(
        self,
        parent: Commit,
        schema: StructType,
        parts: Mapping[str, str],
        notes: Mapping | None,
    ) -> None:
        """Commit the version after `parent`; fail if another writer has already committed it."""
        fields = schema.toNullable().jsonValue()["fields"]
        partition_by = list(self.partition_by)
        if set(parts.values()) & set(parent.parts.values()):
            if partition_by != parent.partition_by:
                raise ValueError(f"{self.root} is partitioned by {parent.partition_by}")
            existing_names = {entry["name"].lower() for entry in parent.fields}
            fields = parent.fields + [
                f for f in fields if f["name"].lower() not in existing_names
            ]
        commit = Commit(
            parent.version + 1, fields, dict(parts), dict(notes or {}), partition_by
        )
        path = f"{self.root}/_completed/{commit.version:08d}.json"
        files.create_text_file(self.spark, path, json.dumps(asdict(commit), indent=1))

    def unused_folders(self) -> list[str]:
        """List the directories orphaned by interrupted writes and replaced parts."""
        used = set(self.completion().parts.values())
        partly_used = {folder.split("/")[0] for folder in used} - used
        folders = []
        for name in files.list_folders(self.spark, self.root):
            if name.startswith(_WRITE_PREFIX):
                folders += (
                    self.partitions_of(name).values() if name in partly_used else [name]
                )
        return [f"{self.root}/{folder}" for folder in folders if folder not in used]

    def discard_leftovers(self) -> None:
        """Delete the `unused_folders` that were written in this run.

        This keeps a long-running job from filling up storage. A reader still scanning a version
        that the job has since replaced must reload the table.
        """
        for folder in self.unused_folders():
            files.remove_if_owned(self.spark, folder)

    def _published(self) -> Commit:
        commit = self.completion()
        if commit.version == 0:
            raise FileNotFoundError(f"No completed table at {self.root}")
        return commit

    def _below(self, folder: str, partition_col: str) -> list[str]:
        """List the partition directories for `partition_col` directly under `folder`."""
        subfolders = files.list_folders(self.spark, f"{self.root}/{folder}")
        return [
            f"{folder}/{name}"
            for name in subfolders
            if name.startswith(f"{partition_col}=")
        ]

    def _narrowed(self, folder: str, filters: Mapping[str, int]) -> str | None:
        """Return `folder`, or the subpartition that `filters` selects (None if it is missing)."""
        partition_col = next(iter(self.partition_by[folder.count("/") :]), None)
        if partition_col not in filters:
            return folder
        subfolder = f"{folder}/{partition_col}={filters[partition_col]:d}"
        return (
            subfolder if files.exists(self.spark, f"{self.root}/{subfolder}") else None
        )

    def _text_partitions(self, schema: StructType) -> list[str]:
        return [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]
