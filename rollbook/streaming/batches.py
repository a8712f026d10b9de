"""Shared micro-batch helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.core.scratch import scratch_scope
from rollbook.sources.tables import CommitMetadata, Table

# Number of batches compacted into one part, to limit a table's directory and file counts.
BATCHES_PER_PART = 100

_BATCH_PREFIX = "batch-"


def for_each_batch(
    stream_df: DataFrame, root: str, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and a batch name that is stable across replays."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"{_BATCH_PREFIX}{batch_id}")

    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/_stream")
    return writer.foreachBatch(process_and_clean_up)


def put_batch(
    table: Table, df: DataFrame, batch_name: str, notes: CommitMetadata | None = None
) -> None:
    """Write a batch with `Table.put`, periodically compacting earlier batches into one part.

    Only the current batch can be replayed, so it is the only one that must remain a separate part.
    """
    table.put(df, batch_name, notes)
    commit = table.completion()
    old_batches = [
        part
        for part in commit.parts
        if part.startswith(_BATCH_PREFIX) and part != batch_name
    ]
    if len(old_batches) >= BATCHES_PER_PART:
        compacted_df = table.read(old_batches).hint("rebalance", *table.partition_by)
        parts = {
            part: folder
            for part, folder in commit.parts.items()
            if part not in old_batches
        }
        parts[f"before-{batch_name}"] = table.write(compacted_df)
        table.complete(commit, compacted_df.schema, parts, commit.notes)
        table.discard_leftovers()


def run_available(writer: DataStreamWriter) -> None:
    """Process all available data and then stop, as a scheduled job would."""
    writer.trigger(availableNow=True).start().awaitTermination()
