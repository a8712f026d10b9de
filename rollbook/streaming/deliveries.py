"""Stage archives as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.dates import iso_date
from rollbook.plans.staging import Staging
from rollbook.streaming.batches import for_each_batch


def start_delivery_staging(deliveries: DataFrame, staging: Staging) -> DataStreamWriter:
    """Return a writer that stages a stream of `archive_id`, `folder_name` and `content`.

    Archives are deduplicated against the ledger rather than by batch ID, so an archive that is
    redelivered in a later batch is not staged twice either.
    """
    archives = deliveries.select(
        concat_ws("/", "folder_name", col("archive_id").cast("string")).alias("source"),
        iso_date("folder_name").alias("snapshot_date"),
        F.hex(xxhash64("content")).alias("stamp"),
        "content",
    )
    return for_each_batch(
        archives, staging.root, lambda batch_df, _: staging.stage(batch_df)
    )


def read_delivery_ledger(staging: Staging) -> DataFrame:
    """Return the staging outcome of each archive received by `start_delivery_staging`."""
    source_pattern = r"(?s)\A(.*)/([^/]+)\z"
    return staging.ledger().select(
        regexp_extract("source", source_pattern, 2).cast("long").alias("archive_id"),
        regexp_extract("source", source_pattern, 1).alias("folder_name"),
        "outcome",
        "reason",
        "staged_rows",
        "eligible_rows",
    )
