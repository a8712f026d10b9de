"""Process a stream of cross-tab requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.core.scratch import materialize
from rollbook.operators.reports import aggregate_demographic_cells
from rollbook.operators.requests import compute_audience_sizes, check_stats_requests
from rollbook.sources.tables import Table
from rollbook.streaming.batches import for_each_batch, put_batch


def process_request_stream(
    requests: DataFrame, current_roll: DataFrame, results: Table
) -> DataStreamWriter:
    """Append each request's audience size to `results`, once per `request_id`.

    The roll is pre-aggregated into demographic cells, so batches never scan voter records. Spark's
    state store tracks the processed request IDs, including across restarts.
    """
    cells = materialize(aggregate_demographic_cells(current_roll))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Materialize the batch: it is used twice but must pass through the state store only once.
        # Read it back in the table's session, since the stream's would not split skewed join keys.
        put_batch(
            results,
            compute_audience_sizes(materialize(batch_df, results.spark), cells),
            batch_name,
        )

    return for_each_batch(check_stats_requests(requests), results.root, process_batch)
