"""Helpers for writing a stream to a stored table with exactly-once semantics.

Spark replays an interrupted micro-batch on restart. A `FolderTable` commits the batch number atomically
with the batch's rows, so it can skip a replayed batch. The stream's checkpoint is stored in the table's
directory so that the two are always moved or deleted together.
"""

import itertools
import time
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import Batch, FolderTable

POLL_INTERVAL_SECONDS = 0.05
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, state_partitions: int | None
) -> StreamingQuery:
    """Start a query, capping its state partitions through the shuffle partition setting that it copies at startup."""
    if state_partitions is None:
        return writer.start()
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF)
    conf.set(_SHUFFLE_PARTITIONS_CONF, min(state_partitions, int(original_partitions)))
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def run_stream(
    stream: DataFrame,
    table: FolderTable,
    write_batch: Callable[[DataFrame, Batch], object],
    max_batches: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Call `write_batch(batch_df, batch)` on all input that has arrived since the last run, then return.

    With `max_batches` the run stops early, and the next run resumes from there. For a streaming
    aggregation, a batch contains the updated groups. Every batch writes one file per state partition,
    so set `state_partitions` low when the state is small.
    """
    batch_counter = itertools.count(1)
    limit_reached = Event()
    stop_requested = Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        if table.has_batch(batch):
            # The table will skip this batch, but Spark only commits its state if the rows are computed.
            batch_df.write.format("noop").save(mode="append")
        write_batch(batch_df, batch)
        if next(batch_counter) == max_batches:
            # Block until the query is stopped so that it cannot start another batch.
            limit_reached.set()
            stop_requested.wait()
            while query.isActive:
                time.sleep(POLL_INTERVAL_SECONDS)

    writer = (
        stream.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    query = _start_query(
        stream,
        writer.option("checkpointLocation", f"{table.path}/checkpoint"),
        state_partitions,
    )
    try:
        while not (
            limit_reached.is_set() or query.awaitTermination(POLL_INTERVAL_SECONDS)
        ):
            continue
    finally:
        stop_requested.set()
        query.stop()


def merge_stream(
    stream: DataFrame, table: KeyedTable, state_partitions: int | None = None
) -> DataFrame:
    """Merge each micro-batch of a stream into `table` and return the updated table."""
    run_stream(stream, table.storage, table.merge, state_partitions=state_partitions)
    if not table.storage.exists():
        table.merge(create_empty_batch(stream))
    return table.read()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for creating a table before any input arrives."""
    return stream.sparkSession.createDataFrame([], stream.schema)
