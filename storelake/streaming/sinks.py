"""Sinks that write streams to tables.

Without an ``interval``, the query processes all available data and the call blocks until it ends.
With one, such as ``"1 minute"``, the query keeps running and the call returns immediately. Spark
replays the last micro-batch after a restart, so every sink here is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storelake.runtime import ScratchDir
from storelake.tables.loads import Load, append_load, create_load_table
from storelake.tables.merges import upsert
from storelake.tables.owners import get_owner, set_owner
from storelake.tables.table import Table

BatchHandler = Callable[[DataFrame, Load], object]

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class UntrackedRowsError(RuntimeError):
    """Raised when a stream would overwrite totals that are not tracked in its state."""


def append_stream(
    df: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = None,
    filter_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Append a stream to a table exactly once, applying ``filter_batch`` to each micro-batch."""

    def append_batch(batch: DataFrame, load: Load) -> None:
        if not append_load(table, filter_batch(batch), load):
            # A replayed batch must still be computed, or its state would not be committed.
            batch.write.format("noop").mode("append").save()

    create_load_table(table, df.schema)
    return _start_query(df, checkpoint, append_batch, "append", interval)


def upsert_stream(
    df: DataFrame,
    table: Table,
    checkpoint: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups that change.

    The aggregate covers only data this stream has processed. If the table holds rows from a batch
    job or a stream with another checkpoint, this raises ``UntrackedRowsError`` and writes nothing.
    """

    def upsert_batch(batch: DataFrame, load: Load) -> None:
        if get_owner(table) != load.source:
            if table.recover().has_rows():
                raise UntrackedRowsError(
                    f"{table} holds rows that this stream did not write"
                )
            set_owner(table, load.source)
        upsert(table, batch, keys, partition_by)

    table.recover().create(df.schema, partition_by)
    if get_owner(table) is None and table.has_rows():
        raise UntrackedRowsError(
            f"{table} was written by a batch job; use catch-up to revise it"
        )
    return process_stream(df, checkpoint, upsert_batch, interval)


def process_stream(
    df: DataFrame, checkpoint: str, handler: BatchHandler, interval: str | None = None
) -> StreamingQuery:
    """Call ``handler`` with the new or changed rows of each micro-batch.

    The batch is materialized first, so ``handler`` can read it several times and its joins can use
    adaptive query execution, which Spark disables in stateful streams.
    """

    def materialize_and_handle(batch: DataFrame, load: Load) -> None:
        with ScratchDir(df.sparkSession) as scratch:
            handler(scratch.save(batch), load)

    return _start_query(df, checkpoint, materialize_and_handle, "update", interval)


def _start_query(
    df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    spark = df.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID and the batch ID sequence both persist for the lifetime of the checkpoint.
        handler(
            batch,
            Load(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode).foreachBatch(on_batch).trigger(**trigger)
    )
    with _apply_state_defaults(spark):
        query = writer.start(checkpointLocation=checkpoint)
    if not interval:
        query.awaitTermination()
    return query


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
