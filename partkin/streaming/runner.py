"""Read an inbox directory as a stream and write micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from partkin.session import is_local_mode
from partkin.sources.results import Report
from partkin.sources.store import LoadTransaction, SnapshotStore

# Defaults for settings the session leaves unset. Keep state in RocksDB instead of on the heap, use
# changelog checkpointing, and skip row counting on every write. No-data micro-batches are disabled
# because they would only evict state, which no output here depends on.
_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_SECONDS = 10


def read_inbox(
    spark: SparkSession, inbox: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox``, reading each once, oldest first.

    ``batch_bytes`` limits the input size of each micro-batch; 0 means no limit.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


def make_store_writer(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[LoadTransaction, DataFrame], Report | None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` on each micro-batch in a load transaction."""
    store = SnapshotStore(stream_df.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"batch-{batch_id}"
        if store.has_load(load_name):
            # Committed just before a shutdown. Spark must still run the batch to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.apply(load_name, lambda txn: process_batch(txn, batch_df))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{path}/_checkpoints/store")


def make_parquet_writer(stream_df: DataFrame, path: str, name: str) -> DataStreamWriter:
    """Build a writer that appends the stream as Parquet to the store's subdirectory ``name``."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{path}/{name}")
    return writer.option("checkpointLocation", f"{path}/_checkpoints/{name}")


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires ``update`` mode.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an
    aggregation combines them before the shuffle. A key is new if it has been seen with only one
    batch timestamp, which Spark keeps fixed when it replays a batch.
    """
    timestamped_df = stream_df.withColumn(
        "_batch_time", F.unix_micros(F.current_timestamp())
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*key_cols).agg(is_new).filter("_is_new").drop("_is_new")
    )


def run(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> Report:
    """Run the writers until the available input is processed or, with ``every``, until stopped.

    The report's ``last_batch`` is the ID of the first writer's last non-empty batch, or None if
    there was no new data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        with _streaming_defaults(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
    batch_ids = [
        progress.batchId
        for progress in queries[0].recentProgress
        if progress.numInputRows
    ]
    return {"last_batch": max(batch_ids, default=None)}


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any settings the session leaves unset.

    A query copies the session config when it starts, so the defaults can be reverted afterwards.
    """
    defaults = dict(_STREAMING_CONF)
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 is too many for a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
