"""Write a stream to keyed tables with exactly-once semantics.

Spark's checkpoint guarantees that a replayed micro-batch has the same batch id and rows, and keyed
tables skip batch ids they have already committed. A job can therefore be restarted at any point.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.storage import Location

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str], state_ttl: str | None
) -> DataFrame:
    """Keep the first row for each key. Without ``state_ttl``, state is retained indefinitely.

    With a TTL such as ``'30 days'``, a key expires that long after it was first read. This bounds
    the state size, but a duplicate arriving after expiry may be emitted again. The watermark uses
    processing time rather than event time, so no row is dropped as late. A checkpoint created
    without a TTL cannot be resumed with one, or vice versa.
    """
    if state_ttl is None:
        return stream_df.dropDuplicates(keys)
    timestamped_df = stream_df.withColumn("_read_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_read_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("_read_at")


def process_available(
    stream_df: DataFrame,
    job_dir: Location,
    write_batch: Callable[[DataFrame, int], None],
    has_state: bool = False,
) -> None:
    """Pass all data that has arrived since the last run to ``write_batch``, then return.

    State is stored in RocksDB rather than on the heap, unless the session configures a provider.
    """

    def materialize_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its state, so materialize it fully and exactly once, even
        # if it is a replay that the tables will skip.
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.foreachBatch(
            materialize_and_write_batch if has_state else write_batch
        )
        .option("checkpointLocation", (job_dir / "checkpoint").path)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store while a query starts and copies the session config."""
    with _query_start_lock:
        has_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is not None
        if not has_provider:
            spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            yield
        finally:
            if not has_provider:
                spark.conf.unset(STATE_STORE_PROVIDER_KEY)
