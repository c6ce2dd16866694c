"""Helpers for starting streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from typetrail.session import checkpoint, overridden
from typetrail.sources.journal import Batch
from typetrail.sources.lake import Lake

# State never expires without a watermark, so store it on disk. Existing SparkSession settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of appends to a day partition that triggers compaction, for tables a stream both appends to and reads.
COMPACT_AFTER = 32

BatchHandler = Callable[[DataFrame, Batch], object]


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint in the lake.

    ``every`` is the trigger interval, such as '5 minutes'. If it is None, the stream processes all available
    data and stops. After a failure, the last micro-batch is replayed to ``handler`` with the same ``Batch``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the handlers rely on it to mitigate skew.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, Batch(name, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with overridden(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_STORE_CONFIG.items()},
    ):
        return writer.start(checkpointLocation=lake.state_folder(name))


def start_stateful_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Run ``start_stream`` on the output of a streaming aggregation or deduplication.

    State is committed as a side effect of evaluating a micro-batch, so each one should be fully evaluated exactly
    once. Checkpointing it first ensures this, even if ``handler`` reads it repeatedly or an executor is lost.
    """
    return start_stream(
        lake,
        name,
        stream_df,
        lambda batch_df, batch: handler(checkpoint(batch_df), batch),
        every,
        output_mode,
    )
