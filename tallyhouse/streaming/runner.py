"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import temporary_settings

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's updated rows and batch ID.

    The checkpoint is stored under ``output_dir``, so restarting with the same directory resumes
    the query and may replay the last batch. With an ``interval`` such as '1 minute' the query runs
    until stopped; otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
