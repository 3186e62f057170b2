"""Streaming sinks: append-only output with a quarantine partition, and snapshot tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vectormill import storage
from vectormill.frames import persisted, session_settings, task_slots
from vectormill.sources.journal import JournaledTable

# Duplicates can arrive arbitrarily late, so message ids cannot be evicted by a watermark. RocksDB
# keeps that state on disk instead of on the heap, and checkpoints it incrementally.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query with readers for its committed output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]
    quarantined: Callable[[], DataFrame] | None = None

    def finish(self) -> StreamingJob:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()
        return self


def append_or_quarantine(
    stream_df: DataFrame, folder: str, interval: str | None
) -> StreamingJob:
    """Append rows to `folder/rows`, routing those with a `reason` to the `verdict=quarantined`
    partition and the rest to `verdict=accepted`.

    Both partitions share one file sink, so each micro-batch is read once and committed atomically.
    """
    output_df = _with_verdict(stream_df)
    writer = output_df.writeStream.format("parquet").partitionBy("verdict")
    return _start_append_job(
        output_df, writer.option("path", f"{folder}/rows"), folder, interval
    )


def transform_and_append(
    stream_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingJob:
    """Like `append_or_quarantine`, but apply `transform_fn` to each batch as a static DataFrame.

    Each micro-batch is written atomically to its own folder, so replays are idempotent.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_parquet(path: str) -> None:
            _with_verdict(transform_fn(batch_df)).write.parquet(
                path, partitionBy="verdict"
            )

        with persisted(batch_df):
            # Replayed batches must still be consumed so that Spark commits their state.
            if batch_df.count():
                storage.write_if_absent(
                    spark, f"{folder}/rows/batch={batch_id}", write_parquet
                )

    storage.make_folder(spark, f"{folder}/rows")
    empty_output_df = _with_verdict(
        transform_fn(spark.createDataFrame([], stream_df.schema).limit(0))
    )
    return _start_append_job(
        empty_output_df,
        stream_df.writeStream.foreachBatch(write_batch),
        folder,
        interval,
    )


def publish_snapshot(
    aggregated_df: DataFrame,
    table: JournaledTable,
    interval: str | None,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    """Overwrite `table` with the complete result of a small streaming aggregate after each batch."""
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(transform_fn(batch_df))
    )
    return StreamingJob(start(table.spark, writer, table.folder, interval), table.read)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query, applying defaults for settings not configured on the session."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    defaults = dict(STATE_STORE_DEFAULTS)
    if storage.is_local(spark):
        # Streaming queries cannot coalesce small shuffle partitions, and each of Spark's default
        # 200 partitions would open its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(task_slots(spark))
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    with session_settings(spark, settings):
        return writer.start()


def _with_verdict(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    )


def _start_append_job(
    output_df: DataFrame, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingJob:
    spark = output_df.sparkSession

    def read_partition(verdict: str) -> DataFrame:
        committed_df = (
            spark.read.schema(output_df.schema)
            .parquet(f"{folder}/rows")
            .select(output_df.columns)
        )
        return committed_df.filter(col("verdict") == verdict).drop("verdict")

    query = start(spark, writer, folder, interval)
    return StreamingJob(
        query, lambda: read_partition("accepted"), lambda: read_partition("quarantined")
    )
