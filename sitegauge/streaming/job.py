"""Base class for streaming jobs, covering startup, checkpoint recovery and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitegauge.folders import is_local, ensure_dir, materialize
from sitegauge.operators.frames import empty_dataframe
from sitegauge.session import set_defaults, temporarily, apply_tuning_defaults
from sitegauge.sources.tables import stream_folder

# A row group is the smallest unit a task can read, and raw text rows are slow to parse.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(1 << 20), "compression": "zstd"}

# State grows with the history, so it is kept on disk and not on the executors' heap.
_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_CHECKPOINT_MANAGER_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under `folder`.

    On restart, Spark replays the last uncommitted micro-batch. Every `publish` implementation is
    idempotent, which gives the output tables exactly-once semantics.
    """

    # Names of the input tables whose streams are passed to `transform`.
    inputs: tuple[str, ...] = ("reports",)
    # Whether the result depends on batches being processed in row arrival order.
    needs_order = False
    output_mode = "append"
    # Whether `publish` always evaluates its batch once and in full, so it needs no materializing.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_tuning_defaults(spark)
        self.folder = folder
        if spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None) is None:
            set_defaults(spark, _ROCKSDB_STATE_CONFIG)
        if is_local(spark):
            set_defaults(spark, _CHECKPOINT_MANAGER_CONFIG)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of output. A replayed batch has the same `label`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output published so far. Safe to call while the job runs."""

    def start(self, *streams: DataFrame, every: str = "10 seconds") -> StreamingQuery:
        """Start the query, resuming from its checkpoint, with `every` as the trigger interval."""
        return self._writer(streams).trigger(processingTime=every).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        _run_available_now(self._writer(streams))

    def backfill(self, *batches_per_stream: Sequence[DataFrame]) -> DataFrame:
        """Run the job over historical data, given as a list of batches for each input stream.

        The batches are written to input directories one at a time, and the query runs after each
        write, as a scheduled incremental job would.
        """
        input_dirs = [
            f"{self.folder}/inbox{index}" for index in range(len(batches_per_stream))
        ]
        streams = []
        for batches, input_dir in zip(batches_per_stream, input_dirs):
            ensure_dir(self.spark, input_dir)
            streams.append(stream_folder(self.spark, input_dir, batches[0].schema))
        writer = self._writer(streams)
        for next_batches in zip_longest(*batches_per_stream):
            for df, input_dir in zip(next_batches, input_dirs):
                if df is not None:
                    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).mode("append").parquet(
                        input_dir
                    )
            # Skip no-data micro-batches, since the next batch evicts expired state anyway.
            with temporarily(
                self.spark, "spark.sql.streaming.noDataMicroBatches.enabled", False
            ):
                _run_available_now(writer)
        return self.read()

    def _writer(self, streams: Sequence[DataFrame]) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._take_batch)
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.reads_batch_once:
            # Evaluating the batch updates state, so it must happen once and in full. The union
            # then rebinds the DataFrame to the job's own session, where AQE is enabled.
            batch_df = empty_dataframe(self.spark, batch_df.schema).union(
                materialize(batch_df)
            )
        self.publish(batch_df, f"batch{batch_id}")


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
