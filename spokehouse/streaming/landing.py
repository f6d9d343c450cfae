"""Read a landing folder as a stream and process its micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from spokehouse.session import (
    SETTINGS_LOCK,
    is_local,
    session_defaults,
    session_settings,
)
from spokehouse.sources import paths
from spokehouse.sources.scratch import scratch_path, scratch_scope
from spokehouse.sources.table import WriteId

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STREAM_SETTINGS = {
    # State is retained indefinitely, so use RocksDB to keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Landing:
    """The input folder and checkpoint location of a streaming job.

    Without a trigger ``interval``, the job processes all available files and stops, resuming on the next start. With
    one, such as ``"5 minutes"``, it keeps running. ``batch_bytes`` limits the micro-batch size for :meth:`rows`.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    interval: str | None = None
    batch_bytes: int = 256 << 30

    def rows(self, schema: StructType) -> DataFrame:
        """Stream the rows of the Parquet files in the landing folder."""
        return (
            self._reader()
            .option("maxBytesPerTrigger", self.batch_bytes)
            .schema(schema)
            .parquet(self.folder)
        )

    def files(self, pattern: str) -> DataFrame:
        """Stream the ``path``, ``size`` and ``modified_at`` of matching files, including those in subfolders.

        Files are not opened. Each batch includes all available files, so that the job can apply its own ordering.
        """
        reader = (
            self._reader()
            .format("binaryFile")
            .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        )
        files_df = (
            reader.schema(_BINARY_FILE_SCHEMA)
            .load(self.folder)
            .coalesce(self.spark.sparkContext.defaultParallelism)
        )
        return files_df.selectExpr(
            "path", "length AS size", "modificationTime AS modified_at"
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, WriteId], object],
        *,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        output_mode: str = "append",
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, with a write ID that is stable across replays.

        Each batch is transformed by ``prepare``, if given, and materialised first. ``write_batch`` can then read it
        repeatedly in the caller's session, with adaptive query execution. ``state_partitions`` defaults to the
        session's shuffle partition count and is fixed by the checkpoint on the first start.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                prepared_df = prepare(batch_df) if prepare else batch_df
                path = scratch_path(self.spark, "batch")
                prepared_df.write.parquet(path)
                write_batch(
                    self.spark.read.schema(prepared_df.schema).parquet(path),
                    WriteId(query_id or self.checkpoint, batch_id),
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        cores = str(self.spark.sparkContext.defaultParallelism)
        # A query clones the session when it starts, so the caller's settings can be restored immediately afterwards.
        with (
            SETTINGS_LOCK,
            session_defaults(
                self.spark,
                _STREAM_SETTINGS
                | ({_SHUFFLE_PARTITIONS_KEY: cores} if is_local(self.spark) else {}),
            ),
            session_settings(
                self.spark,
                (
                    {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)}
                    if state_partitions
                    else {}
                ),
            ),
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _reader(self) -> DataStreamReader:
        paths.make_folder(self.spark, self.folder)
        # By default Spark ignores files modified over a week before the newest one, which could skip files moved here.
        return self.spark.readStream.option("maxFileAge", "36500d")
