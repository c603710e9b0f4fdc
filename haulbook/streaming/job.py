"""Shared streaming job infrastructure: checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.sources.storage import HadoopFolder, scratch_folder
from haulbook.sources.tables import SCHEMAS

# Shipment IDs and trip numbers increase over time, so a batch touches few ranges of this size.
IDS_PER_RANGE = 1_000_000


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's tables were written with a different checkpoint than the current one."""


def read_table_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under ``root``.

    Billing data can arrive arbitrarily late, so there is no watermark and no data is dropped.
    Running totals are kept in Spark's state store. Jobs that update existing rows read only the
    partitions affected by the batch. Each table commits its last batch ID together with the rows,
    so replaying a batch after a failure is idempotent. Batch IDs are only valid for a single
    checkpoint, so the job fails if the checkpoint changes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, process available data and stop."""
        self._check_checkpoint()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.take_batch)
            .start()
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""
        self._check_checkpoint()
        with scratch_folder(self.spark, "batch") as scratch_dir:
            self.store(batch_df, batch_id, scratch_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        """Write a micro-batch to the job's tables. ``scratch_dir`` exists only during this call."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results stored so far."""

    def _check_checkpoint(self) -> None:
        """Record the query ID next to the tables, or validate it against the recorded ID."""
        root_dir, checkpoint_dir = (
            HadoopFolder(self.spark, f"{self.root}{suffix}")
            for suffix in ("", "/checkpoint")
        )
        has_checkpoint = "metadata" in checkpoint_dir.names()
        query_id = (
            json.loads(checkpoint_dir.read_text("metadata"))["id"]
            if has_checkpoint
            else None
        )
        if "stream" not in root_dir.names():
            if has_checkpoint:
                root_dir.publish("stream", query_id)
        elif root_dir.read_text("stream") != query_id:
            raise CheckpointMismatchError(
                f"the tables in {self.root} belong to a checkpoint that is no longer there;"
                " restore it, or start again with a new output folder"
            )
