"""Start streaming queries and read their input from a directory of event files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.sources.folders import Folder
from quayside.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is set, e.g. to ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates, and the next run resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``handler`` at least once for each micro-batch of new or updated rows."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it is computed only once. Reading it back in the caller's
            # session gives the handler AQE, which is disabled in a stateful stream's own session.
            with scratch_scope():
                handler(
                    materialize(batch, f"batch-{batch_id}", reader=stream.sparkSession)
                )

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )


class Inbox:
    """A landing directory for data files with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._format = file_format

    def created(self) -> Inbox:
        """Create the directory so it can be streamed while still empty, and return ``self``."""
        Folder(self._spark, self._folder).create()
        return self

    def put(self, records: DataFrame) -> None:
        """Append ``records`` to the directory, e.g. to replay a stored log into a stream."""
        records.write.mode("append").format(self._format).save(self._folder)

    def records(self) -> DataFrame:
        """Read all records received so far as a batch DataFrame."""
        return (
            self._spark.read.schema(self._schema)
            .format(self._format)
            .load(self._folder)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the records as a stream, optionally limiting the number of files per micro-batch."""
        reader = self._spark.readStream.schema(self._schema).format(self._format)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self._folder)
