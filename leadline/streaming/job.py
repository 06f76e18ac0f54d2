"""Base class for streaming jobs, providing source, checkpoint and table handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadline.operators.joins import deduplicate_by_keys
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import MonthlyLog, UpsertTable
from leadline.sources.schemas import TRACKER_SCHEMAS
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached


class StreamJob(ABC):
    """Applies each micro-batch of a stream to stored tables.

    The checkpoint and the tables are stored in `folder` and must be kept together: a job started on
    the same folder resumes where the previous run stopped. Writes are idempotent, since a batch retried
    after a failure overwrites its own output, which gives exactly-once semantics. The tracker supplies
    any static lookup tables.
    """

    source_table = "changelog"
    output_mode = "append"

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.tracker = tracker
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def arrivals(
        self, input_path: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read a folder of Parquet files as a stream, using the source table's schema."""
        reader = self.tracker.spark.readStream.schema(
            TRACKER_SCHEMAS[self.source_table]
        )
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(input_path)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` by default."""
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Set on the stream's own session: lets AQE coalesce small cached batches, so fewer files are written.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        # Unlike the default INT96, this type has the statistics that readers need for page skipping.
        batch_df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        with self._held(batch_df) as preprocessed_df:
            self.apply(preprocessed_df, batch_id)

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Preprocess a micro-batch for `apply`. By default, deduplicate it and cache it for reuse."""
        # Duplicates are rare, so map-side deduplication would only buffer a whole file in memory.
        return cached(
            deduplicate_by_keys(
                batch_df.repartition(*batch_df.columns), batch_df.columns
            )
        )

    def _table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.tracker.spark, f"{self.folder}/{name}", schema, keys, order=order
        )

    def _log(self, name: str, schema: StructType) -> MonthlyLog:
        return MonthlyLog(self.tracker.spark, f"{self.folder}/{name}", schema)


def select_distinct_issue_ids(df: DataFrame) -> DataFrame:
    """Return the distinct `issue_id` values in a batch."""
    return df.select("issue_id").distinct()
