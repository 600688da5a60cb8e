"""Exactly-once micro-batch processing shared by the streaming jobs.

Each micro-batch is written as one commit to a set of versioned tables, and the commit records the batch ID.
If Spark replays the last batch after a restart, it is recognised by its ID and skipped. Writes from an
interrupted batch are never visible to readers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstar.schema import STAGED_SCHEMA
from reelstar.scratch import scratch_scope
from reelstar.sources.text_files import UNLIMITED_FILE_AGE_OPTIONS
from reelstar.warehouse.versions import Draft, Snapshot


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies each micro-batch. All state is stored in tables, not on the heap."""

    stream: DataFrame
    update: Callable[[DataFrame, Draft], None]

    def start(self, root: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query that maintains the tables under `root`. Accepts any Spark trigger option."""
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{root}/stream_checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(
            lambda batch, batch_id: self._commit(root, batch, batch_id)
        ).start()

    def catch_up(self, root: str) -> Snapshot:
        """Process all data that arrived since the last run, then stop and return the latest snapshot."""
        self.start(root, availableNow=True).awaitTermination()
        return Snapshot.open(self.stream.sparkSession, root)

    def _commit(self, root: str, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            draft = Snapshot.open(batch.sparkSession, root).edit()
            if draft.batch_id == batch_id:
                return
            if draft.batch_id is not None and draft.batch_id > batch_id:
                raise RuntimeError(
                    f"{root} holds batch {draft.batch_id}, but its checkpoint is at {batch_id}."
                )
            self.update(batch, draft)
            draft.batch_id = batch_id
            draft.commit()


def read_staged_stream(
    spark: SparkSession, landing: str, **options: str | int
) -> DataFrame:
    """Stream staged ratings from Parquet files in `landing`, with reader options such as `maxFilesPerTrigger`."""
    return (
        spark.readStream.schema(STAGED_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(landing)
    )
