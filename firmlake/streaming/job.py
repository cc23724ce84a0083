"""Base class for streaming jobs, with checkpointing in the lake and processing-time or available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmlake.changes.updates import UPDATE_SCHEMA
from firmlake.plans.extract import Extract
from firmlake.session import SHUFFLE_PARTITIONS, temporary_settings
from firmlake.sources.files import escape_glob
from firmlake.sources.tables import STATE, Layout

FILES_PER_BATCH = 1_000

# Updates can arrive months late, so jobs have no watermark and their state grows without bound. RocksDB keeps
# that state on disk instead of on the heap. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that processes new files in an input folder and keeps lake tables up to date.

    It can be stopped at any time and resumes from its checkpoint on restart. Writes are idempotent, so
    retrying an interrupted micro-batch neither loses nor duplicates rows. Static data, such as lookup
    tables, comes from ``extract``.
    """

    name: str

    def __init__(self, extract: Extract, layout: Layout) -> None:
        self.spark = extract.spark
        self.extract = extract
        self.layout = layout

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        """Return the input stream. By default, this reads establishment updates from Parquet files."""
        reader = self.spark.readStream.schema(UPDATE_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(escape_glob(input_dir))

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. It runs until stopped if ``trigger_interval`` is set, otherwise until it has caught up.

        A stream keeps one state store per shuffle partition and never coalesces them. ``state_partitions``
        overrides the session's shuffle partition count; the value cannot change after the first run.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(self.source(input_dir, files_per_batch)).trigger(**trigger)
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", self.layout.path(STATE, self.name, "checkpoint")
            ).start()

    def catch_up(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        state_partitions: int | None = None,
    ) -> None:
        """Process the files that have arrived since the last run, then stop. Raise if a micro-batch fails."""
        self.start(
            input_dir, files_per_batch, state_partitions=state_partitions
        ).awaitTermination()
