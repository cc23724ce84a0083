"""Streaming ingestion of establishment files through bronze and silver into the municipality mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmlake.operators.relate import count_by
from firmlake.plans.extract import Extract
from firmlake.plans.gold import write_mart
from firmlake.plans.marts import BY_MUNICIPALITY
from firmlake.plans.recipes import conform_establishments
from firmlake.register import ESTABLISHMENTS, MUNICIPALITIES
from firmlake.sources.batches import BatchTable
from firmlake.sources.delivery import stream_delimited
from firmlake.sources.tables import BRONZE, GOLD, SILVER, STATE, Layout, read_lake_table
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_delivery


class ArrivingFiles(StreamJob):
    """Appends each micro-batch to bronze and silver, and adds its counts to the running totals.

    This job replaces the batch pipeline for these tables, so it needs a separate lake.
    """

    name = "arriving_files"

    def __init__(self, extract: Extract, layout: Layout) -> None:
        super().__init__(extract, layout)
        self.bronze = BatchTable(self.spark, layout.path(BRONZE, ESTABLISHMENTS.name))
        self.silver = BatchTable(self.spark, layout.path(SILVER, ESTABLISHMENTS.name))
        self._counts = BatchTable(self.spark, layout.path(STATE, self.name, "counts"))
        self._code_lists = {MUNICIPALITIES: extract.names(MUNICIPALITIES)}

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        return stream_delimited(self.spark, input_dir, ESTABLISHMENTS, files_per_batch)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to each layer. Totals build only on earlier batches, so retries are idempotent."""
        mart = BY_MUNICIPALITY
        valid = self.silver.write(
            conform_establishments(self.bronze.write(batch_df, batch_id)), batch_id
        )
        counts = count_by(valid, mart.keys, mart.total)
        previous_ids = [
            stored_id for stored_id in self._counts.batches() if stored_id < batch_id
        ]
        if previous_ids:
            combined = counts.unionByName(
                self._counts.read(previous_ids[-1:]).drop("batch")
            )
            counts = combined.groupBy(*mart.keys).agg(
                F.sum(mart.total).alias(mart.total)
            )
        write_mart(
            mart.present(self._counts.write(counts, batch_id), self._code_lists),
            self.layout,
            mart,
        )

    def result(self) -> DataFrame:
        return read_lake_table(self.spark, self.layout, GOLD, BY_MUNICIPALITY.name)


def stream_files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the establishment files archived in ``folder`` and return the resulting municipality mart."""
    return replay_delivery(ArrivingFiles, spark, folder, ESTABLISHMENTS)
