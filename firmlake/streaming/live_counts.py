"""A live count of active establishments per municipality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmlake.changes.counts import IncrementalCounts
from firmlake.changes.updates import is_removal, filter_valid_updates
from firmlake.operators.relate import descending
from firmlake.plans.extract import Extract
from firmlake.register import ACTIVE_CODE
from firmlake.sources.tables import (
    GOLD,
    STATE,
    Layout,
    read_lake_table,
    write_single_file,
)
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_updates


class LiveMunicipalityCounts(StreamJob):
    """Initializes counts from the extract and updates them as establishments open, move, close or are removed.

    After each micro-batch, the published table holds every municipality's count, with that batch's net delta
    in ``change``. A municipality with no active establishments left stays in the table with a count of 0.
    """

    name = "live_municipality_counts"

    def __init__(self, extract: Extract, layout: Layout) -> None:
        super().__init__(extract, layout)
        self._counts = IncrementalCounts(
            self.spark, layout.path(STATE, self.name), ["cod_municipio", "updated"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._counts.is_started():
            active = self.extract.active_establishments().withColumn(
                "updated", F.lit(False)
            )
            self._publish(self._counts.start(active, count_repeats=False))
        return (
            filter_valid_updates(stream)
            .withColumn("updated", F.lit(True))
            .writeStream.foreachBatch(self.process)
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the counts and publish them."""
        is_active = ~is_removal() & (F.col("st_cadastral") == ACTIVE_CODE)
        self._publish(self._counts.apply(updates, is_active, batch_id))

    def _publish(self, totals: DataFrame) -> None:
        counts = totals.groupBy("cod_municipio").agg(
            F.sum("total").alias("active"),
            F.sum(F.when(F.col("updated"), F.col("total")).otherwise(0)).alias(
                "from_updates"
            ),
            F.sum("moved").alias("change"),
        )
        write_single_file(
            counts,
            self.layout.path(GOLD, self.name),
            descending("active", ["cod_municipio"]),
        )

    def result(self) -> DataFrame:
        return (
            read_lake_table(self.spark, self.layout, GOLD, self.name)
            .filter(F.col("active") > 0)
            .drop("change")
        )


def stream_live_municipality_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream the update log on top of an extract and return the final active establishment count per municipality."""
    return replay_updates(LiveMunicipalityCounts, spark, extract_dir)
