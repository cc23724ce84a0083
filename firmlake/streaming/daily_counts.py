"""Daily counts of incoming updates by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from firmlake.changes.updates import INSERTED, is_removal
from firmlake.functions.establishments import status_label
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import conform_establishments
from firmlake.sources.partitions import PartitionedTable
from firmlake.sources.scratch import materialize, release_materialized
from firmlake.sources.tables import GOLD, Layout, read_table
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_updates

GROUP_KEYS = ("change_day", "uf", "status")
COUNTS_SCHEMA = "change_day date, uf string, status string, updates bigint, openings bigint, late_updates bigint"
LATE_AFTER_HOURS = 24


class DailyStatusCounts(StreamJob):
    """Counts valid updates per day, state and status. Each micro-batch rewrites only the affected date partitions."""

    name = "daily_status_counts"

    def __init__(self, extract: Extract, layout: Layout) -> None:
        super().__init__(extract, layout)
        self._counts = PartitionedTable(
            self.spark, layout.path(GOLD, self.name), "change_day", small_folders=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = conform_establishments(
            stream.filter(~is_removal()), normalize_case=True
        ).select(
            "update_id",
            F.col("changed_at").cast("date").alias("change_day"),
            "uf",
            status_label().alias("status"),
            (F.col("change_kind") == INSERTED).alias("opening"),
            F.expr(
                f"received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
            ).alias("late"),
        )
        counts = (
            updates.dropDuplicates(["update_id"])
            .groupBy(*GROUP_KEYS)
            .agg(
                F.count("*").alias("updates"),
                F.count_if("opening").alias("openings"),
                F.count_if("late").alias("late_updates"),
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts into the gold table. The write is idempotent."""
        changed_counts = materialize(batch_df)
        existing_counts = self._counts.read(
            self._counts.touched_by(changed_counts), changed_counts
        )
        self._counts.replace(
            existing_counts.join(changed_counts, list(GROUP_KEYS), "left_anti").union(
                changed_counts
            )
        )
        release_materialized(changed_counts)

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(COUNTS_SCHEMA)
        return read_table(self.spark, self.layout.path(GOLD, self.name), schema).select(
            *schema.names
        )


def stream_daily_status_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream the update log into daily counts per state and status, including counts of late-arriving updates."""
    return replay_updates(DailyStatusCounts, spark, extract_dir)
