"""Sessionize each company's updates into filing sessions separated by an inactivity gap.

Spark's ``session_window`` requires a watermark, which drops late updates, and it merges all of a company's
updates in one task. This job instead recomputes a company's stored sessions when a late update arrives.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmlake.changes.derived import IncrementalDerivedTable
from firmlake.changes.updates import VERSION_COLUMNS, is_removal
from firmlake.functions.conditions import is_false_or_null
from firmlake.functions.dates import time_bucket
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY
from firmlake.sources.tables import GOLD, STATE, Layout
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_updates

SESSION_GAP_SECONDS = 30 * 60


def filing_sessions(updates: DataFrame) -> DataFrame:
    """Deduplicate updates and return one row per company and session.

    Time buckets are as wide as the session gap, so all updates in a bucket share a session. Only each bucket's first
    and last timestamps are needed, and the window processes one row per bucket regardless of a company's volume.
    """
    bucketed = updates.distinct().withColumn(
        "slot", time_bucket("changed_at", SESSION_GAP_SECONDS)
    )
    bounds = bucketed.groupBy("cnpj", "slot").agg(
        F.min("changed_at").alias("first"), F.max("changed_at").alias("last")
    )
    window = Window.partitionBy("cnpj").orderBy("slot")
    within_gap = F.col("first") <= F.lag("last").over(window) + F.expr(
        f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    )
    with_start = bounds.withColumn(
        "start", F.when(is_false_or_null(within_gap), F.col("first"))
    )
    session_starts = with_start.select(
        "cnpj", "slot", F.max("start").over(window).alias("session_start")
    )
    return (
        lookup_join(bucketed, session_starts, ["cnpj", "slot"])
        .groupBy("cnpj", "session_start")
        .agg(
            F.max("changed_at").alias("session_end"),
            F.count("*").alias("updates"),
            F.count_distinct("cnpj_ordem").alias("establishments"),
            F.count_if("removal").alias("removals"),
        )
    )


class FilingSessions(StreamJob):
    """Maintains a table of every company's sessions, including open ones."""

    name = "filing_sessions"

    def __init__(self, extract: Extract, layout: Layout) -> None:
        super().__init__(extract, layout)
        paths = (layout.path(layer, self.name) for layer in (GOLD, STATE))
        self._sessions = IncrementalDerivedTable(
            self.spark, *paths, ["cnpj"], filing_sessions
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = stream.select(
            *ESTABLISHMENT_KEY, *VERSION_COLUMNS, is_removal().alias("removal")
        )
        return updates.writeStream.foreachBatch(self.process)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Recompute sessions for the companies in a micro-batch. Deduplication makes ``batch_id`` unnecessary."""
        self._sessions.apply(updates)

    def result(self) -> DataFrame:
        return self._sessions.rows()


def stream_company_change_sessions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream the update log into filing sessions, which help identify bulk filings."""
    return replay_updates(FilingSessions, spark, extract_dir)
