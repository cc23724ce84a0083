"""Alerts on establishments that close soon after they are registered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmlake.changes.updates import CHANGED, INSERTED
from firmlake.functions.dates import time_bucket
from firmlake.plans.extract import Extract
from firmlake.register import CLOSED_CODE, ESTABLISHMENT_KEY
from firmlake.sources.tables import GOLD, Layout, read_lake_table
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_updates

QUICK_CLOSURE_HOURS = 30 * 24
NUM_SALTS = 8


def quick_closures(updates: DataFrame, num_salts: int = NUM_SALTS) -> DataFrame:
    """Pair each opening with closures of the same establishment that occur up to ``QUICK_CLOSURE_HOURS`` later."""
    pairs = build_candidate_pairs(updates, num_salts)
    matches = pairs.filter(
        f"closed_at BETWEEN opened_at AND opened_at + INTERVAL {QUICK_CLOSURE_HOURS} HOURS"
    )
    return matches.select(
        "opening_id",
        "closure_id",
        *ESTABLISHMENT_KEY,
        "cod_municipio",
        "opened_at",
        "closed_at",
    )


def build_candidate_pairs(updates: DataFrame, num_salts: int = NUM_SALTS) -> DataFrame:
    """Join each opening to its establishment's closures in the same or next ``QUICK_CLOSURE_HOURS`` time bucket.

    Each event is matched against only two buckets, however long the establishment's history grows. Adaptive query
    execution cannot split skewed keys in a stream, so the join key is also salted: closures are spread over
    ``num_salts`` salt values, and openings are replicated to all of them.
    """
    change_kind = F.col("change_kind")
    bucket_secs = QUICK_CLOSURE_HOURS * 3600
    opening_bucket = time_bucket("opened_at", bucket_secs)
    openings = (
        updates.filter(change_kind == INSERTED)
        .selectExpr(
            "update_id AS opening_id",
            *ESTABLISHMENT_KEY,
            "cod_municipio",
            "changed_at AS opened_at",
        )
        .dropDuplicates(["opening_id"])
        .withColumn("slot", F.explode(F.array(opening_bucket, opening_bucket + 1)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    closures = (
        updates.filter(
            (change_kind == CHANGED) & (F.col("st_cadastral") == CLOSED_CODE)
        )
        .selectExpr(
            "update_id AS closure_id", *ESTABLISHMENT_KEY, "changed_at AS closed_at"
        )
        .dropDuplicates(["closure_id"])
        .withColumns(
            {
                "slot": time_bucket("closed_at", bucket_secs),
                "salt": F.pmod(F.hash("closure_id"), num_salts),
            }
        )
    )
    return openings.join(closures, [*ESTABLISHMENT_KEY, "slot", "salt"])


class QuickClosures(StreamJob):
    """Self-joins the stream so that events can arrive in any order. The file sink appends each alert exactly once.

    A higher ``num_salts`` spreads a hot key over more tasks but increases state size. It must stay the same for an
    existing checkpoint.
    """

    name = "quick_closures"

    def __init__(
        self, extract: Extract, layout: Layout, num_salts: int = NUM_SALTS
    ) -> None:
        super().__init__(extract, layout)
        self._salts = num_salts

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        alerts = quick_closures(stream, self._salts)
        return alerts.writeStream.format("parquet").option(
            "path", self.layout.path(GOLD, self.name)
        )

    def result(self) -> DataFrame:
        return read_lake_table(self.spark, self.layout, GOLD, self.name)


def stream_quick_closures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream the update log and return the alerts for closures within 30 days of an opening."""
    return replay_updates(QuickClosures, spark, extract_dir)
