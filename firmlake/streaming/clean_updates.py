"""Validate and deduplicate incoming updates, and enrich them with municipality names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmlake.changes.updates import is_removal, filter_valid_updates
from firmlake.operators.relate import attach_names
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import type_establishments
from firmlake.quality.quarantine import rejected_establishments
from firmlake.register import ESTABLISHMENT_KEY, MUNICIPALITIES
from firmlake.sources.batches import BatchTable
from firmlake.sources.tables import QUARANTINE, SILVER, Layout
from firmlake.streaming.job import StreamJob
from firmlake.streaming.replay import replay_updates


class CleanUpdates(StreamJob):
    """Deduplicates updates, appends valid ones to the silver change table and quarantines the rest."""

    name = "clean_updates"

    def __init__(self, extract: Extract, layout: Layout) -> None:
        super().__init__(extract, layout)
        self.changes = BatchTable(
            self.spark, layout.path(SILVER, "establishment_changes")
        )
        self.quarantine = BatchTable(
            self.spark, layout.path(QUARANTINE, "establishment_changes")
        )
        self._municipalities = extract.names(MUNICIPALITIES)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.dropDuplicates(["update_id"]).writeStream.foreachBatch(
            self.process
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Split one micro-batch between silver and quarantine. It is cached so that deduplication runs only once."""
        updates.persist()
        try:
            typed = type_establishments(filter_valid_updates(updates))
            self.changes.write(
                attach_names(
                    typed, self._municipalities, "cod_municipio", "municipio", "left"
                ),
                batch_id,
            )
            self.quarantine.write(
                rejected_establishments(updates.filter(~is_removal())), batch_id
            )
        finally:
            updates.unpersist()

    def result(self) -> DataFrame:
        """Return every update with its outcome, plus the status, opening date and municipality of accepted ones."""
        id_cols = (*ESTABLISHMENT_KEY, "changed_at")
        valid = self.changes.read().select(
            "update_id",
            F.when(is_removal(), "removal").otherwise("accepted").alias("outcome"),
            *id_cols,
            *(
                F.when(~is_removal(), F.col(name)).alias(name)
                for name in ("st_cadastral", "dt_inicio", "municipio")
            ),
        )
        rejected = self.quarantine.read().select(
            "update_id", F.lit("rejected").alias("outcome"), *id_cols
        )
        return valid.unionByName(rejected, allowMissingColumns=True)


def stream_clean_updates(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stream the update log through validation and return the outcome of each update."""
    return replay_updates(CleanUpdates, spark, extract_dir)
