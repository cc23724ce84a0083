"""Incremental refresh of the status mart from batches of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.changes.counts import IncrementalCounts
from firmlake.changes.updates import (
    UPDATE_HEADER,
    is_removal,
    split_into_monthly_batches,
    read_updates,
    filter_valid_updates,
)
from firmlake.functions.establishments import status_label
from firmlake.operators.columns import to_int_code
from firmlake.plans.extract import Extract
from firmlake.plans.gold import write_mart
from firmlake.plans.marts import BY_STATUS
from firmlake.plans.recipes import CHECKED_COLUMNS
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.sources.tables import STATE, Layout


class StatusMart:
    """Mart of establishment counts by status and municipality, with each group's ``net_change`` since the extract.

    ``start`` and ``apply`` both publish the mart and return the stored table. Both are safe to retry after a failure.
    """

    def __init__(self, extract: Extract, layout: Layout) -> None:
        state_path = layout.path(STATE, BY_STATUS.name, extract.version(ESTABLISHMENTS))
        self._extract = extract
        self._layout = layout
        self._counts = IncrementalCounts(extract.spark, state_path, BY_STATUS.keys)

    def start(self) -> DataFrame:
        """Compute the initial counts from the extract. This is the only full aggregation."""
        return self._publish(self._counts.start(self._extract.establishments()))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of raw updates, moving each changed establishment from its old group to its new one."""
        valid_updates = to_int_code(filter_valid_updates(updates), "st_cadastral")
        return self._publish(self._counts.apply(valid_updates, counts=~is_removal()))

    def _publish(self, totals: DataFrame) -> DataFrame:
        labelled = totals.filter(F.col("total") > 0).withColumn(
            BY_STATUS.label, status_label()
        )
        mart_rows = labelled.select(
            *BY_STATUS.columns[:-1],
            F.col("total").alias(BY_STATUS.total),
            (F.col("total") - F.col("initial")).alias("net_change"),
        )
        return write_mart(mart_rows, self._layout, BY_STATUS)


def incremental_mart_refresh(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the status mart from an extract, apply the update log in monthly batches, and return the mart."""
    extract = Extract(spark, extract_dir)
    mart = StatusMart(extract, Layout.at(spark, root))
    published = mart.start()
    update_log = read_updates(extract).select(
        *UPDATE_HEADER, *ESTABLISHMENT_KEY, *CHECKED_COLUMNS
    )
    for updates in split_into_monthly_batches(update_log).values():
        published = mart.apply(updates)
    return published
