"""Merge inserts, updates and deletes into the silver establishments table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.changes.updates import (
    is_removal,
    split_into_monthly_batches,
    get_latest_updates,
    read_updates,
    filter_valid_updates,
)
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import conform_establishments, type_establishments
from firmlake.plans.silver import get_silver_commit_marker
from firmlake.quality.quarantine import rejected_establishments
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.session import run_concurrently
from firmlake.sources.batches import BatchTable
from firmlake.sources.tables import QUARANTINE, SILVER, STATE, Layout, write_stage

# A batch ID combines the month with a sequence number within that month; this allows for one batch per second.
BATCHES_PER_MONTH = 10**7


class MergedEstablishments:
    """Merge-on-read view of an extract's valid rows and the changes merged since.

    A batch touches keys across the whole table, so rewriting the affected files would rewrite all of them.
    Instead, merging stores only the batch's latest change per key, including removals, and publishing replaces
    each key's base rows with its latest change in one pass. Silver is the only full copy. Merge cost scales with
    the month's updates, and merges are order-independent and idempotent. A new extract starts with empty state.
    """

    def __init__(self, extract: Extract, layout: Layout) -> None:
        changes_path = layout.path(
            STATE, "merged_establishments", extract.version(ESTABLISHMENTS)
        )
        self._extract = extract
        self._layout = layout
        self._changes = BatchTable(extract.spark, changes_path)
        self.quarantine = BatchTable(
            extract.spark, layout.path(QUARANTINE, "unusable_updates")
        )

    def merge(self, updates: DataFrame, month: int) -> None:
        """Merge a batch of raw updates that arrived in ``month`` and quarantine the invalid ones."""
        latest_updates = type_establishments(
            get_latest_updates(filter_valid_updates(updates))
        )
        rejected_updates = rejected_establishments(
            updates.filter(~is_removal())
        ).distinct()
        appends = [(self._changes, latest_updates), (self.quarantine, rejected_updates)]
        run_concurrently(
            self._extract.spark,
            [partial(_append_new_updates, table, df, month) for table, df in appends],
        )

    def rows(self) -> DataFrame:
        """Return the current rows with the 30 silver columns and the source ``update_id``, if any."""
        valid_rows = conform_establishments(self._extract.landed(ESTABLISHMENTS))
        base = valid_rows.selectExpr(
            *ESTABLISHMENTS.columns, "bigint(NULL) AS update_id"
        )
        if not self._changes.batches():
            return base
        latest_updates = get_latest_updates(self._changes.read())
        unchanged = lookup_join(
            base,
            latest_updates.select(*ESTABLISHMENT_KEY),
            ESTABLISHMENT_KEY,
            "left_anti",
        )
        return unchanged.union(
            latest_updates.filter(~is_removal()).select(*base.columns)
        )

    def publish(self) -> DataFrame:
        """Overwrite the silver table, which feeds the marts, with the current rows and return the stored table.

        Sorting within partitions clusters each file by state (``uf``) without a second shuffle.
        """
        published = write_stage(
            self.rows().sortWithinPartitions("uf"),
            self._layout,
            SILVER,
            ESTABLISHMENTS.name,
        )
        get_silver_commit_marker(self._extract, self._layout, ESTABLISHMENTS).issue()
        return published


def _append_new_updates(table: BatchTable, updates: DataFrame, month: int) -> None:
    """Append updates not already stored for ``month`` as its next batch, leaving existing batches unchanged."""
    existing_batches = [
        batch_id
        for batch_id in table.batches()
        if batch_id // BATCHES_PER_MONTH == month
    ]
    if existing_batches:
        updates = updates.join(
            table.read(existing_batches), "update_id", "left_anti"
        ).select(*updates.columns)
    if not existing_batches or not updates.isEmpty():
        table.write(updates, month * BATCHES_PER_MONTH + len(existing_batches))


def upsert_establishments(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the update log into silver establishments, one batch per month; return the main stored columns.

    Batches are order-independent, so the backlog is merged concurrently.
    """
    extract = Extract(spark, extract_dir)
    table = MergedEstablishments(extract, Layout.at(spark, root))
    merge_tasks = [
        partial(table.merge, updates, month)
        for month, updates in split_into_monthly_batches(read_updates(extract)).items()
    ]
    run_concurrently(spark, merge_tasks)
    output_columns = (
        "nome",
        "st_cadastral",
        "dt_st_cadastral",
        "cod_cnaes",
        "uf",
        "cod_municipio",
        "email",
    )
    return table.publish().select(*ESTABLISHMENT_KEY, *output_columns, "update_id")
