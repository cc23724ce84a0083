"""Incrementally maintained establishment counts per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.changes.updates import VERSION_COLUMNS, get_latest_updates
from firmlake.operators.relate import count_by, lookup_join
from firmlake.register import ESTABLISHMENT_KEY
from firmlake.sources.batches import BatchTable
from firmlake.sources.files import join_path
from firmlake.sources.partitions import PartitionedTable, with_bucket
from firmlake.sources.tables import read_table


class IncrementalCounts:
    """Persisted totals per group, backed by each establishment's current contribution to each group.

    An update newer than an establishment's stored contributions retracts them and adds its own. Other updates are
    ignored, so late and duplicate batches are safe. Contributions are bucketed by key, and a batch reads and
    rewrites only the affected buckets. The batch's journal entry is the commit point: it is replayed into the
    contributions and totals, including after a restart, and is never read again once applied.

    ``start`` and ``apply`` return one row per group with ``total``, ``initial`` (the count before any update)
    and ``moved`` (the delta from the last batch). Groups whose total dropped to zero are included.
    """

    def __init__(
        self, spark: SparkSession, path: str, group_columns: Sequence[str]
    ) -> None:
        self._path = path
        self._groups = list(group_columns)
        self._contributions = PartitionedTable(
            spark, join_path(path, "contributions"), "bucket"
        )
        self._journal = BatchTable(spark, join_path(path, "journal"))
        self._totals = BatchTable(spark, join_path(path, "totals"))

    def is_started(self) -> bool:
        """Return whether the initial totals have been written."""
        return bool(self._totals.batches())

    def start(self, establishments: DataFrame, count_repeats: bool = True) -> DataFrame:
        """Compute the initial totals if they do not exist. Duplicates are pre-aggregated to avoid key skew."""
        if not self.is_started():
            null_version = F.lit(None).cast(
                "struct<changed_at: timestamp_ntz, update_id: bigint>"
            )
            row_counts = count_by(
                establishments, [*ESTABLISHMENT_KEY, *self._groups], "rows"
            )
            entries = self._entries(
                row_counts, null_version, F.col("rows") if count_repeats else F.lit(1)
            )
            self._contributions.replace(entries)
            stored = read_table(
                entries.sparkSession,
                join_path(self._path, "contributions"),
                entries.schema,
            )
            self._store_totals(
                stored.select(*self._groups, "weight", "weight", "weight"), 0
            )
        return self._catch_up()

    def apply(
        self, updates: DataFrame, counts: Column, batch_id: int | None = None
    ) -> DataFrame:
        """Apply valid updates that include the group columns; ``counts`` is the predicate for counting a row.

        Streaming callers pass their zero-based ``batch_id``. A retry then reuses its journal entry and returns the
        same ``moved`` values as the first attempt instead of zero deltas.
        """
        if self._journal.last_batch() > self._totals.last_batch():
            self._catch_up()
        last_applied_id = self._totals.last_batch()
        entry_id = last_applied_id + 1 if batch_id is None else batch_id + 1
        if entry_id > last_applied_id:
            self._journal.write(self._moves(updates, counts), entry_id)
        return self._catch_up()

    def _moves(self, updates: DataFrame, counts: Column) -> DataFrame:
        """Return the latest non-stale updates, plus retractions (flagged ``known``) of the rows they replace."""
        weighted = updates.select(
            *ESTABLISHMENT_KEY, *VERSION_COLUMNS, *self._groups, counts.alias("counts")
        )
        incoming = self._entries(
            get_latest_updates(weighted), F.struct(*VERSION_COLUMNS), F.col("counts")
        )
        buckets = self._contributions.touched_by(
            with_bucket(updates, ESTABLISHMENT_KEY, self._path)
        )
        stored = self._contributions.read(buckets, incoming)
        matched = lookup_join(
            stored, incoming.select(*ESTABLISHMENT_KEY), ESTABLISHMENT_KEY, "left_semi"
        )
        retractions = matched.withColumns(
            {"weight": -F.col("weight"), "known": F.lit(True)}
        )
        combined = retractions.unionByName(incoming.withColumn("known", F.lit(False)))
        is_stale = F.max(F.struct("stamp", "known")).over(
            Window.partitionBy(*ESTABLISHMENT_KEY)
        )["known"]
        return combined.withColumn("stale", is_stale).filter("NOT stale").drop("stale")

    def _entries(self, df: DataFrame, version: Column, weight: Column) -> DataFrame:
        columns = [
            *ESTABLISHMENT_KEY,
            *self._groups,
            version.alias("stamp"),
            weight.cast("long").alias("weight"),
        ]
        return with_bucket(df.select(columns), ESTABLISHMENT_KEY, self._path)

    def _catch_up(self) -> DataFrame:
        last_applied_id = self._totals.last_batch()
        entry_id = self._journal.last_batch()
        totals = self._totals.read([last_applied_id]).drop("batch")
        if entry_id <= last_applied_id:
            return totals
        journal_rows = self._journal.read([entry_id])
        upserts = journal_rows.filter("NOT known").drop("known", "batch")
        stored = self._contributions.read(
            self._contributions.touched_by(upserts), upserts
        )
        unchanged = lookup_join(
            stored, upserts.select(*ESTABLISHMENT_KEY), ESTABLISHMENT_KEY, "left_anti"
        )
        self._contributions.replace(unchanged.union(upserts))
        deltas = journal_rows.selectExpr(
            *self._groups, "weight", "0", "weight AS moved"
        )
        return self._store_totals(
            deltas.union(totals.selectExpr(*self._groups, "total", "initial", "0")),
            entry_id,
        )

    def _store_totals(self, partial_counts: DataFrame, entry_id: int) -> DataFrame:
        metrics = ("total", "initial", "moved")
        grouped = partial_counts.toDF(*self._groups, *metrics).groupBy(*self._groups)
        return self._totals.write(
            grouped.agg(*(F.sum(metric).alias(metric) for metric in metrics)), entry_id
        )
