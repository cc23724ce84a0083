"""Tables derived incrementally, per key, from events that may arrive out of order."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.files import Files, join_path
from firmlake.sources.partitions import PartitionedTable, with_bucket
from firmlake.sources.tables import read_table


class IncrementalDerivedTable:
    """Maintains ``transform(all events)`` at ``path`` as a plain table partitioned by key ``bucket``.

    A late event can change any earlier result for its key, so deduplicated events are stored under ``state_path``
    with the same bucketing. A batch reads and rewrites only the affected buckets. ``transform`` must process each
    key independently. Applying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_path: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._state_path = state_path
        self._keys = keys
        self._derive = transform
        self._events = PartitionedTable(
            spark, join_path(state_path, "events"), "bucket"
        )
        self._published = PartitionedTable(spark, path, "bucket")

    def apply(self, events: DataFrame) -> None:
        """Store a batch of events and recompute their buckets, plus any left pending by an interrupted run."""
        files = Files(self._spark)
        pending_path = join_path(self._state_path, "unrevised")
        events = with_bucket(events, self._keys, self._state_path)
        # An empty batch still recomputes one bucket, so the table is always readable after the first batch.
        buckets = self._events.touched_by(events) | set(
            json.loads(files.read_line(pending_path) or "[]")
        ) or {0}
        files.write_line(pending_path, json.dumps(sorted(buckets)))
        self._events.replace(
            self._events.read(buckets, events).union(events).distinct()
        )
        recomputed = self._derive(self._events.read(buckets, events).drop("bucket"))
        self._published.replace(
            with_bucket(recomputed, self._keys, self._state_path), buckets
        )
        files.write_line(pending_path, "[]")

    def rows(self) -> DataFrame:
        """Read the published table."""
        return read_table(self._spark, self._path).drop("bucket")
