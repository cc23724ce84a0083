"""Schema, validation, deduplication and batching for the establishment update log.

Each update contains the full record after the change. Updates can be late, out of order or duplicated, so
precedence is determined by version (``changed_at``, then ``update_id``), never by arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import is_valid_establishment
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.sources.scratch import materialize
from firmlake.sources.tables import read_table

UPDATES = "establishment_updates"
UPDATE_HEADER = {
    "update_id": LongType(),
    "changed_at": TimestampNTZType(),
    "received_at": TimestampNTZType(),
    "change_kind": StringType(),
}
UPDATE_SCHEMA = StructType(
    [*(StructField(*field) for field in UPDATE_HEADER.items()), *ESTABLISHMENTS.schema]
)
VERSION_COLUMNS = ("changed_at", "update_id")

# Values of change_kind.
INSERTED, CHANGED, REMOVED = "I", "U", "D"


def read_updates(extract: Extract) -> DataFrame:
    """Read the log of updates that followed an extract."""
    return read_table(extract.spark, extract.path(UPDATES), UPDATE_SCHEMA)


def is_removal() -> Column:
    """Return whether the update removes its establishment from the register."""
    return F.col("change_kind") == REMOVED


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates whose record passes silver validation, plus removals, which need no record."""
    return updates.filter(is_removal() | is_valid_establishment())


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each establishment according to ``VERSION_COLUMNS``."""
    return deduplicate_by_key(
        updates, ESTABLISHMENT_KEY, VERSION_COLUMNS, greatest=True
    )


def split_into_monthly_batches(updates: DataFrame) -> dict[int, DataFrame]:
    """Split a log into batches keyed by arrival month (``yyyyMM``, ascending). An empty log gives one empty batch.

    The log is read once and materialized, partitioned by month, to avoid a full scan for every batch.
    """
    arrival_date = F.col("received_at").cast("date")
    by_month = materialize(
        updates.withColumn(
            "arrival", F.year(arrival_date) * 100 + F.month(arrival_date)
        ),
        partition_by="arrival",
    )
    months = sorted(
        row.arrival for row in by_month.select("arrival").distinct().collect()
    ) or [0]
    return {
        month: by_month.filter(F.col("arrival") == month).drop("arrival")
        for month in months
    }
