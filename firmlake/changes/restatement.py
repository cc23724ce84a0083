"""Bitemporal month-end counts of active establishments: as known at the time and as restated by late updates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.changes.updates import (
    VERSION_COLUMNS,
    is_removal,
    read_updates,
    filter_valid_updates,
)
from firmlake.functions.dates import month_from_number, month_label, month_number
from firmlake.operators.relate import count_by, values_to_df, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ACTIVE_CODE, ESTABLISHMENT_KEY, STATES

# Maps each count to the column holding the first month whose month-end count reflects an update.
TIME_COLUMN_BY_VIEW = {"active_actual": "effective_from", "active_known": "known_from"}


def restate_active_counts(
    active_rows: DataFrame, updates: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Compute actual and as-known month-end counts per state for ``months`` months from an extract's active rows.

    Each count is the extract rows not yet superseded by an update, plus establishments whose latest update is active.
    """
    start_month = month_number(F.lit(first_month))
    exploded_months = F.explode(F.sequence(start_month, start_month + months - 1))
    changes = filter_valid_updates(updates).select(
        *ESTABLISHMENT_KEY,
        *VERSION_COLUMNS,
        F.when(
            ~is_removal() & (F.col("st_cadastral") == ACTIVE_CODE), F.upper("uf")
        ).alias("active_in"),
        month_number(F.col("changed_at").cast("date")).alias("effective_from"),
        month_number(F.greatest("changed_at", "received_at").cast("date")).alias(
            "known_from"
        ),
    )
    zero_counts = values_to_df(active_rows.sparkSession, "uf", STATES).select(
        "uf", exploded_months, *(F.lit(0) for _ in TIME_COLUMN_BY_VIEW)
    )
    partial_counts = (
        _count_unchanged_extract_rows(active_rows, changes, exploded_months)
        .union(_count_latest_active_updates(changes, exploded_months))
        .union(zero_counts)
    )
    totals = partial_counts.groupBy("uf", "month").agg(
        *(F.sum(view).alias(view) for view in TIME_COLUMN_BY_VIEW)
    )
    return totals.select(
        "uf",
        month_label(month_from_number(F.col("month"))).alias("ano_mes"),
        *TIME_COLUMN_BY_VIEW,
    )


def _count_unchanged_extract_rows(
    active_rows: DataFrame, changes: DataFrame, exploded_months: Column
) -> DataFrame:
    """Count extract rows not yet superseded at each month end, scanning once and aggregating before the explode."""
    first_changes = changes.groupBy(*ESTABLISHMENT_KEY).agg(
        *(
            F.min(time_column).alias(time_column)
            for time_column in TIME_COLUMN_BY_VIEW.values()
        )
    )
    counts = count_by(
        lookup_join(active_rows, first_changes, ESTABLISHMENT_KEY, "left"),
        ["uf", *TIME_COLUMN_BY_VIEW.values()],
        "rows",
    )
    unchanged_counts = (
        F.when(F.col(TIME_COLUMN_BY_VIEW[view]) <= F.col("month"), 0)
        .otherwise(F.col("rows"))
        .alias(view)
        for view in TIME_COLUMN_BY_VIEW
    )
    return counts.withColumn("month", exploded_months).select(
        "uf", "month", *unchanged_counts
    )


def _count_latest_active_updates(
    changes: DataFrame, exploded_months: Column
) -> DataFrame:
    month = F.col("month")
    versioned_state = F.struct(*VERSION_COLUMNS, "active_in")
    return (
        changes.withColumn("month", exploded_months)
        .filter(F.col("effective_from") <= month)
        .groupBy(*ESTABLISHMENT_KEY, month)
        .agg(
            *(
                F.max(F.when(F.col(time_column) <= month, versioned_state))[
                    "active_in"
                ].alias(view)
                for view, time_column in TIME_COLUMN_BY_VIEW.items()
            )
        )
        .unpivot("month", list(TIME_COLUMN_BY_VIEW), "view", "uf")
        .filter(F.col("uf").isNotNull())
        .select(
            "uf",
            month,
            *((F.col("view") == view).cast("long") for view in TIME_COLUMN_BY_VIEW),
        )
    )


def month_end_active_counts(
    spark: SparkSession,
    extract_dir: str,
    first_month: date = date(2024, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Restate each state's active establishments at the month ends after an extract."""
    extract = Extract(spark, extract_dir)
    return restate_active_counts(
        extract.active_establishments(), read_updates(extract), first_month, months
    )
