"""Reports on the updates since an extract: status transitions, relocations and arrival delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.changes.updates import (
    VERSION_COLUMNS,
    is_removal,
    read_updates,
    filter_valid_updates,
)
from firmlake.functions.dates import month_label
from firmlake.functions.establishments import status_label
from firmlake.operators.relate import attach_names, count_by
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import type_establishments
from firmlake.register import ESTABLISHMENT_KEY, MUNICIPALITIES

# Placeholder status for an establishment that is not yet, or no longer, in the register.
ABSENT = "Ausente"

DEADLINE_HOURS = {
    "within_hour": 1,
    "within_day": 24,
    "within_week": 7 * 24,
    "within_30_days": 30 * 24,
}


def build_before_after_states(
    establishments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each establishment's ``(status, cod_municipio)`` before and after the updates, or null where absent.

    Duplicate extract rows resolve to the latest status date, and valid updates to the latest version. A single
    aggregation deduplicates both inputs, which avoids a join.
    """
    state = F.struct(status_label().alias("status"), "cod_municipio")
    base = establishments.select(
        *ESTABLISHMENT_KEY,
        F.struct("dt_st_cadastral", state.alias("state")).alias("row"),
    )
    changes = type_establishments(filter_valid_updates(updates)).select(
        *ESTABLISHMENT_KEY,
        F.struct(*VERSION_COLUMNS, F.when(~is_removal(), state).alias("state")).alias(
            "change"
        ),
    )
    before = F.max("row")["state"]
    latest_change = F.max("change")
    after = F.when(latest_change.isNull(), before).otherwise(latest_change["state"])
    combined = base.unionByName(changes, allowMissingColumns=True)
    return combined.groupBy(*ESTABLISHMENT_KEY).agg(
        before.alias("before"), after.alias("after")
    )


def count_transitions(states: DataFrame) -> DataFrame:
    """Count ``build_before_after_states`` rows per status pair, with each pair's share of its original status."""
    statuses = [
        F.coalesce(f"{side}.status", F.lit(ABSENT)).alias(f"status_{side}")
        for side in ("before", "after")
    ]
    counts = count_by(
        states.filter("before IS NOT NULL OR after IS NOT NULL"),
        statuses,
        "establishments",
    )
    status_before_total = F.sum("establishments").over(
        Window.partitionBy("status_before")
    )
    return counts.withColumn("share", F.col("establishments") / status_before_total)


def status_transitions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count establishments by status transition since the extract."""
    extract = Extract(spark, extract_dir)
    return count_transitions(
        build_before_after_states(extract.establishments(), read_updates(extract))
    )


def count_moves(states: DataFrame, municipality_names: DataFrame) -> DataFrame:
    """Count relocations into and out of each municipality from the output of ``build_before_after_states``."""
    deltas = states.filter("before.cod_municipio != after.cod_municipio").selectExpr(
        "stack(2, after.cod_municipio, 1, before.cod_municipio, -1) AS (cod_municipio, gain)"
    )
    gain = F.col("gain")
    relocations = deltas.groupBy("cod_municipio").agg(
        F.count_if(gain > 0).alias("moved_in"),
        F.count_if(gain < 0).alias("moved_out"),
        F.sum(gain).alias("net_gain"),
    )
    return attach_names(
        relocations, municipality_names, "cod_municipio", "municipio", how="left"
    )


def relocations_by_municipality(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count each municipality's establishments gained and lost by relocation, excluding openings and closures."""
    extract = Extract(spark, extract_dir)
    return count_moves(
        build_before_after_states(extract.establishments(), read_updates(extract)),
        extract.names(MUNICIPALITIES),
    )


def arrival_delays(updates: DataFrame) -> DataFrame:
    """Return the share received by each deadline and the maximum delay, per effective month and change kind."""
    deduped = updates.select(*VERSION_COLUMNS, "received_at", "change_kind").distinct()
    shares = (
        F.expr(
            f"count_if(received_at <= changed_at + INTERVAL {hours} HOURS) / count(*)"
        ).alias(name)
        for name, hours in DEADLINE_HOURS.items()
    )
    delay_days = F.datediff(
        F.col("received_at").cast("date"), F.col("changed_at").cast("date")
    )
    return deduped.groupBy(
        month_label("changed_at").alias("ano_mes"), "change_kind"
    ).agg(
        F.count("*").alias("updates"),
        *shares,
        F.max(delay_days).alias("longest_delay_days"),
    )


def update_arrival_delays(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report update arrival delays, which indicate when a month's figures can be considered final."""
    return arrival_delays(read_updates(Extract(spark, extract_dir)))
