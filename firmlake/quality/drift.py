"""Data drift detection between a new delivery and the extract that it is about to replace.

A refresh fully overwrites every table, so a delivery with a missing region or a changed code scheme would go
straight to the dashboards. Its rows may all be valid, with the problem visible only in their distribution.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import is_false_or_null
from firmlake.functions.establishments import division
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import is_valid_establishment
from firmlake.register import ESTABLISHMENTS
from firmlake.sources.archive import (
    RECORD_LINES_TABLE,
    parse_archived_records,
    read_delivery_lines,
)

# Conventional thresholds for the population stability index (PSI).
SHIFTED_FROM, DIFFERENT_FROM = 0.1, 0.25

# Added to every count, so that a value present on only one side does not make the PSI infinite.
SMOOTHING = 0.5


def drift_features() -> dict[str, Column]:
    """Return the features monitored for drift, as expressions over bronze establishments."""
    return {
        "status": F.col("st_cadastral"),
        "state": F.upper("uf"),
        "division": division(),
        "opening_decade": F.substring("dt_inicio", 1, 3),
        "head_office_or_branch": F.col("identificador_mtz_fil"),
        "has_trade_name": F.col("nome").isNotNull(),
        "is_rejected": is_false_or_null(is_valid_establishment()),
    }


def measure_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index and ``verdict`` between two bronze establishment tables."""
    features = [
        feature.cast("string").alias(name) for name, feature in drift_features().items()
    ]
    combined_df = old_df.select(F.lit(False).alias("is_new"), *features).union(
        new_df.select(F.lit(True), *features)
    )
    counts_df = (
        combined_df.unpivot("is_new", None, "trait", "value")
        .groupBy("trait", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    # PSI is the sum of (new share - old share) * ln(new share / old share). The total row counts cancel
    # out of the logarithm, so one aggregation is enough, with no second pass to compute the shares.
    old_count = F.col("old") + SMOOTHING
    new_count = F.col("new") + SMOOTHING
    log_ratio = F.log(new_count / old_count)
    psi = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        old_count * log_ratio
    ) / F.sum(old_count)
    verdict = (
        F.when(psi < SHIFTED_FROM, "stable")
        .when(psi < DIFFERENT_FROM, "shifted")
        .otherwise("different")
    )
    return counts_df.groupBy("trait").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.count_if(F.col("new") == 0).alias("vanished_values"),
        F.count_if(F.col("old") == 0).alias("new_values"),
        psi.alias("stability_index"),
        verdict.alias("verdict"),
    )


def delivery_drift(
    spark: SparkSession, delivery_dir: str, extract_dir: str = ""
) -> DataFrame:
    """Compare the establishments in a delivery or its archive with the bronze table before it is overwritten.

    If ``extract_dir`` is omitted, the bronze tables are read from ``delivery_dir``.
    """
    incoming_df = parse_archived_records(
        read_delivery_lines(spark, delivery_dir, [RECORD_LINES_TABLE]), ESTABLISHMENTS
    )
    return measure_drift(
        Extract(spark, extract_dir or delivery_dir).landed(ESTABLISHMENTS), incoming_df
    )
