"""Row count reconciliation between bronze establishments and every published mart."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import is_false_or_null
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.plans.gold import ensure_silver_tables, publish, get_silver_inputs
from firmlake.plans.marts import MARTS
from firmlake.plans.recipes import is_valid_establishment
from firmlake.register import ESTABLISHMENTS
from firmlake.sources.tables import GOLD, SILVER, Layout, read_lake_table, write_stage

METRIC_COLUMNS = ("bronze_rows", "rejected_rows", "unmatched_rows", "mart_total")


class MartReconciliationError(RuntimeError):
    """Raised when a published mart's totals do not reconcile with its source extract."""


def reconcile(extract: Extract, layout: Layout) -> DataFrame:
    """Write and return a per-mart report comparing the bronze row count with rejected, unmatched and mart totals.

    The three totals are computed independently from bronze, silver and gold. If they do not sum to the bronze
    row count, the written report shows the mismatch and ``MartReconciliationError`` is raised.
    """
    spark = extract.spark
    metric_dfs = [
        _count_rejected_in_bronze(extract),
        _count_unmatched_in_silver(spark, layout),
    ]
    for mart in MARTS:
        mart_df = read_lake_table(spark, layout, GOLD, mart.name)
        metric_dfs.append(
            mart_df.select(
                F.lit(mart.name).alias("mart"), F.col(mart.total).alias("mart_total")
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    totals_df = (
        combined_df.groupBy("mart")
        .agg(*(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS))
        .fillna(0)
    )

    report_df = write_stage(totals_df, layout, GOLD, "mart_reconciliation")
    mismatches = report_df.filter(
        "bronze_rows != rejected_rows + unmatched_rows + mart_total"
    ).take(len(MARTS))
    if mismatches:
        raise MartReconciliationError(
            f"marts do not balance: {[row.asDict() for row in mismatches]}"
        )
    return report_df


def _count_rejected_in_bronze(extract: Extract) -> DataFrame:
    totals_df = extract.landed(ESTABLISHMENTS).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(is_false_or_null(is_valid_establishment())).alias("rejected_rows"),
    )
    return totals_df.withColumn("mart", F.explode(F.lit([mart.name for mart in MARTS])))


def _count_unmatched_in_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    fact_df = read_lake_table(spark, layout, SILVER, ESTABLISHMENTS.name)
    for spec in get_silver_inputs(MARTS)[1:]:
        lookup_df = read_lake_table(spark, layout, SILVER, spec.name).select(
            spec.key, F.lit(True).alias(spec.name)
        )
        fact_df = lookup_join(fact_df, lookup_df, [spec.key], "left")
    totals_df = fact_df.agg(
        *(
            F.count_if(F.col(mart.code_list.name).isNull()).alias(mart.name)
            for mart in MARTS
            if mart.code_list
        )
    )
    return totals_df.unpivot([], totals_df.columns, "mart", "unmatched_rows")


def mart_reconciliation(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the five marts from an extract and reconcile them against it."""
    extract = Extract(spark, extract_dir)
    layout = ensure_silver_tables(extract, root, MARTS)
    publish(spark, layout)
    return reconcile(extract, layout)
