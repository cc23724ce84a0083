"""Approximate queries using fixed-size sketches or sampling, for when exact results are not required."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division, email_address
from firmlake.operators.rows import drop_missing_values
from firmlake.operators.sampling import sample_each_stratum
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.sources.scratch import materialize_with_metric
from firmlake.sources.tables import GOLD, Layout, write_stage

# 2**14 HyperLogLog buckets take at most 16 KiB and have a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The count error of a frequent-items sketch with m counters is at most FREQUENT_ITEMS_ERROR * rows / m.
FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are merged in this many groups so that no single task has to read them all.
MERGE_GROUPS = 512


def sketch_companies(establishments: DataFrame) -> DataFrame:
    """Count establishments and build a mergeable HyperLogLog sketch of companies per state and division."""
    return establishments.groupBy("uf", division()).agg(
        F.count("*").alias("establishments"),
        F.hll_sketch_agg("cnpj", SKETCH_BITS).alias("sketch"),
    )


def estimate_companies(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct companies per state and division, with subtotals and a grand total."""
    return sketches.cube("uf", "division").agg(
        F.sum("establishments").alias("establishments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"),
    )


def approx_distinct_companies(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Store sketches of the active companies and estimate all totals from the stored sketches alone."""
    sketches = sketch_companies(Extract(spark, extract_dir).active_establishments())
    return estimate_companies(
        write_stage(sketches, Layout.at(spark, root), GOLD, "company_sketches")
    )


def estimate_capital_percentiles(
    companies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate share capital percentiles per company size, ignoring missing values."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentiles_by_size = (
        drop_missing_values(companies, ["capital_social"])
        .groupBy("porte_empresa")
        .agg(
            F.count("*").alias("companies"),
            F.percentile_approx("capital_social", fractions, PERCENTILE_ACCURACY).alias(
                "capital"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    exploded = percentiles_by_size.select(
        "porte_empresa", "companies", F.inline(F.arrays_zip("percentile", "capital"))
    )
    return exploded.select("porte_empresa", "percentile", "companies", "capital")


def approx_capital_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate percentiles of share capital per company size over the whole register."""
    return estimate_capital_percentiles(Extract(spark, extract_dir).companies())


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find heavy hitters: all values above ``min_share`` of the non-null rows, and none below half that share.

    A single pass builds one sketch per group of partitions, and the groups' top-k counts are summed. Sketch
    error and top-k truncation can each skew a value's share by up to ``min_share / 8``, so the reporting
    threshold is ``0.75 * min_share``.
    """
    k = math.ceil(8 / min_share)
    top_k = F.expr(f"approx_top_k(value, {k}, {math.ceil(FREQUENT_ITEMS_ERROR * k)})")
    values = df.select(value.alias("value")).filter(F.col("value").isNotNull())
    groups = values.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("tasks"))
    top_k_lists, total_rows = materialize_with_metric(
        groups.agg(top_k.alias("top"), F.count("*").alias("rows")), F.sum("rows")
    )
    estimates = (
        top_k_lists.select(F.inline("top"))
        .groupBy("item")
        .sum("count")
        .toDF("value", "estimated_rows")
    )
    with_total = estimates.withColumn("total_rows", F.lit(total_rows).cast("long"))
    return with_total.filter(
        F.col("estimated_rows") > 0.75 * min_share * F.col("total_rows")
    )


def approx_frequent_emails(
    spark: SparkSession, extract_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find email addresses shared by many establishments, typically their bookkeeper's."""
    raw_establishments = Extract(spark, extract_dir).landed(ESTABLISHMENTS)
    return find_frequent_values(
        raw_establishments, email_address(), min_share
    ).withColumnRenamed("value", "email")


def stratified_audit_sample(
    spark: SparkSession, extract_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of establishments, stratified by state and status, for manual review."""
    strata = ["uf", "st_cadastral"]
    population = (
        Extract(spark, extract_dir).establishments().select(*strata, *ESTABLISHMENT_KEY)
    )
    return sample_each_stratum(population, strata, one_in, seed)
