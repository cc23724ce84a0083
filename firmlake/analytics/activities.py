"""Reports on establishments' main and secondary economic activities."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.establishments import all_activities, is_closed
from firmlake.operators.itemsets import deduplicate_baskets, find_frequent_itemsets
from firmlake.operators.ranking import top_per_group
from firmlake.operators.relate import attach_names, count_by, descending, lookup_join
from firmlake.operators.rows import filter_by_pattern
from firmlake.plans.extract import Extract
from firmlake.register import ACTIVITIES, CLOSED_LABEL, STATUS_LABELS

# Code prefix length for each level of the activity classification.
LEVEL_DIGITS = {"division": 2, "group": 3, "class": 5, "subclass": 7}


def leading_activities(
    establishments: DataFrame, activity_names: DataFrame, top: int
) -> DataFrame:
    """Return each municipality's ``top`` main activities, with their share of all its establishments."""
    counts = count_by(establishments, ["cod_municipio", "cod_cnaes"], "total")
    shares = counts.withColumn(
        "share",
        F.col("total") / F.sum("total").over(Window.partitionBy("cod_municipio")),
    )
    top_activities = top_per_group(
        shares,
        ["cod_municipio"],
        descending("total", ["cod_cnaes"]),
        top,
        "activity_rank",
    )
    with_names = attach_names(
        top_activities, activity_names, "cod_cnaes", "descricao", how="left"
    )
    return with_names.select(
        "cod_municipio", "activity_rank", "cod_cnaes", "descricao", "total", "share"
    )


def top_activities_per_municipality(
    spark: SparkSession, extract_dir: str, top: int = 5
) -> DataFrame:
    """List the most common main activities of active establishments in each municipality."""
    extract = Extract(spark, extract_dir)
    return leading_activities(
        extract.active_establishments(), extract.names(ACTIVITIES), top
    )


def statuses_by_activity_level(establishments: DataFrame) -> DataFrame:
    """Pivot establishment counts by status for each activity code, rolling up subclasses to the higher levels."""
    status_conditions = {
        label.lower(): F.col("st_cadastral") == status
        for status, label in STATUS_LABELS.items()
    }
    status_conditions |= {CLOSED_LABEL.lower(): is_closed(), "total": F.lit(True)}
    subclass_counts = establishments.groupBy("cod_cnaes").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        )
    )
    level_codes = [
        F.struct(
            F.lit(level).alias("activity_level"),
            F.substring("cod_cnaes", 1, digits).alias("code"),
        )
        for level, digits in LEVEL_DIGITS.items()
    ]
    levels = filter_by_pattern(subclass_counts, "cod_cnaes", "[0-9]{7}").select(
        F.inline(F.array(*level_codes)), *status_conditions
    )
    return levels.groupBy("activity_level", "code").agg(
        *(F.sum(name).alias(name) for name in status_conditions)
    )


def activity_hierarchy_by_status(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cross-tabulate establishments by status at every level of the activity classification."""
    return statuses_by_activity_level(Extract(spark, extract_dir).establishments())


def activity_roles(establishments: DataFrame) -> DataFrame:
    """Count main occurrences, secondary occurrences and distinct companies per state and activity."""
    activities = establishments.select(
        "uf", "cnpj", F.posexplode(all_activities()).alias("place", "cod_cnaes")
    )
    return activities.groupBy("uf", "cod_cnaes").agg(
        F.count_if(F.col("place") == 0).alias("as_main"),
        F.count_if(F.col("place") > 0).alias("as_secondary"),
        F.count_distinct("cnpj").alias("companies"),
    )


def secondary_activity_reach(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count active establishments by main and secondary activity; the activity mart covers only the main one."""
    return activity_roles(Extract(spark, extract_dir).active_establishments())


def compute_activity_pair_lift(
    establishments: DataFrame, min_together: int
) -> DataFrame:
    """Compute lift for activity pairs that co-occur at least ``min_together`` times."""
    baskets, basket_count = deduplicate_baskets(establishments, all_activities())
    itemsets = find_frequent_itemsets(baskets, min_together, max_size=2)
    pairs = itemsets[2].toDF("code_a", "code_b", "together")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, itemsets[1].toDF(f"code_{side}", f"sets_{side}"), [f"code_{side}"]
        )
    expected_count = F.col("sets_a") / basket_count * F.col("sets_b")
    return pairs.withColumn("lift", F.col("together") / expected_count)


def activity_pair_lift(
    spark: SparkSession, extract_dir: str, min_together: int = 3
) -> DataFrame:
    """Report co-occurrence counts and lift for the activity pairs of active establishments."""
    return compute_activity_pair_lift(
        Extract(spark, extract_dir).active_establishments(), min_together
    )


def activity_bundles(
    establishments: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Find itemsets of three or four activities that meet both the absolute and relative support thresholds."""
    baskets, basket_count = deduplicate_baskets(establishments, all_activities())
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    itemsets = find_frequent_itemsets(baskets, threshold, max_size=4)

    def format_itemsets(size: int) -> DataFrame:
        return itemsets[size].select(
            F.concat_ws(",", *itemsets[size].columns[:size]).alias("activities"),
            F.lit(size).alias("set_size"),
            "baskets",
            (F.col("baskets") / basket_count).alias("support"),
        )

    return format_itemsets(3).union(format_itemsets(4))


def frequent_activity_sets(
    spark: SparkSession,
    extract_dir: str,
    min_baskets: int = 5,
    min_support: float = 0.002,
) -> DataFrame:
    """Find sets of three or four activities that establishments frequently register together."""
    return activity_bundles(
        Extract(spark, extract_dir).establishments(), min_baskets, min_support
    )
