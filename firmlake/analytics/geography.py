"""Reports on the geographic distribution of companies and regional specialisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.conditions import code_label
from firmlake.functions.establishments import division, region
from firmlake.operators.distinct import count_with_subtotals
from firmlake.operators.neighbours import nearest_by_cosine
from firmlake.operators.ranking import with_position
from firmlake.operators.relate import count_by, descending, lookup_join
from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans.extract import Extract
from firmlake.register import BRANCH, HEAD_OFFICE
from firmlake.sources.scratch import materialize

# Maps the grouping id (bitmask of omitted columns) of a rollup over (region, uf, cod_municipio) to its level.
GEO_LEVELS = {0b000: "municipality", 0b001: "state", 0b011: "region", 0b111: "country"}


def roll_up_by_geography(establishments: DataFrame) -> DataFrame:
    """Count establishments and distinct companies at municipality, state, region and country level."""
    geo_columns = ["region", "uf", "cod_municipio"]
    return count_with_subtotals(
        establishments.withColumn("region", region()), geo_columns, "cnpj", cube=False
    ).select(
        code_label("rolled_up", GEO_LEVELS).alias("geo_level"),
        *geo_columns,
        F.col("rows").alias("establishments"),
        F.col("members").alias("companies"),
    )


def operating_companies_rollup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count distinct active companies per area at every geographic level."""
    return roll_up_by_geography(Extract(spark, extract_dir).active_establishments())


def rank_municipalities(establishments: DataFrame) -> DataFrame:
    """Return each municipality's establishment count, state and national ranks, and share of the state total."""
    keys = ["uf", "cod_municipio"]
    ranked = with_position(
        count_by(establishments, keys, "total"), descending("total", keys), "position"
    )
    state_window = Window.partitionBy("uf")
    rank_window = state_window.orderBy("position")
    state_total = F.sum("total").over(state_window)
    return ranked.select(
        *keys,
        "total",
        F.row_number().over(rank_window).alias("state_rank"),
        F.col("position").cast("int").alias("national_rank"),
        (F.col("total") / state_total).alias("state_share"),
        (F.sum("total").over(rank_window) / state_total).alias("running_share"),
    )


def municipality_concentration(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Measure how concentrated each state's active establishments are in its largest municipalities."""
    return rank_municipalities(Extract(spark, extract_dir).active_establishments())


def location_quotients(establishments: DataFrame) -> DataFrame:
    """Compute location quotients: a division's share within a municipality divided by its national share.

    ``concentration`` is the municipality's Herfindahl index, the sum of its squared shares.
    """
    counts = materialize(
        count_by(establishments, ["cod_municipio", division()], "total")
    )
    grand_total = counts.agg(F.sum("total")).scalar()
    national_shares = counts.groupBy("division").agg(
        (F.sum("total") / grand_total).alias("national_share")
    )
    municipality_window = Window.partitionBy("cod_municipio")
    local_shares = counts.withColumn(
        "local_share", F.col("total") / F.sum("total").over(municipality_window)
    )
    return lookup_join(local_shares, national_shares, ["division"]).withColumns(
        {
            "location_quotient": F.col("local_share") / F.col("national_share"),
            "concentration": F.sum(F.col("local_share") ** 2).over(municipality_window),
        }
    )


def activity_location_quotient(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Measure how specialised each municipality's active establishments are in each activity division."""
    return location_quotients(Extract(spark, extract_dir).active_establishments())


def similar_municipalities(
    spark: SparkSession, extract_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each municipality's nearest neighbours by cosine similarity of active establishments per main activity."""
    activity_counts = count_by(
        Extract(spark, extract_dir).active_establishments(),
        ["cod_municipio", "cod_cnaes"],
        "rows",
    )
    return nearest_by_cosine(activity_counts, neighbours).withColumnRenamed(
        "item", "cod_municipio"
    )


def branch_flows(establishments: DataFrame) -> DataFrame:
    """Count branches and companies by head office state and branch state."""
    establishment_type = F.col("identificador_mtz_fil")
    head_offices = establishments.filter(establishment_type == HEAD_OFFICE).select(
        "cnpj", "cnpj_ordem", "uf"
    )
    head_office_states = deduplicate_by_key(head_offices, ["cnpj"]).select(
        "cnpj", F.col("uf").alias("home_uf")
    )
    branch_counts = (
        establishments.filter(establishment_type == BRANCH)
        .groupBy("cnpj", F.col("uf").alias("branch_uf"))
        .agg(F.count_distinct("cnpj_ordem").alias("branches"))
    )
    flows = (
        branch_counts.join(head_office_states, "cnpj")
        .groupBy("home_uf", "branch_uf")
        .agg(F.sum("branches").alias("branches"), F.count("*").alias("companies"))
    )
    return flows.withColumn(
        "share",
        F.col("branches") / F.sum("branches").over(Window.partitionBy("home_uf")),
    )


def interstate_branch_flows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report active branches by head office state and branch state."""
    return branch_flows(Extract(spark, extract_dir).active_establishments())
