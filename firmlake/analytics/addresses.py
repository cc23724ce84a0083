"""Reports on shared addresses and previous occupants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.establishments import is_active, is_closed, street_address
from firmlake.operators.ranking import top_per_group
from firmlake.operators.relate import lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY
from firmlake.sources.scratch import materialize

ADDRESS_KEY = ("cod_municipio", "logradouro", "numero")


def _select_with_address(establishments: DataFrame, *columns: str) -> DataFrame:
    with_address = establishments.select(street_address().alias("address"), *columns)
    return with_address.filter(F.col("address").isNotNull()).select(
        "address.*", *columns
    )


def find_shared_addresses(establishments: DataFrame, min_companies: int) -> DataFrame:
    """Return addresses shared by at least ``min_companies`` companies, with counts and first and last openings."""
    with_address = _select_with_address(
        establishments, *ESTABLISHMENT_KEY, "cod_cnaes", "dt_inicio"
    )
    address_stats = with_address.groupBy(*ADDRESS_KEY).agg(
        F.count_distinct("cnpj").alias("companies"),
        F.count_distinct(*ESTABLISHMENT_KEY).alias("establishments"),
        F.count_distinct("cod_cnaes").alias("activities"),
        F.min("dt_inicio").alias("first_opening"),
        F.max("dt_inicio").alias("last_opening"),
    )
    return address_stats.filter(F.col("companies") >= min_companies)


def shared_addresses(
    spark: SparkSession, extract_dir: str, min_companies: int = 3
) -> DataFrame:
    """Find addresses shared by active companies, such as virtual offices that inflate a municipality's count."""
    return find_shared_addresses(
        Extract(spark, extract_dir).active_establishments(), min_companies
    )


def find_predecessors(establishments: DataFrame) -> DataFrame:
    """Match each active establishment to the last other company to close at its address on or before its opening.

    This is an as-of join that excludes matches within the same company. The window over each address therefore
    forward-fills two closures: the latest one, and the latest from a different company than that one. Each
    window partition has at most three rows per day, regardless of how many establishments share the address.
    """
    with_address = materialize(
        _select_with_address(
            establishments,
            *ESTABLISHMENT_KEY,
            "st_cadastral",
            "dt_st_cadastral",
            "dt_inicio",
        )
    )
    openings = with_address.filter(is_active()).select(
        *ADDRESS_KEY, *ESTABLISHMENT_KEY, F.col("dt_inicio").alias("day")
    )
    address_day_key = [*ADDRESS_KEY, "day"]
    closures = (
        with_address.filter(is_closed())
        .groupBy(*ADDRESS_KEY, F.col("dt_st_cadastral").alias("day"), "cnpj")
        .agg(F.min("cnpj_ordem").alias("cnpj_ordem"))
    )
    candidates = top_per_group(
        closures, address_day_key, [F.asc("cnpj")], 2, "place"
    ).select(
        *address_day_key, "place", F.struct("day", *ESTABLISHMENT_KEY).alias("closure")
    )
    events = candidates.unionByName(
        openings.select(*address_day_key).distinct(), allowMissingColumns=True
    )

    address_window = Window.partitionBy(*ADDRESS_KEY).orderBy(
        "day", F.desc_nulls_last("place")
    )
    other_company_closure = F.when(
        F.col("before.cnpj") != F.col("closure.cnpj"), F.col("before")
    )
    latest_closures = (
        events.withColumn(
            "latest", F.last("closure", ignorenulls=True).over(address_window)
        )
        .withColumn("before", F.lag("latest").over(address_window))
        .withColumn(
            "latest_other",
            F.last(other_company_closure, ignorenulls=True).over(address_window),
        )
        .filter(F.col("closure").isNull() & F.col("latest").isNotNull())
        .select(*address_day_key, "latest", "latest_other")
    )
    predecessor = F.when(
        F.col("latest.cnpj") != F.col("cnpj"), F.col("latest")
    ).otherwise(F.col("latest_other"))
    return (
        lookup_join(openings, latest_closures, address_day_key)
        .filter(predecessor.isNotNull())
        .select(
            *ESTABLISHMENT_KEY,
            F.col("day").alias("dt_inicio"),
            predecessor["cnpj"].alias("previous_cnpj"),
            predecessor["cnpj_ordem"].alias("previous_ordem"),
            F.datediff("day", predecessor["day"]).alias("gap_days"),
        )
    )


def address_predecessors(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Link each active establishment to the company that previously occupied its address."""
    return find_predecessors(Extract(spark, extract_dir).establishments())
