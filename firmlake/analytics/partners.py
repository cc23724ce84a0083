"""Reports on individual partners and foreign investors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import parse_compact_date_from
from firmlake.functions.establishments import state_bit
from firmlake.network.links import PERSON_KEY, filter_person_partners
from firmlake.operators.relate import attach_names, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import COUNTRIES, FIRST_PLAUSIBLE_YEAR, FOREIGN_PARTNER, PARTNERS


def summarise_partner_portfolios(
    partners: DataFrame, active_establishments: DataFrame, min_companies: int
) -> DataFrame:
    """Summarise active companies, coverage and first entry date per person with at least ``min_companies`` companies.

    Establishments are pre-aggregated by company to avoid a many-to-many join with partners.
    """
    holdings = (
        filter_person_partners(partners)
        .groupBy(*PERSON_KEY, "cnpj")
        .agg(
            F.min(parse_compact_date_from("dt_entrada", FIRST_PLAUSIBLE_YEAR)).alias(
                "entry"
            )
        )
    )
    company_stats = (
        active_establishments.withColumn("state", state_bit())
        .groupBy("cnpj")
        .agg(
            F.count_distinct("cnpj_ordem").alias("sites"),
            F.bit_or("state").alias("states"),
        )
    )
    portfolios = (
        lookup_join(holdings, company_stats, ["cnpj"], "left")
        .groupBy(*PERSON_KEY)
        .agg(
            F.count("*").alias("companies"),
            F.count("sites").alias("operating"),
            F.sum("sites").alias("establishments"),
            F.bit_count(F.bit_or("states")).cast("long").alias("states"),
            F.min("entry").alias("first_entry"),
        )
    )
    return portfolios.filter(F.col("companies") >= min_companies).fillna(0)


def partner_portfolios(
    spark: SparkSession, extract_dir: str, min_companies: int = 2
) -> DataFrame:
    """List people who are partners in several companies, with their active company count and geographic coverage."""
    extract = Extract(spark, extract_dir)
    return summarise_partner_portfolios(
        extract.landed(PARTNERS), extract.active_establishments(), min_companies
    )


def foreign_holdings(
    partners: DataFrame, companies: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Count distinct foreign partners and their companies per country, summing each company's capital once."""
    is_foreign = F.col("identificador_socio") == FOREIGN_PARTNER
    foreign_partners = partners.filter(is_foreign).select(
        "cod_pais", "nome_socio", "cnpj"
    )
    holdings = lookup_join(
        foreign_partners, companies.select("cnpj", "capital_social"), ["cnpj"]
    )
    grouping_sets = [["cod_pais", "nome_socio"], ["cod_pais", "cnpj", "capital_social"]]
    totals = (
        holdings.groupingSets(grouping_sets, *holdings.columns)
        .count()
        .groupBy("cod_pais")
        .agg(
            F.count("nome_socio").alias("partners"),
            F.count("cnpj").alias("companies"),
            F.sum("capital_social").alias("total_capital"),
        )
    )
    with_names = attach_names(totals, country_names, "cod_pais", "pais", how="left")
    return with_names.select(
        "cod_pais", "pais", "partners", "companies", "total_capital"
    )


def foreign_partners_by_country(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the number and total capital of companies with foreign partners, by partner country."""
    extract = Extract(spark, extract_dir)
    return foreign_holdings(
        extract.landed(PARTNERS), extract.companies(), extract.names(COUNTRIES)
    )
