"""Company-level reports on share capital and geographic footprint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import is_active, state_bit
from firmlake.operators.ranking import histogram_median, with_running_total
from firmlake.operators.relate import attach_names, count_by
from firmlake.plans.extract import Extract
from firmlake.register import LEGAL_NATURES, PARTNERS


def capital_distribution(companies: DataFrame, nature_names: DataFrame) -> DataFrame:
    """Compute the total, exact median and top-decile share of positive capital per legal nature and company size."""
    keys = ["cod_natureza_juridica", "porte_empresa"]
    capital = F.col("capital")
    funded_count = F.col("funded")
    histogram = (
        companies.withColumn(
            "capital", F.when(F.col("capital_social") > 0, F.col("capital_social"))
        )
        .groupBy(*keys, capital)
        .agg(F.count("*").alias("companies"), F.count(capital).alias("funded"))
    )
    top_decile_cutoff = F.col("overall") - F.ceil(F.col("overall") / 10)
    top_decile_count = F.greatest(
        F.least(funded_count, F.col("running") - top_decile_cutoff), F.lit(0)
    )
    summary = (
        with_running_total(histogram, keys, "capital", "funded")
        .groupBy(*keys)
        .agg(
            F.sum("companies").alias("companies"),
            F.sum(funded_count).alias("with_capital"),
            F.sum(capital * funded_count).alias("total_capital"),
            histogram_median("capital", "funded").alias("median_capital"),
            (F.sum(capital * top_decile_count) / F.sum(capital * funded_count)).alias(
                "top_tenth_share"
            ),
        )
    )
    with_names = attach_names(
        summary, nature_names, "cod_natureza_juridica", "natureza", how="left"
    )
    return with_names.select(*keys, "natureza", *summary.columns[len(keys) :])


def capital_by_nature_and_size(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Summarise share capital and its concentration per legal nature and company size."""
    extract = Extract(spark, extract_dir)
    return capital_distribution(extract.companies(), extract.names(LEGAL_NATURES))


def summarise_establishments_by_company(establishments: DataFrame) -> DataFrame:
    """Return each company's distinct establishment, state and municipality counts, first opening and main activity.

    A single grouping-sets aggregation deduplicates establishments, municipalities and establishments per activity,
    avoiding skew from large companies. Two more aggregations reduce these to one row per activity, then per company.
    """
    grouping_sets = [
        ["cnpj", "cnpj_ordem"],
        ["cnpj", "cod_municipio"],
        ["cnpj", "cod_cnaes", "cnpj_ordem"],
    ]
    deduplicated = (
        establishments.withColumn("state", state_bit())
        .groupingSets(grouping_sets, "cnpj", "cnpj_ordem", "cod_municipio", "cod_cnaes")
        .agg(
            F.bool_or(is_active()).alias("active"),
            F.bit_or("state").alias("states"),
            F.min("dt_inicio").alias("opened"),
        )
    )
    activity_stats = deduplicated.groupBy("cnpj", "cod_cnaes").agg(
        F.count("cnpj_ordem").alias("sites"),
        F.count(F.when(F.col("active"), F.col("cnpj_ordem"))).alias("active"),
        F.bit_or("states").alias("states"),
        F.count("cod_municipio").alias("municipalities"),
        F.min("opened").alias("opened"),
    )
    is_company_total = F.col("cod_cnaes").isNull()
    return activity_stats.groupBy("cnpj").agg(
        F.sum(F.when(is_company_total, F.col("sites"))).alias("establishments"),
        F.sum(F.when(is_company_total, F.col("active"))).alias("active"),
        F.bit_count(F.bit_or("states")).cast("long").alias("states"),
        F.sum("municipalities").alias("municipalities"),
        F.min("opened").alias("first_opening"),
        F.min(F.when(~is_company_total, F.struct(-F.col("sites"), "cod_cnaes")))[
            "cod_cnaes"
        ].alias("main_activity"),
    )


def summarise_companies(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return one row per company with its establishment summary and distinct partner count."""
    partner_counts = count_by(
        partners.select("cnpj", "nome_socio", "cnpj_cpf_socio").distinct(),
        ["cnpj"],
        "partners",
    )
    company_stats = companies.select("cnpj", "razao_social").join(
        summarise_establishments_by_company(establishments), "cnpj", "left"
    )
    return company_stats.join(partner_counts, "cnpj", "left").fillna(0)


def company_footprint(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Summarise each company's establishments, geographic coverage, main activity and partners in one row."""
    extract = Extract(spark, extract_dir)
    return summarise_companies(
        extract.companies(), extract.establishments(), extract.landed(PARTNERS)
    )
