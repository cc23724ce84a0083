"""Dashboard tables: a denormalised table for drill-down and a cube over the filter dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.establishments import division, status_label
from firmlake.operators.distinct import count_with_subtotals
from firmlake.operators.relate import attach_names, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import (
    ACTIVITIES,
    COUNTRIES,
    ESTABLISHMENT_KEY,
    LEGAL_NATURES,
    MUNICIPALITIES,
    REASONS,
    DatasetSpec,
)
from firmlake.sources.tables import GOLD, Layout, write_stage

NAME_COLUMNS = {
    LEGAL_NATURES: "natureza",
    MUNICIPALITIES: "municipio",
    ACTIVITIES: "atividade",
    REASONS: "motivo",
    COUNTRIES: "pais",
}
CUBE_DIMENSIONS = ("uf", "status", "division", "porte_empresa")


def enrich_establishments(
    establishments: DataFrame,
    companies: DataFrame,
    name_lookups: Mapping[DatasetSpec, DataFrame],
) -> DataFrame:
    """Left join establishments to their company and the name lookup tables, leaving nulls where there is no match."""
    enriched = lookup_join(establishments, companies, ["cnpj"], "left")
    for spec, output_column in NAME_COLUMNS.items():
        enriched = attach_names(
            enriched, name_lookups[spec], spec.key, output_column, how="left"
        )
    company_columns = ("razao_social", "porte_empresa")
    return enriched.select(
        *ESTABLISHMENT_KEY,
        "uf",
        "st_cadastral",
        *company_columns,
        *NAME_COLUMNS.values()
    )


def establishments_enriched(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Write the denormalised drill-down table to the gold layer and return the stored table."""
    extract = Extract(spark, extract_dir)
    name_lookups = {spec: extract.names(spec) for spec in NAME_COLUMNS}
    enriched = enrich_establishments(
        extract.establishments(), extract.companies(), name_lookups
    )
    return write_stage(
        enriched, Layout.at(spark, root), GOLD, "establishments_enriched"
    )


def build_filter_cube(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Count establishments and distinct companies for all 16 subsets of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask (8, 4, 2, 1) of the omitted dimensions, which distinguishes subtotals from real nulls.
    """
    facts = establishments.select(
        "cnpj", "uf", status_label().alias("status"), division()
    )
    with_company_size = lookup_join(
        facts, companies.select("cnpj", "porte_empresa"), ["cnpj"], "left"
    )
    return count_with_subtotals(
        with_company_size, CUBE_DIMENSIONS, "cnpj", cube=True
    ).select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        F.col("rows").alias("establishments"),
        F.col("members").alias("companies")
    )


def dashboard_cube(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Precompute the counts for every combination of state, status, activity division and company size."""
    extract = Extract(spark, extract_dir)
    return build_filter_cube(extract.establishments(), extract.companies())
