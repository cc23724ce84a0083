"""Quarantine for rows dropped by the silver rules, stored with rejection reasons for traceability."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import (
    all_matching_names,
    is_false_or_null,
    first_matching_name,
)
from firmlake.functions.text import matches
from firmlake.operators.relate import lookup_join
from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import (
    CHECKED_COLUMNS,
    LEGAL_NATURE_PATTERN,
    establishment_rules,
    is_valid_establishment,
)
from firmlake.plans.silver import refine_dataset
from firmlake.register import COMPANIES, ESTABLISHMENT_KEY, ESTABLISHMENTS
from firmlake.session import run_concurrently
from firmlake.sources.tables import QUARANTINE, Layout, write_stage


def rejected_establishments(bronze_df: DataFrame) -> DataFrame:
    """Return invalid bronze records unchanged, with every failed validation rule listed in ``reasons``."""
    reasons = all_matching_names(
        {name: is_false_or_null(rule) for name, rule in establishment_rules().items()}
    )
    return bronze_df.filter(is_false_or_null(is_valid_establishment())).withColumn(
        "reasons", reasons
    )


def establishment_quarantine(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Split bronze establishments into silver and quarantine; return the quarantined rows' checked columns."""
    extract = Extract(spark, extract_dir)
    layout = Layout.at(spark, root)
    rejected_df = rejected_establishments(extract.landed(ESTABLISHMENTS))
    quarantine_df, _ = run_concurrently(
        spark,
        [
            partial(write_stage, rejected_df, layout, QUARANTINE, ESTABLISHMENTS.name),
            partial(refine_dataset, extract, layout, ESTABLISHMENTS),
        ],
    )
    return quarantine_df.select(*ESTABLISHMENT_KEY, *CHECKED_COLUMNS, "reasons")


def dropped_company_rows(bronze_df: DataFrame, row_id: Column) -> DataFrame:
    """Return every bronze company row excluded from silver, with its ``reason``.

    ``company_lost`` means the row kept by deduplication is invalid, and ``recoverable`` means this row would be
    a valid replacement. ``row_id`` must be deterministic across reads and unique even for exact duplicates.
    """
    error_conditions = {
        "no_name": F.col("razao_social").isNull(),
        "bad_nature": is_false_or_null(
            matches("cod_natureza_juridica", LEGAL_NATURE_PATTERN)
        ),
    }
    checked_df = bronze_df.withColumns(
        {"origin": row_id, "flaw": first_matching_name(error_conditions)}
    )
    error = F.col("flaw")
    is_company_dropped = F.col("company_lost")
    deduplicated_df = deduplicate_by_key(checked_df, ["cnpj"]).select(
        "cnpj", F.col("origin").alias("chosen"), error.isNotNull().alias("company_lost")
    )
    annotated_df = lookup_join(checked_df, deduplicated_df, ["cnpj"]).select(
        *bronze_df.columns,
        "origin",
        F.when(F.col("origin") != F.col("chosen"), "repeat")
        .otherwise(error)
        .alias("reason"),
        is_company_dropped,
        (is_company_dropped & error.isNull()).alias("recoverable"),
    )
    return annotated_df.filter(F.col("reason").isNotNull())


def company_quarantine(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine dropped company rows with their reason, bronze file path and row index; return the main columns."""
    bronze_row_id = F.struct("_metadata.file_path", "_metadata.row_index")
    dropped_df = dropped_company_rows(
        Extract(spark, extract_dir).landed(COMPANIES), bronze_row_id
    )
    stored_df = write_stage(
        dropped_df, Layout.at(spark, root), QUARANTINE, COMPANIES.name
    )
    return stored_df.select(
        "cnpj",
        "razao_social",
        "cod_natureza_juridica",
        "reason",
        "company_lost",
        "recoverable",
    )
