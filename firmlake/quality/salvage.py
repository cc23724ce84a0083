"""Recovery of rejected establishments through format normalization and conservative imputation.

Silver validates values as delivered. Many rejected rows only use a different format, or lack a value that
can be derived from other records: a postcode belongs to one municipality, and a municipality to one state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.numbers import parse_int_code
from firmlake.functions.text import is_digits, is_member
from firmlake.operators.columns import convert_columns
from firmlake.operators.relate import lookup_join, mode_per_group
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import (
    CHECKED_COLUMNS,
    conform_establishments,
    is_valid_establishment,
)
from firmlake.quality.quarantine import rejected_establishments
from firmlake.register import ABROAD, ESTABLISHMENT_KEY, ESTABLISHMENTS, STATES
from firmlake.sources.scratch import materialize
from firmlake.sources.tables import QUARANTINE, Layout, write_stage

# Impute a missing value only if the group's mode covers at least this fraction of its valid rows.
MIN_AGREEMENT = 0.9


def repair_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return rejected rows that pass validation after repair, as strings, with their original rejection ``reasons``."""
    valid_df = conform_establishments(bronze_df, normalize_case=True)
    locations_df = materialize(valid_df.select(_postcode_area(), "cod_municipio", "uf"))
    repaired_df = _normalize_formats(rejected_establishments(bronze_df)).select(
        "*", _postcode_area()
    )
    repaired_df = _impute_from_mode(
        repaired_df, locations_df, "cod_municipio", by="postcode_area"
    )
    repaired_df = _impute_from_mode(repaired_df, locations_df, "uf", by="cod_municipio")
    return repaired_df.filter(is_valid_establishment()).select(
        *bronze_df.columns, "reasons"
    )


def _postcode_area() -> Column:
    return F.when(is_digits("cep", 8), F.substring("cep", 1, 5)).alias("postcode_area")


def _normalize_formats(df: DataFrame) -> DataFrame:
    """Trim padding, restore leading zeros and remove dashes from dates. An invalid ``uf`` becomes null."""
    status = parse_int_code("st_cadastral")
    state = F.trim("uf")
    date_exprs = {
        column: F.regexp_replace(
            F.trim(column), r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1$2$3"
        )
        for column in ("dt_inicio", "dt_st_cadastral")
    }
    code_exprs = {
        "st_cadastral": F.when(status < 100, F.lpad(status.cast("string"), 2, "0")),
        "uf": F.when(is_member(state, [*STATES, ABROAD]), state),
    }
    return convert_columns(df, date_exprs | code_exprs)


def _impute_from_mode(
    df: DataFrame, reference_df: DataFrame, column: str, by: str
) -> DataFrame:
    mode_df = mode_per_group(
        reference_df.filter(F.col(by).isNotNull()), [by], column, "usual", "agreement"
    )
    lookup_df = mode_df.filter(F.col("agreement") >= MIN_AGREEMENT).drop("agreement")
    return (
        lookup_join(df, lookup_df, [by], "left")
        .withColumn(column, F.coalesce(column, "usual"))
        .drop("usual")
    )


def salvage_rejected_establishments(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Write successfully repaired establishments to quarantine for review; return their checked columns."""
    repaired_df = repair_rejected_rows(
        Extract(spark, extract_dir).landed(ESTABLISHMENTS)
    )
    stored_df = write_stage(
        repaired_df, Layout.at(spark, root), QUARANTINE, "salvaged_establishments"
    )
    return stored_df.select(*ESTABLISHMENT_KEY, *CHECKED_COLUMNS, "reasons")
