"""Repairs for known data quality issues in the register's text fields."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import is_mojibake, fix_mojibake
from firmlake.operators.columns import fold_accents, to_int_code
from firmlake.operators.relate import attach_names, count_by
from firmlake.operators.rows import drop_missing_values
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import conform_code_list
from firmlake.register import ACTIVITIES, COMPANIES, ESTABLISHMENTS, MUNICIPALITIES

FIELD_BOUNDARY = '";"'

NAME_COLUMNS = {
    COMPANIES: "razao_social",
    ESTABLISHMENTS: "nome",
    ACTIVITIES: "descricao",
}


def split_merged_fields(bronze_df: DataFrame) -> DataFrame:
    """Split fields merged by a quote parsing error and return only the repaired rows.

    Affected rows have a field boundary inside a value and a null last column. The value is split at the
    first boundary, and all subsequent values shift one column to the right.
    """
    *leading_cols, last_col = bronze_df.columns
    has_boundary = F.concat_ws(" ", *leading_cols).contains(FIELD_BOUNDARY)
    shifted_df = bronze_df.filter(F.col(last_col).isNull() & has_boundary).select(
        F.array(*leading_cols).alias("values")
    )

    values, position = F.col("values"), F.col("place")
    merged_index = (
        F.array_position(
            F.transform(values, lambda value: value.contains(FIELD_BOUNDARY)), True
        )
        - 1
    )
    split_fields = F.transform(
        F.split(values[position], FIELD_BOUNDARY, 2),
        lambda field: F.nullif(field, F.lit("")),
    )
    repaired = F.concat(
        F.slice(values, 1, position),
        split_fields,
        F.slice(values, position + 2, len(leading_cols)),
    )
    repaired_df = shifted_df.withColumn("place", merged_index.cast("int")).select(
        repaired.alias("repaired")
    )
    return repaired_df.selectExpr(
        *(
            f"repaired[{index}] AS {name}"
            for index, name in enumerate(bronze_df.columns)
        )
    )


def repair_shifted_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Repair bronze establishment rows whose trailing values are shifted one column to the left."""
    return split_merged_fields(Extract(spark, extract_dir).landed(ESTABLISHMENTS))


def _extract_all_names(extract: Extract) -> DataFrame:
    """Return ``(dataset, code, original)`` for every non-missing company name, trade name and activity name."""
    tables = extract.landed_tables(list(NAME_COLUMNS))
    name_dfs = (
        tables[spec].select(F.lit(spec.name), spec.key, column)
        for spec, column in NAME_COLUMNS.items()
    )
    return drop_missing_values(
        reduce(DataFrame.union, name_dfs).toDF("dataset", "code", "original"),
        ["original"],
    )


def fold_accents_in_names(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return every distinct company name, trade name and activity name with an accent-free form for searching."""
    return fold_accents(
        _extract_all_names(Extract(spark, extract_dir)).distinct(), "original", "folded"
    )


def repair_garbled_accents(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return names containing mojibake (UTF-8 decoded as ISO-8859-1) alongside the repaired text."""
    mojibake_df = (
        _extract_all_names(Extract(spark, extract_dir))
        .filter(is_mojibake("original"))
        .distinct()
    )
    return mojibake_df.withColumn("repaired", fix_mojibake("original"))


def count_by_municipality_number(
    establishments_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Count establishments by state and municipality, joining on integer codes so that ``169`` matches ``0169``.

    ``recovered`` counts the rows that a join on the string codes would drop.
    """
    join_key = "municipality_number"
    lookup_df = municipalities_df.select("cod_municipio", F.lit(True).alias("listed"))
    counts_df = count_by(establishments_df, ["uf", "cod_municipio"], "rows").join(
        lookup_df, "cod_municipio", "left"
    )
    recovered_count = F.when(F.col("listed"), 0).otherwise(F.col("rows"))
    totals_df = (
        to_int_code(counts_df, "cod_municipio", join_key)
        .groupBy("uf", join_key)
        .agg(F.sum("rows").alias("total"), F.sum(recovered_count).alias("recovered"))
    )
    names_df = conform_code_list(to_int_code(municipalities_df, "cod_municipio"))
    return attach_names(totals_df, names_df, join_key, "municipio").select(
        "uf", join_key, "municipio", "total", "recovered"
    )


def count_by_municipality_numeric_codes(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Build the municipality mart, retaining rows with missing leading zeros or lowercase state codes."""
    extract = Extract(spark, extract_dir)
    return count_by_municipality_number(
        extract.establishments(), extract.names(MUNICIPALITIES)
    )
