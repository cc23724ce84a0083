"""Column profiling for bronze tables. Each profile takes a single scan, regardless of the number of columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import matches
from firmlake.operators.relate import count_by, values_to_df
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENTS, RECORD_TABLES


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "value")


def _include_all_columns(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    return values_to_df(df.sparkSession, "column_name", df.columns).join(
        stats_df, "column_name", "left"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts, maximum length and most frequent value per string column."""
    value, row_count = F.col("value"), F.col("rows")
    frequencies_df = count_by(_unpivot_columns(df), ["column_name", "value"], "rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    stats_df = frequencies_df.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
        F.sum(F.when(F.trim(value) == "", row_count)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_rows"),
    )
    return _include_all_columns(df, stats_df).fillna(
        0, ["null_rows", "blank_rows", "distinct_values", "top_rows"]
    )


def establishment_column_profile(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile all 30 bronze establishment columns as an initial check of a delivery."""
    return profile_columns(Extract(spark, extract_dir).landed(ESTABLISHMENTS))


def audit_inferred_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type that schema inference would give each string column and whether it would drop leading zeros."""
    integer_text = F.col("integer")

    def count_integers(table_name: str) -> DataFrame:
        values_df = _unpivot_columns(tables[table_name]).filter(
            F.col("value").isNotNull()
        )
        checked_df = values_df.withColumn(
            "integer", F.when(matches("value", "[+-]?[0-9]{1,18}"), F.col("value"))
        )
        digits = F.ltrim(integer_text, F.lit("+-"))
        stats_df = checked_df.groupBy("column_name").agg(
            F.count("*").alias("filled"),
            F.count(integer_text).alias("integers"),
            F.count_if(digits.startswith("0") & (digits != "0")).alias("zero_padded"),
            F.count_if(
                ~integer_text.try_cast("long").between(-(2**31), 2**31 - 1)
            ).alias("beyond_int"),
        )
        return (
            _include_all_columns(tables[table_name], stats_df)
            .fillna(0)
            .select(F.lit(table_name).alias("dataset"), "*")
        )

    is_numeric = (F.col("filled") > 0) & (F.col("integers") == F.col("filled"))
    audit_columns = {
        "inferred_type": F.when(~is_numeric, "string")
        .when(F.col("beyond_int") == 0, "int")
        .otherwise("bigint"),
        "loses_zeros": is_numeric & (F.col("zero_padded") > 0),
    }
    return (
        reduce(DataFrame.union, map(count_integers, tables))
        .withColumns(audit_columns)
        .drop("beyond_int")
    )


def inferred_type_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report how schema inference would alter the record tables, which is why bronze stores them as strings."""
    extract = Extract(spark, extract_dir)
    return audit_inferred_types(
        {spec.name: extract.landed(spec) for spec in RECORD_TABLES}
    )
