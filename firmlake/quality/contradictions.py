"""Consistency checks for conflicts in the register that the row-level silver rules do not catch."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_matching_names
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.quality.integrity import extract_foreign_key_values
from firmlake.register import (
    BRANCH,
    CATALOGUE,
    LOOKUP_TABLES,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    DatasetSpec,
)


def find_ambiguous_codes(tables: Mapping[DatasetSpec, DataFrame]) -> DataFrame:
    """Find lookup codes with multiple names; report the name silver keeps, the longest and the reference count."""
    lookup_dfs = (
        tables[spec].select(F.lit(spec.name), "*").toDF("target", "code", "name")
        for spec in LOOKUP_TABLES
    )
    grouped = reduce(DataFrame.union, lookup_dfs).distinct().groupBy("target", "code")
    codes_df = grouped.agg(
        F.count("*").alias("names"),
        F.min(F.struct("name"))["name"].alias("chosen_name"),
        F.max(F.struct(F.length("name"), "name"))["name"].alias("longest_name"),
    )
    refs_df = extract_foreign_key_values(tables).filter(
        F.col("target").isin([spec.name for spec in LOOKUP_TABLES])
    )
    ambiguous_df = codes_df.filter("names > 1").join(
        count_by(refs_df, ["target", "code"], "used_by"), ["target", "code"], "left"
    )
    return ambiguous_df.fillna(0, "used_by").withColumnRenamed("target", "dataset")


def code_list_conflicts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find lookup codes with conflicting names, which can leave a mart with a wrong or null name."""
    return find_ambiguous_codes(Extract(spark, extract_dir).landed_tables(CATALOGUE))


def find_conflicting_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with conflicting rows in a table of string columns, and list the columns that differ.

    Duplicate keys are found from the key columns alone, so only their few rows are exploded.
    """
    value_cols = [column for column in df.columns if column not in keys]
    duplicate_keys_df = count_by(df, keys, "row_count").filter("row_count > 1")
    exploded_df = lookup_join(df, duplicate_keys_df, keys).select(
        *keys, "row_count", F.posexplode(F.array(*value_cols))
    )
    value = F.struct("col")
    diffs_df = exploded_df.groupBy(*keys, "row_count", "pos").agg(
        (F.min(value) != F.max(value)).alias("differs")
    )
    column_names = F.transform(
        F.sort_array(F.collect_list("pos")), lambda pos: F.lit(value_cols)[pos]
    )
    return (
        diffs_df.filter("differs")
        .groupBy(*keys, "row_count")
        .agg(F.array_join(column_names, ",").alias("differing_columns"))
    )


def conflicting_establishment_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find establishments with conflicting duplicate rows, each of which is counted in the marts."""
    return find_conflicting_duplicates(
        Extract(spark, extract_dir).landed(ESTABLISHMENTS), ESTABLISHMENT_KEY
    )


def find_impossible_dates(establishments_df: DataFrame, extract_day: date) -> DataFrame:
    """Find establishments with inconsistent dates, listing every failed check in ``findings``."""
    office_type = F.col("identificador_mtz_fil")
    opening_date = F.col("dt_inicio")
    status_date = F.col("dt_st_cadastral")
    founding_dates_df = (
        establishments_df.filter(office_type == HEAD_OFFICE)
        .groupBy("cnpj")
        .agg(F.min(opening_date).alias("founded"))
    )
    violations = {
        "opened_in_future": opening_date > extract_day,
        "status_in_future": status_date > extract_day,
        "status_before_opening": status_date < opening_date,
        "branch_before_head_office": (office_type == BRANCH)
        & (opening_date < F.col("founded")),
    }
    audited_df = lookup_join(
        establishments_df, founding_dates_df, ["cnpj"], "left"
    ).select(
        *ESTABLISHMENT_KEY,
        opening_date,
        status_date,
        "founded",
        all_matching_names(violations).alias("findings")
    )
    return audited_df.filter(F.col("findings") != "")


def date_consistency_audit(
    spark: SparkSession, extract_dir: str, extract_day: date = date(2023, 12, 31)
) -> DataFrame:
    """Find well-formed dates in an impossible order, which distort the openings mart and survival metrics."""
    return find_impossible_dates(
        Extract(spark, extract_dir).establishments(), extract_day
    )
