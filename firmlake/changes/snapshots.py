"""Snapshot diff between two full extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_matching_names
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY, ESTABLISHMENTS

# Serialization markers, in ascending sort order. Each starts with NUL, the lowest character, so a null sorts before
# any string and a prefix sorts before the longer string.
FIELD_SEPARATOR = "\0"
NULL_MARK = f"{FIELD_SEPARATOR}!"
SEPARATOR = f"{FIELD_SEPARATOR},"
ESCAPED_LOWEST = f"{FIELD_SEPARATOR}0"


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ESTABLISHMENT_KEY
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with the differing columns for changed keys.

    Duplicate keys within a snapshot resolve to the smallest row. One aggregation deduplicates and aligns both
    snapshots, so there is a single shuffle and no join. All-string rows are shuffled as delimited strings, because
    Spark's per-field overhead (eight bytes plus padding) exceeds the size of most of these values.
    """
    value_columns = [column for column in old_df.columns if column not in keys]
    all_strings = {
        dtype
        for df in (old_df, new_df)
        for _, dtype in df.select(*value_columns).dtypes
    } == {"string"}

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            (
                _serialize_row(value_columns)
                if all_strings
                else F.struct(*value_columns)
            ).alias(name),
        )

    def get_field(row: Column, column: str) -> Column:
        return (
            _extract_serialized_field(row, value_columns.index(column))
            if all_strings
            else row[column]
        )

    combined = pack_values(old_df, "old").unionByName(
        pack_values(new_df, "new"), allowMissingColumns=True
    )
    aligned = combined.groupBy(*keys).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )
    before, after = F.col("old"), F.col("new")
    changed_columns = all_matching_names(
        {
            column: ~get_field(before, column).eqNullSafe(get_field(after, column))
            for column in value_columns
        }
    )
    return aligned.filter(~before.eqNullSafe(after)).select(
        *keys,
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("difference"),
        F.when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )


def _serialize_row(columns: Sequence[str]) -> Column:
    """Serialize string columns as separator-terminated fields, preserving row equality and sort order."""
    escaped = (
        F.replace(column, F.lit(FIELD_SEPARATOR), F.lit(ESCAPED_LOWEST))
        for column in columns
    )
    return F.concat_ws(
        SEPARATOR,
        *(F.coalesce(value, F.lit(NULL_MARK)) for value in escaped),
        F.lit(""),
    )


def _extract_serialized_field(serialized_row: Column, index: int) -> Column:
    """Return the escaped field at zero-based ``index``. ``split`` would conflate distinct malformed characters."""
    return F.substring_index(
        F.substring_index(serialized_row, SEPARATOR, index + 1), SEPARATOR, -1
    )


def compare_extracts(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """List the establishments that differ between two landed extracts."""
    old_extract = Extract(spark, old_dir)
    new_extract = Extract(spark, new_dir)
    return compare_snapshots(
        old_extract.landed(ESTABLISHMENTS), new_extract.landed(ESTABLISHMENTS)
    )
