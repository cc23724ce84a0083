"""Operators that rename or convert columns. Each is a single projection and never shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.conditions import code_label
from firmlake.functions.dates import compact_date, month_label
from firmlake.functions.numbers import decimal_number, parse_int_code
from firmlake.functions.text import strip_accents


def assign_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign column names by position; raise ``ValueError`` if the column count differs."""
    current_names = df.columns
    if len(current_names) != len(names):
        raise ValueError(
            f"expected {len(names)} columns ({', '.join(names)}), found {len(current_names)}"
        )
    return df if current_names == list(names) else df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike ``withColumnsRenamed``, this raises if a column is missing."""
    _require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def convert_columns(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns in place. Unlike ``withColumns``, this raises if a column is missing."""
    _require_columns(df, conversions)
    return df.withColumns(dict(conversions))


def map_characters(df: DataFrame, column: str, source: str, target: str) -> DataFrame:
    """Translate ``source`` characters to ``target`` characters by position, deleting those with no counterpart."""
    return convert_columns(df, {column: F.translate(column, source, target)})


def fold_accents(df: DataFrame, column: str, as_name: str | None = None) -> DataFrame:
    """Strip accents from letters, in place or as the new column ``as_name``."""
    return df.withColumn(as_name or column, strip_accents(column))


def parse_decimal(
    df: DataFrame, column: str, decimal_separator: str = ","
) -> DataFrame:
    """Parse strings such as ``1000,50`` as doubles; malformed values become null."""
    return convert_columns(df, {column: decimal_number(column, decimal_separator)})


def parse_compact_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ``yyyyMMdd`` strings as dates; invalid dates become null."""
    return convert_columns(df, {column: compact_date(column) for column in columns})


def to_int_code(df: DataFrame, column: str, as_name: str | None = None) -> DataFrame:
    """Convert a zero-padded code to an integer, in place or as the new column ``as_name``."""
    return df.withColumn(as_name or column, parse_int_code(column))


def with_year_month(df: DataFrame, column: str, as_name: str) -> DataFrame:
    """Add the ``yyyy-MM`` month of a date column."""
    return df.withColumn(as_name, month_label(column))


def label_codes(
    df: DataFrame,
    column: str,
    labels: Mapping[Any, str],
    default: str | None,
    as_name: str,
) -> DataFrame:
    """Add the label for each code; unmapped codes and nulls get ``default``."""
    return df.withColumn(as_name, code_label(column, labels, default))


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
