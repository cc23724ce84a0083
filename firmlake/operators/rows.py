"""Row filtering and deduplication operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from firmlake.functions.conditions import all_of
from firmlake.functions.text import as_column, is_member, matches


def drop_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. The null checks are pushed down to the Parquet scan."""
    dtypes = dict(df.dtypes)
    conditions = []
    for column in columns:
        conditions.append(F.col(column).isNotNull())
        if dtypes[column] in ("float", "double"):
            conditions.append(~F.isnan(column))
    return df.filter(all_of(conditions))


def filter_by_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``column`` fully matches the regular expression."""
    return df.filter(matches(column, pattern))


def filter_by_values(
    df: DataFrame, column: str, values: Iterable[str], ignore_case: bool = True
) -> DataFrame:
    """Keep rows where ``column`` is one of ``values``. The original case is preserved in the output."""
    return df.filter(is_member(column, values, ignore_case))


def filter_by_min_year(
    df: DataFrame, columns: Iterable[str], min_year: int
) -> DataFrame:
    """Keep rows where all date ``columns`` fall in ``min_year`` or later."""
    return df.filter(all_of(F.year(column) >= min_year for column in columns))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    *,
    greatest: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Keep each key's smallest (or ``greatest``) row by ``order_by``, then by the other columns. Nulls sort lowest.

    Unlike ``dropDuplicates``, the result is deterministic regardless of partitioning or task retries. The row
    is selected by an aggregation, so each task shuffles one row per key however many duplicates it reads.
    ``count_as`` adds a column with each key's row count before deduplication.
    """
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    if map_cols:
        raise TypeError(
            f"map columns have no order to choose a row by: {', '.join(map_cols)}"
        )
    sort_keys = [
        as_column(sort_key).alias(f"_rank{i}") for i, sort_key in enumerate(order_by)
    ]
    row = F.struct(*sort_keys, *(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(
        (F.max if greatest else F.min)(row).alias("_row"), F.count("*").alias("_n")
    )
    columns = [column if column in keys else f"_row.{column}" for column in df.columns]
    return deduplicated.select(
        *columns, *([F.col("_n").alias(count_as)] if count_as else [])
    )
