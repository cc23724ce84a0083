"""Join, aggregation, sorting and partitioning helpers.

No operator forces a broadcast. Spark broadcasts a side when its file size, or its measured size at run time,
is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import all_of


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled specifically for the
    join and nothing downstream relies on that partitioning. A plain join next to an aggregation on the same keys
    reuses the aggregation's shuffle, leaving the hot key in one task. Null-safe equality hashes differently,
    which forces dedicated shuffles for the join. It also means that null keys match each other.
    """
    renamed = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(lookup_key)) for key, lookup_key in renamed.items()
    )
    return facts.join(lookup.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def attach_names(
    df: DataFrame, code_list: DataFrame, key: str, output_col: str, how: str = "inner"
) -> DataFrame:
    """Add the name for the code in column ``key`` from a ``(code, name)`` lookup table with one row per code.

    An inner join drops rows whose code is null or unmatched; ``how="left"`` keeps them with a null name.
    Mismatched key types raise ``TypeError``, because Spark would silently compare the codes as numbers.
    """
    names = code_list.toDF(key, output_col)
    key_type = df.schema[key].dataType
    lookup_type = names.schema[key].dataType
    if key_type != lookup_type:
        raise TypeError(
            f"{key} is {key_type.simpleString()} here but {lookup_type.simpleString()} in the code list"
        )
    return lookup_join(df, names.filter(F.col(key).isNotNull()), [key], how)


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count the rows in each group. Partial aggregation before the shuffle means hot keys add no extra cost."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def mode_per_group(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str, share_col: str
) -> DataFrame:
    """Return each group's mode of ``column`` and its share of the rows. Ties resolve to the smallest value."""
    row_count = F.col("_rows")
    mode = F.min(F.struct(-row_count, column))[column]
    counts = count_by(df, [*keys, column], "_rows")
    return counts.groupBy(*keys).agg(
        mode.alias(output_col), (F.max(row_count) / F.sum(row_count)).alias(share_col)
    )


def descending(column: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Return sort expressions for ``column`` descending, then ``tie_breakers`` ascending for a total order."""
    return [F.desc(column), *(F.asc(name) for name in tie_breakers if name != column)]


def sort_descending(
    df: DataFrame, column: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``column`` descending, then by ``tie_breakers``."""
    return df.orderBy(*descending(column, tie_breakers))


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by ``columns`` into evenly sized partitions for writing.

    ``repartition(columns)`` would send the largest group to a single task. Rebalancing splits a large group
    across tasks according to its size, and the sort keeps each group contiguous when several share a partition.
    """
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns)


def values_to_df(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per value, for reports that must include values missing from the data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
