"""Ranks, running totals and medians that avoid sorting a whole table or a skewed group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.relate import lookup_join
from firmlake.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Tasks drop the rest before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def with_position(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order.

    Each range partition is numbered independently and offset by the row counts of the preceding partitions.
    Only those counts, one per shuffle partition, are collected to the driver.
    """
    sliced = _assign_range_slices(df, order_by)
    sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(list(slice_offsets)).cast("array<bigint>")[F.col("_slice")]
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced.withColumn(output_col, offset + local_row_number).drop("_slice")


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, amount_col: str
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``amount_col`` within each group, and ``overall``, the group total.

    ``order_by`` must be unique within a group, as in a histogram.
    """
    sliced = _assign_range_slices(df, [*group_cols, order_by])
    return with_running_total_by_slices(
        sliced, group_cols, F.col("_slice"), [order_by], amount_col
    )


def with_running_total_by_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_id: Column,
    order_by: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Add the same columns as ``with_running_total``, using a caller-supplied ``slice_id``.

    ``slice_id`` must increase with ``order_by`` and produce slices of similar size. A large group spans many
    slices, each summed independently and then offset by the subtotals of the preceding slices.
    """
    sliced = df.withColumn("_slice", slice_id)
    slice_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = sliced.groupBy(*slice_keys).agg(F.sum(amount_col).alias("_subtotal"))
    offsets = subtotals.select(
        *slice_keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("_slice")) - F.col("_subtotal")
        ).alias("_before"),
        F.sum("_subtotal").over(group_window).alias("overall"),
    )
    local_sums = sliced.withColumn(
        "_within",
        F.sum(amount_col).over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
    )
    with_totals = lookup_join(local_sums, offsets, slice_keys).withColumn(
        "running", F.col("_before") + F.col("_within")
    )
    return with_totals.drop("_slice", "_before", "_within")


def histogram_median(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the exact median of a histogram with ``running`` and ``overall`` row counts."""

    def value_at(position: Column) -> Column:
        in_bin = position.between(
            F.col("running") - F.col(count_col) + 1, F.col("running")
        )
        return F.max(F.when(in_bin, F.col(value_col)))

    midpoint = (F.col("overall") + 1) / 2
    return value_at(F.floor(midpoint)) / 2 + value_at(F.ceil(midpoint)) / 2


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into slices of similar size. The bounds are sampled, so materialize to keep them stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
