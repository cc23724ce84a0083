"""Exact distinct counts for all the subtotals of a cube or rollup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by


def count_with_subtotals(
    df: DataFrame, dimensions: Sequence[str], member_col: str, *, cube: bool
) -> DataFrame:
    """Count ``rows`` and distinct ``members`` for every group in the cube or rollup of ``dimensions``.

    ``rolled_up`` is the grouping ID: one bit is set per omitted dimension, the first being the most significant.

    A plain distinct count shuffles every member once per subtotal. A member that occurs in a single cell, as
    most companies do, counts once in every enclosing subtotal, so those are pre-aggregated and summed. Only
    multi-cell members need a distinct count. The window processes a member once per cell, not once per row.
    """
    cells = count_by(df, [*dimensions, member_col], "rows")
    in_multiple_cells = F.count("*").over(Window.partitionBy(member_col)) > 1
    preaggregated = (
        cells.withColumn("widespread", F.when(in_multiple_cells, F.col(member_col)))
        .groupBy(*dimensions, "widespread")
        .agg(
            F.sum("rows").alias("rows"),
            (F.count(member_col) - F.count("widespread")).alias("local_members"),
        )
    )
    groups = (
        preaggregated.cube(*dimensions) if cube else preaggregated.rollup(*dimensions)
    )
    return groups.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("rows"),
        (F.sum("local_members") + F.count_distinct("widespread")).alias("members"),
    )
