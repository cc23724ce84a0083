"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a single large basket that occurs often enough makes it enumerate every
subset of that basket. Here itemsets are extended one item at a time, and infrequent ones are pruned at each level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relate import count_by, lookup_join
from firmlake.session import shuffle_partitions
from firmlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

# Larger itemsets have too many prefix rows to shuffle, and each row has little fan-out left.
MAX_REPARTITION_ITEMSET_SIZE = 2


def deduplicate_baskets(df: DataFrame, items: Column) -> tuple[DataFrame, int]:
    """Deduplicate baskets of distinct ``items`` into ``(items, copies)``; also return the total basket count."""
    baskets = count_by(
        df.select(F.sort_array(items).alias("items")), ["items"], "copies"
    )
    materialized, total = materialize_with_metric(baskets, F.sum("copies"))
    return materialized, total or 0


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> dict[int, DataFrame]:
    """Return the itemsets that occur in at least ``min_baskets`` baskets, keyed by size up to ``max_size``.

    Each DataFrame has the columns ``item1 < item2 < ..., baskets``.

    A prefix row is one frequent itemset within one basket, plus the subsequent ``items`` that can extend it.
    Prefix rows outnumber both baskets and counts, so they are recomputed for each size instead of materialized.
    A large basket takes only a few bytes but explodes into millions of rows, so prefix rows are repartitioned
    by itemset before they are exploded.
    """
    singletons = baskets.select(F.explode("items").alias("item1"), "copies")
    itemsets = {1: materialize(_frequent(singletons, ["item1"], min_baskets))}
    prefixes = _prune_infrequent_items(baskets, itemsets[1])
    item_cols = []
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            *item_cols,
            "items",
            "copies",
            F.posexplode("items").alias("place", f"item{size}"),
        )
        item_cols = [*item_cols, f"item{size}"]
        if size > 1:
            frequent = _frequent(candidates, item_cols, min_baskets)
            itemsets[size] = materialize(frequent) if size < max_size else frequent
            candidates = lookup_join(candidates, itemsets[size], item_cols, "left_semi")
        remaining_items = F.slice("items", F.col("place") + 2, F.size("items"))
        prefixes = candidates.withColumn("items", remaining_items).filter(
            F.size("items") > 0
        )
        if size <= MAX_REPARTITION_ITEMSET_SIZE:
            prefixes = prefixes.repartition(
                shuffle_partitions(baskets.sparkSession), *item_cols, "items"
            )
    return itemsets


def _frequent(rows: DataFrame, members: list[str], min_baskets: int) -> DataFrame:
    return (
        rows.groupBy(*members)
        .agg(F.sum("copies").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _prune_infrequent_items(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Drop infrequent items and deduplicate the baskets again. Materializing first keeps the basket IDs stable."""
    with_ids = materialize(
        baskets.withColumn("basket", F.monotonically_increasing_id())
    )
    items = with_ids.select("basket", "copies", F.explode("items").alias("item1"))
    grouped = lookup_join(items, frequent_items, ["item1"], "left_semi").groupBy(
        "basket", "copies"
    )
    pruned = grouped.agg(F.sort_array(F.collect_list("item1")).alias("items")).filter(
        F.size("items") > 1
    )
    deduplicated = materialize(
        pruned.groupBy("items").agg(F.sum("copies").alias("copies"))
    )
    release_materialized(with_ids)
    return deduplicated
