"""Exact nearest neighbours of sparse count vectors, by tiled matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.ranking import top_per_group
from firmlake.sources.scratch import materialize_with_metric


def nearest_by_cosine(vectors: DataFrame, k: int, block_size: int = 1024) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by cosine similarity, among items that share a feature with it.

    Takes rows of ``(item, feature, weight > 0)`` and returns ``item, neighbour_rank, neighbour, similarity``.
    Similarities are compared to nine decimal places, with ties broken by ascending neighbour.

    A self-join on feature would emit every pair of items once per shared feature. Instead, items are hashed
    into blocks of about ``block_size``, and each task multiplies one block by another and emits only the
    top ``k`` per item for that tile.
    """

    # Nested so that it is pickled by value and runs on executors that do not have this package installed.
    def compute_tile_top_k(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        shared_features = pd.Index(left_pdf["feature"].unique()).intersection(
            right_pdf["feature"].unique()
        )

        def to_matrix(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            pdf = pdf[pdf["feature"].isin(shared_features)]
            row, items = pd.factorize(pdf["item"], sort=True)
            matrix = np.zeros((len(items), len(shared_features)))
            sq_norms = np.zeros(len(items))
            matrix[row, shared_features.get_indexer(pdf["feature"])] = pdf["weight"]
            sq_norms[row] = pdf["square"]
            return items.to_numpy(), matrix, sq_norms

        (items, left, left_sq_norms), (neighbours, right, right_sq_norms) = to_matrix(
            left_pdf
        ), to_matrix(right_pdf)
        similarity = left @ right.T / np.sqrt(np.outer(left_sq_norms, right_sq_norms))
        _, self_rows, self_columns = np.intersect1d(
            items, neighbours, assume_unique=True, return_indices=True
        )
        similarity[self_rows, self_columns] = 0
        quantized = np.floor(similarity * 1e9 + 0.5).astype(np.int64)

        mask = similarity > 0
        if len(neighbours) > k:
            sort_key = np.where(
                mask, (quantized + 1) * len(neighbours) - np.arange(len(neighbours)), 0
            )
            mask &= sort_key >= np.partition(sort_key, -k, axis=1)[:, [-k]]
        row, column = np.nonzero(mask)
        pairs = pd.DataFrame({"item": items[row], "neighbour": neighbours[column]})
        return pairs.assign(similarity=similarity[mask], closeness=quantized[mask])

    entries = vectors.toDF("item", "feature", "weight").withColumn(
        "weight", F.col("weight").cast("double")
    )
    window = Window.partitionBy("item")
    with_norms = entries.withColumns(
        {
            "square": F.sum(F.col("weight") ** 2).over(window),
            "features": F.count("*").over(window),
        }
    )
    materialized, item_count = materialize_with_metric(
        with_norms, F.sum(1 / F.col("features"))
    )
    num_blocks = math.ceil((item_count or 1) / block_size)

    def to_tiles(block_col: str, other_block_col: str) -> DataFrame:
        with_block = materialized.drop("features").withColumn(
            block_col, F.pmod(F.hash("item"), num_blocks)
        )
        replicated = with_block.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return replicated.toDF(*replicated.columns).repartition(
            num_blocks * num_blocks, "row", "column"
        )

    tiles = (
        to_tiles("row", "column")
        .groupBy("row", "column")
        .cogroup(to_tiles("column", "row").groupBy("row", "column"))
    )
    candidates = tiles.applyInPandas(
        compute_tile_top_k,
        "item string, neighbour string, similarity double, closeness long",
    )
    ranked = top_per_group(
        candidates,
        ["item"],
        [F.desc("closeness"), F.asc("neighbour")],
        k,
        "neighbour_rank",
    )
    return ranked.select("item", "neighbour_rank", "neighbour", "similarity")
