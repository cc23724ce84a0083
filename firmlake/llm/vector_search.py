"""Exact top-k inner-product search with vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

A VA-file stores the grid cell of each of its vectors. Scanning the cells gives a lower and an upper bound for every
score. Candidates are then scored exactly in descending order of upper bound, until none of the rest can reach the
k-th score. The distance is the negated inner product, so its lower bounds are the upper bounds of the score.

Files and query blocks are both bounded in size, and nothing is broadcast. A task searches one file for one query
block at a time and emits at most k rows per query, regardless of ties.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import enumerate_lists
from firmlake.operators.ranking import top_per_group
from firmlake.sources.scratch import materialize

CELLS_PER_DIMENSION = 32
# Sizes are measured in vector components, so memory use does not depend on the number of dimensions.
FILE_COMPONENTS = 1 << 20
QUERY_BLOCK_COMPONENTS = 1 << 17
BOUNDS_PER_BATCH = 1 << 20
INT64_INFO = np.iinfo(np.int64)

Arrays = Mapping[str, np.ndarray]


def to_integer_vector(vector: Column, scale: float) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null if the vector or a component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    cells: int = CELLS_PER_DIMENSION,
    file_components: int = FILE_COMPONENTS,
    query_block_components: int = QUERY_BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Vectors with
    the same id as the query are excluded, and ties are broken by the smaller id. Rows with a null id, vector or
    component are dropped. Short vectors are zero-padded, and scores are clamped to the int64 range. Duplicate rows
    count separately, both as candidates and as queries. If either input is empty, the result is empty.
    """
    if k < 1 or not 1 <= cells <= 256:
        raise ValueError(
            f"k must be positive and cells between 1 and 256, not {k} and {cells}"
        )
    files, file_count = _pack_into_blocks(
        vectors, file_components, partial(approximate, cells=cells)
    )
    blocks, block_count = _pack_into_blocks(
        queries, query_block_components, lambda _: {}
    )
    tile_count = max(file_count * block_count, 1)

    def replicate(
        df: DataFrame, id_col: str, replica_col: str, count: int
    ) -> DataFrame:
        replicated = df.toDF(f"{id_col}_arrays", id_col).withColumn(
            replica_col, F.expr(f"explode(sequence(0, {count - 1}))")
        )
        return replicated.repartition(min(tile_count, 100_000), "file", "block").hint(
            "merge"
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for va_file, block, block_id in zip(
                batch["file_arrays"], batch["block_arrays"], batch["block"], strict=True
            ):
                results = _search_block(
                    _deserialize_arrays(va_file), _deserialize_arrays(block), k
                )
                yield results.append_column("block", pa.repeat(block_id, len(results)))

    file_replicas = replicate(files, "file", "block", block_count)
    tiles = file_replicas.join(
        replicate(blocks, "block", "file", file_count), ["file", "block"]
    )
    candidates = tiles.mapInArrow(
        search_tiles, "place long, query_id long, vec_id long, score long, block int"
    )
    top_k = top_per_group(
        candidates, ["block", "place"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def approximate(vectors: np.ndarray, cells: int) -> Arrays:
    """Quantize each dimension into equal-frequency cells. Return the codes and each cell's ``low`` and ``high``."""
    codes = np.empty(vectors.shape, np.uint8)
    low, high = np.zeros((2, vectors.shape[1], cells))
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        bin_edges = np.unique(
            sorted_values[np.arange(cells) * len(sorted_values) // cells]
        )
        codes[:, dimension] = np.searchsorted(bin_edges, values, "right") - 1
        low[dimension, : len(bin_edges)] = bin_edges
        high[dimension, : len(bin_edges)] = sorted_values[
            np.append(np.searchsorted(sorted_values, bin_edges[1:]), len(sorted_values))
            - 1
        ]
    return {"cells": codes, "low": low, "high": high}


def compute_score_bounds(
    va_file: Arrays, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds implied by each vector's cell."""
    low, high = (
        va_file[bound][np.arange(len(va_file[bound])), va_file["cells"]]
        for bound in ("low", "high")
    )
    centres = (high + low) / 2
    # The second term is a margin that covers floating-point rounding error in the products below.
    radii = (high - low) / 2 + 1e-9 * (np.abs(high) + np.abs(low))
    batch_size = max(BOUNDS_PER_BATCH // len(centres), 1)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size].astype(np.float64)
        for midpoint, margin in zip(
            query_batch @ centres.T, np.abs(query_batch) @ radii.T, strict=True
        ):
            yield np.minimum(midpoint - margin, INT64_INFO.max), np.maximum(
                midpoint + margin, INT64_INFO.min
            )


def refine_top_k(
    va_file: Arrays,
    query: np.ndarray,
    query_id: int,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a query's top ``k`` vector ids and scores in one file, given bounds from ``compute_score_bounds``."""
    is_eligible = va_file["ids"] != query_id
    threshold = (
        np.partition(np.where(is_eligible, lower_bounds, -np.inf), -k)[-k]
        if len(lower_bounds) > k
        else -np.inf
    )
    candidates = np.flatnonzero(is_eligible & (upper_bounds >= threshold))
    pending = candidates[np.argsort(-upper_bounds[candidates])]
    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    batch_size = 2 * k
    while len(pending) and (len(scores) < k or upper_bounds[pending[0]] >= scores[-1]):
        rows = pending[:batch_size]
        pending = pending[batch_size:]
        ids = np.append(ids, va_file["ids"][rows])
        scores = np.append(scores, _exact_scores(va_file["vectors"][rows], query))
        top_indices = np.lexsort((ids, ~scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
        batch_size = 2 * batch_size
    return ids, scores


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
    ).max() < 2.0**62:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), INT64_INFO.min, INT64_INFO.max
    ).astype(np.int64)


def _search_block(va_file: Arrays, block: Arrays, k: int) -> pa.RecordBatch:
    num_dims = va_file["vectors"].shape[1]
    queries = np.pad(block["vectors"], [(0, 0), (0, num_dims)])[:, :num_dims].astype(
        np.int64
    )
    queries_with_bounds = zip(
        queries, block["ids"], compute_score_bounds(va_file, queries), strict=True
    )
    results = [
        refine_top_k(va_file, query, query_id, *bounds, k)
        for query, query_id, bounds in queries_with_bounds
    ]
    ids, scores = zip(*results, strict=True)
    query_indices = np.repeat(
        np.arange(len(queries)), [len(result_ids) for result_ids in ids]
    )
    columns = {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
    return pa.record_batch(
        {"place": query_indices, "query_id": block["ids"][query_indices]} | columns
    )


def _pack_into_blocks(
    df: DataFrame, block_components: int, build_index: Callable[[np.ndarray], Arrays]
) -> tuple[DataFrame, int]:
    """Partition valid rows into blocks. Return a materialized ``(arrays, number)`` row for each, and their count."""
    valid_df = df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    valid_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    row_count, num_dims = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_count = row_count * (num_dims or 1) // block_components + 1

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        ids, vector_lists = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        sizes = vector_lists.value_lengths().to_numpy()
        vectors = np.zeros((len(sizes), sizes.max()), np.int64)
        vectors[enumerate_lists(sizes)] = vector_lists.flatten().to_numpy()
        buffer = io.BytesIO()
        min_dtype = np.min_scalar_type(
            min(vectors.min(initial=0), ~vectors.max(initial=0))
        )
        np.savez(
            buffer,
            ids=ids.to_numpy(),
            vectors=vectors.astype(min_dtype),
            **build_index(vectors),
        )
        yield pa.record_batch({"arrays": [buffer.getvalue()]})

    blocks = valid_df.repartition(block_count).mapInArrow(
        serialize_partition, "arrays binary"
    )
    return materialize(blocks.withColumn("number", F.spark_partition_id())), block_count


def _deserialize_arrays(serialized: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(serialized.as_py())))
