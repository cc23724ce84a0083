"""Map-side combine for graph algorithms: local label propagation over the edges in each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of edges a task holds in memory at once, about 200 MB of arrays.
EDGES_PER_CHUNK = 1_000_000


def random_rank_key(node_col: str, seed: int) -> Column:
    """Return a ``(rank, node)`` sort key that orders nodes pseudo-randomly, deterministic for a given seed."""
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def compute_local_min_labels(
    edges: DataFrame, seed: int, edges_per_chunk: int, *, directed: bool
) -> DataFrame:
    """Return ``(node, label)``, labelling each node with the lowest-ranked node found to reach it, including itself.

    Each task processes its ``(source, target)`` edges in chunks to bound memory use. Paths that span chunks
    are not followed, so the caller must find them in later passes. A label's rank never exceeds that of the
    lowest-ranked neighbour, and labels improve as the graph contracts into fewer chunks.
    """

    # Nested so that they are pickled by value and run on executors that do not have this package installed.
    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["source"].chunks + chunk["target"].chunks
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate([chunk["source_rank"], chunk["target_rank"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        edge_index = np.argsort(rank_order)[indices].reshape(2, -1)
        sources, targets = (
            edge_index if directed else np.hstack([edge_index, edge_index[::-1]])
        )
        labels = np.arange(len(nodes))
        while (needs_update := labels[sources] < labels[targets]).any():
            # If undirected, update the target's representative, which propagates to every node with that label.
            update_indices = (
                targets[needs_update] if directed else labels[targets[needs_update]]
            )
            np.minimum.at(labels, update_indices, labels[sources[needs_update]])
            labels = labels[labels]
        return pa.record_batch({"node": nodes, "label": nodes.take(labels)})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield label_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield label_chunk(pa.Table.from_batches(buffer))

    with_ranks = edges.withColumns(
        {
            f"{end}_rank": random_rank_key(end, seed)["rank"]
            for end in ("source", "target")
        }
    )
    node_type = edges.schema["source"].dataType.simpleString()
    local_labels = with_ranks.mapInArrow(
        label_partition, f"node {node_type}, label {node_type}"
    )
    return local_labels.groupBy("node").agg(
        F.min(random_rank_key("label", seed))["node"].alias("label")
    )
