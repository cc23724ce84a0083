"""Connected and strongly connected components."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph.pieces import (
    EDGES_PER_CHUNK,
    compute_local_min_labels,
    random_rank_key,
)
from firmlake.operators.relate import lookup_join
from firmlake.session import run_concurrently
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` edge in both directions."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label`` from ``(node, label)`` rows; drop edges with an unlabelled endpoint."""
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
        )
    return edges


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Convert ``(node, label)`` to ``(node, component, size)``, using each component's minimum node as its ID."""
    labels = materialize(labels.toDF("node", "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component, size)`` for undirected two-column edges; a self-loop retains an isolated node."""
    return relabel_by_min_node(label_connected_components(edges, edges_per_piece))


def label_connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, label)``, where the label is an arbitrary representative of the node's connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the lowest-ranked
    node it is known to be connected to, with a new random ranking each iteration. The graph shrinks by a
    constant factor each time, so even a long chain takes only O(log n) iterations.
    """
    (edges, edge_count), merges = (
        materialize_with_count(edges.toDF("source", "target")),
        [],
    )
    while edge_count or not merges:
        coalesced = edges.coalesce(edge_count // edges_per_piece + 1)
        merges.append(
            materialize(
                compute_local_min_labels(
                    coalesced, len(merges), edges_per_piece, directed=False
                )
            )
        )
        if edge_count < edges_per_piece:
            break  # All edges fit in one chunk, so the local labels are final.
        cross_edges = with_endpoint_labels(edges, merges[-1]).filter(
            "source_label != target_label"
        )
        label_cols = ("source_label", "target_label")
        superseded = edges
        contracted = (
            cross_edges.select(F.least(*label_cols), F.greatest(*label_cols))
            .toDF("source", "target")
            .distinct()
        )
        edges, edge_count = materialize_with_count(contracted)
        release_materialized(superseded)
    release_materialized(edges)
    return compose_labels(merges)


def compose_labels(merges: list[DataFrame]) -> DataFrame:
    """Compose successive ``(node, label)`` mappings into each original node's final label, smallest tables first."""

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup_join(earlier, later.toDF("label", "final"), ["label"], "left")
        return joined.select("node", F.coalesce("final", "label").alias("label"))

    return reduce(compose, reversed(merges))


def strong_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component, size)`` for nodes on a cycle, given directed edges without self-loops.

    After trimming, each node is labelled with its lowest-ranked ancestor and descendant. If the two match,
    that label identifies its strongly connected component. Nodes that differ on either label cannot share
    a component, so the edges between them are dropped and the rest is reprocessed with a new ranking.
    """
    edges, edge_count = _trim_dangling_edges(edges.toDF("source", "target"))
    resolved = [edges.limit(0)]
    while edge_count:
        reversed_edges = edges.selectExpr("target AS source", "source AS target")
        searches = [
            partial(_find_min_rank_ancestors, arcs, len(resolved), edges_per_piece)
            for arcs in (edges, reversed_edges)
        ]
        upstream, downstream = run_concurrently(edges.sparkSession, searches)
        labels = upstream.toDF("node", "upstream").join(
            downstream.toDF("node", "downstream"), "node"
        )
        resolved.append(
            labels.filter("upstream = downstream").select("node", "upstream")
        )
        unresolved = labels.filter("upstream != downstream").select(
            "node", F.struct("upstream", "downstream")
        )
        internal_edges = with_endpoint_labels(edges, unresolved).filter(
            "source_label = target_label"
        )
        edges, edge_count = _trim_dangling_edges(
            internal_edges.select("source", "target")
        )
    return relabel_by_min_node(reduce(DataFrame.union, resolved)).filter("size > 1")


def _trim_dangling_edges(
    edges: DataFrame, min_drop_ratio: float = 0.2
) -> tuple[DataFrame, int]:
    """Drop edges of source and sink nodes until an iteration removes less than ``min_drop_ratio`` of the edges."""
    edges, edge_count = materialize_with_count(edges)
    while edge_count:
        endpoints = edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, leaves)"
        )
        nodes = endpoints.groupBy("node").agg(
            (F.min("leaves") != F.max("leaves")).alias("passable")
        )
        trimmed = with_endpoint_labels(edges, nodes.filter("passable"))
        superseded = edges
        prev_count = edge_count
        edges, edge_count = materialize_with_count(trimmed.select("source", "target"))
        release_materialized(superseded)
        if prev_count - edge_count < min_drop_ratio * prev_count:
            break
    return edges, edge_count


def _find_min_rank_ancestors(
    edges: DataFrame, seed: int, edges_per_piece: int
) -> DataFrame:
    """Return ``(node, label)``, where the label is the node's lowest-ranked ancestor, including itself.

    Labels propagate to a node from both its in-neighbours and its current label node. This pointer jumping
    lets labels skip along chains instead of advancing one edge per iteration.
    """
    labels = materialize(
        compute_local_min_labels(edges, seed, edges_per_piece, directed=True)
    )
    best = F.min(F.struct(random_rank_key("label", seed).alias("label"), "news"))
    while True:
        augmented_edges = edges.union(labels.select("label", "node"))
        messages = lookup_join(
            augmented_edges, labels.selectExpr("node AS source", "label"), ["source"]
        )
        candidates = labels.selectExpr("node", "label", "false AS news").union(
            messages.selectExpr("target", "label", "true")
        )
        min_labels = candidates.groupBy("node").agg(
            best["label"]["node"].alias("label"), best["news"].alias("news")
        )
        labels, superseded = materialize(min_labels), labels
        release_materialized(superseded)
        if labels.filter("news").isEmpty():
            return labels.drop("news")
