"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node moves.

Modularity is computed per connected component ("group"), so each is partitioned independently of the rest of the graph.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph.components import (
    symmetrize_edges,
    label_connected_components,
    compose_labels,
    with_endpoint_labels,
)
from firmlake.operators.graph.pieces import EDGES_PER_CHUNK
from firmlake.operators.relate import count_by, lookup_join
from firmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release_materialized,
)

# Edge count of two triangles joined by a bridge. A group with fewer edges is treated as one community.
MIN_SPLITTABLE_SIZE = 7
SWEEPS_PER_LEVEL = 4

# Minimum gain factor for a merge. It exceeds floating-point error, so the next level is sure to detect the gain too.
MARGIN = 1.000001


def louvain_communities(
    edges: DataFrame, resolution: float = 1.0, max_local_arcs: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, label)`` for undirected edges without self-loops, greedily optimizing modularity.

    At each level, nodes move between communities and every community is then contracted into a single node. A group
    stays active until no merge of two of its communities would increase its modularity. A higher ``resolution``
    gives smaller communities. The result is deterministic and independent of edge order.

    Around a hub only a few communities merge per level, so a group can need many levels even after it has become
    small. Distributed joins are therefore used only for groups with more than ``max_local_arcs`` arcs. The others
    are partitioned across tasks, which run all remaining levels in memory using the same rules.
    """
    edges = materialize(edges.toDF("source", "target"))
    degrees = count_by(
        symmetrize_edges(edges), [F.col("source").alias("node")], "degree"
    )
    grouped = materialize(
        label_connected_components(edges).toDF("node", "group").join(degrees, "node")
    )
    sizes = grouped.groupBy("group").agg(F.sum("degree").alias("arcs"))
    all_nodes = materialize(
        lookup_join(grouped, sizes, ["group"]).withColumn(
            "penalty", resolution / F.col("arcs")
        )
    )
    release_materialized(grouped)

    is_splittable = F.col("arcs") >= 2 * MIN_SPLITTABLE_SIZE
    nodes = all_nodes.filter(is_splittable).select("node", "group", "penalty", "degree")
    arcs = symmetrize_edges(edges).withColumn("weight", F.lit(1))
    merges = []
    while not merges or not nodes.isEmpty():
        group_arcs, count = materialize_with_count(
            lookup_join(arcs, nodes.selectExpr("node AS source", "group"), ["source"])
        )
        large_groups = materialize(
            count_by(group_arcs, ["group"], "arcs").filter(
                F.col("arcs") > max_local_arcs
            )
        )
        local_nodes, local_arcs = (
            lookup_join(df, large_groups, ["group"], "left_anti")
            for df in (nodes, group_arcs)
        )
        merges.append(
            materialize(
                _run_local_louvain(
                    local_nodes, local_arcs, count // EDGES_PER_CHUNK + 1
                )
            )
        )
        superseded = (nodes, arcs, edges, group_arcs, large_groups)
        if large_groups.isEmpty():
            release_materialized(*superseded)
            break
        nodes, arcs = (
            lookup_join(df, large_groups, ["group"], "left_semi")
            for df in (nodes, group_arcs)
        )
        assignments = _move_nodes(nodes, arcs.drop("group"))
        merges[-1] = merges[-1].union(assignments.select("node", "label"))
        nodes, arcs = _contract_communities(assignments, arcs.drop("group"))
        release_materialized(*superseded)
    return compose_labels(merges).union(
        all_nodes.filter(~is_splittable).select("node", "group")
    )


def _move_nodes(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain.

    With synchronous moves, neighbours could swap communities indefinitely. To prevent this, communities are ranked
    by hash, and sweeps alternate between allowing only moves up and only moves down that ranking. A node whose best
    move is disallowed stays rather than take a worse one. Any gain left after the sweeps is deferred to the next level.
    """
    nodes = nodes.withColumn("label", F.col("node"))
    for sweep in range(SWEEPS_PER_LEVEL):
        neighbour_labels = lookup_join(
            arcs, nodes.selectExpr("node AS target", "label AS option"), ["target"]
        )
        current_labels = nodes.selectExpr("node", "label AS option", "0L AS weight")
        candidate_labels = current_labels.union(
            neighbour_labels.select("source", "option", "weight")
        )
        weights = candidate_labels.groupBy("node", "option").agg(
            F.sum("weight").alias("ties")
        )
        volumes = nodes.groupBy(F.col("label").alias("option")).agg(
            F.sum("degree").alias("volume")
        )
        candidates = lookup_join(
            lookup_join(weights, volumes, ["option"]), nodes, ["node"]
        )

        is_current = F.col("option") == F.col("label")
        other_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(
            0
        )
        gain = F.col("ties") - F.col("degree") * F.col("penalty") * other_volume
        candidate_rank = F.xxhash64("option")
        current_rank = F.xxhash64("label")
        is_allowed = (
            candidate_rank >= current_rank
            if sweep % 2 == 0
            else candidate_rank <= current_rank
        )
        next_label = (
            F.when(is_allowed, F.col("option")).otherwise(F.col("label")).alias("label")
        )
        best = F.max(
            F.struct(
                gain,
                is_current.alias("content"),
                is_allowed,
                candidate_rank,
                next_label,
            )
        )
        updated = candidates.groupBy("node", "group", "penalty", "degree").agg(
            best["label"].alias("label"), best["content"].alias("content")
        )
        superseded, (nodes, unconverged_count) = nodes, materialize_with_metric(
            updated, F.count_if(~F.col("content"))
        )
        release_materialized(superseded)
        if not unconverged_count:
            break
    return nodes


def _contract_communities(
    assignments: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract communities into ``(nodes, arcs)``, keeping only nodes of groups where a merge increases modularity."""
    cross_arcs = with_endpoint_labels(arcs, assignments.select("node", "label")).filter(
        "source_label != target_label"
    )
    arcs = materialize(
        cross_arcs.groupBy("source_label", "target_label")
        .sum("weight")
        .toDF(*arcs.columns)
    )
    nodes = assignments.groupBy(F.col("label").alias("node"), "group", "penalty").agg(
        F.sum("degree").alias("degree")
    )
    labelled = with_endpoint_labels(
        arcs, nodes.select("node", F.struct("group", "penalty", "degree"))
    )
    mergeable = labelled.filter(
        f"weight > {MARGIN} * source_label.degree * source_label.penalty * target_label.degree"
    )
    return (
        materialize(
            lookup_join(
                nodes,
                mergeable.select("source_label.group").distinct(),
                ["group"],
                "left_semi",
            )
        ),
        arcs,
    )


def _run_local_louvain(
    nodes: DataFrame, arcs: DataFrame, min_partitions: int
) -> DataFrame:
    """Run all remaining Louvain levels for groups that fit in one task and return ``(node, label)``.

    This is the in-memory equivalent of repeating ``_move_nodes`` and ``_contract_communities``.
    """

    # Nested so they are pickled by value and run on executors that do not have this package installed.
    def sum_arc_weights(
        sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        arc_keys, inverse = np.unique(sources << 32 | targets, return_inverse=True)
        return arc_keys >> 32, arc_keys & 0xFFFFFFFF, np.bincount(inverse, weights)

    def move_nodes(
        degree: np.ndarray,
        penalty: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        labels = all_nodes = np.arange(len(degree))
        all_sources = np.append(all_nodes, sources)
        weights = np.append(np.zeros(len(degree)), weights)
        for sweep in range(SWEEPS_PER_LEVEL):
            node, candidate, weight_sum = sum_arc_weights(
                all_sources, np.append(labels, labels[targets]), weights
            )
            starts = np.searchsorted(node, all_nodes)
            is_current = candidate == labels[node]
            other_volume = (
                np.bincount(labels, degree)[candidate] - is_current * degree[node]
            )
            gain = weight_sum - degree[node] * penalty[node] * other_volume
            is_allowed = (
                candidate >= labels[node]
                if sweep % 2 == 0
                else candidate <= labels[node]
            )
            is_best = gain == np.maximum.reduceat(gain, starts)[node]
            priority = np.where(
                is_best, (2 * is_current + is_allowed) << 32 | candidate, -1
            )
            is_selected = priority == np.maximum.reduceat(priority, starts)[node]
            labels = np.where(is_allowed[is_selected], candidate[is_selected], labels)
        return labels

    def cluster_partition(node_table: pa.Table, arc_table: pa.Table) -> pa.Table:
        # Nodes are indexed in rank order, which contraction preserves.
        node_table = node_table.sort_by("rank")
        node_ids = node_table["node"].combine_chunks()
        weights = arc_table["weight"].to_numpy()
        sources, targets = (
            np.asarray(pc.index_in(arc_table[col], node_ids), np.int64)
            for col in ("source", "target")
        )
        group = (
            node_table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        degree, penalty = (
            node_table["degree"].to_numpy(),
            node_table["penalty"].to_numpy(),
        )
        active_nodes, merges = np.arange(len(node_ids)), []
        while len(active_nodes):
            labels = move_nodes(degree, penalty, sources, targets, weights)
            has_moved = active_nodes[labels] != active_nodes
            merges.append((active_nodes[has_moved], active_nodes[labels[has_moved]]))
            sources, targets, weights = sum_arc_weights(
                labels[sources], labels[targets], weights
            )
            degree, is_cross_arc = (
                np.bincount(labels, degree, len(active_nodes)),
                sources != targets,
            )
            is_mergeable = is_cross_arc & (
                weights > MARGIN * degree[sources] * penalty[sources] * degree[targets]
            )
            is_active = (degree > 0) & np.isin(group, group[sources[is_mergeable]])
            new_indices = np.cumsum(is_active) - 1
            arc_mask = is_cross_arc & is_active[sources]
            sources = new_indices[sources[arc_mask]]
            targets = new_indices[targets[arc_mask]]
            weights = weights[arc_mask]
            active_nodes, group, degree, penalty = (
                arr[is_active] for arr in (active_nodes, group, degree, penalty)
            )
        final_labels = np.arange(len(node_ids))
        for moved_nodes, labels in reversed(merges):
            final_labels[moved_nodes] = final_labels[labels]
        return pa.table({"node": node_ids, "label": node_ids.take(final_labels)})

    num_partitions = max(
        min_partitions, nodes.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_nodes, partitioned_arcs = (
        df.withColumn("piece", F.pmod(F.hash("group"), num_partitions))
        .repartitionById(num_partitions, "piece")
        .groupBy("piece")
        for df in (nodes.withColumn("rank", F.xxhash64("node")), arcs)
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    return partitioned_nodes.cogroup(partitioned_arcs).applyInArrow(
        cluster_partition, f"node {node_type}, label {node_type}"
    )
